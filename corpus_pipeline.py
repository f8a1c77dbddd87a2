"""From raw documents to token blocks in training order.

Stages run one after the other, each on all that the one before it kept; what
a stage returns is written as Parquet and read again by the next.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.llm import curriculum, decontamination, language_id, shingle_join, token_blocks
from catbayes.sources.storage import run_folder, written

#: Texts that fit no language profile better than this are not prose.
MIN_LANGUAGE_SCORE = 0.2


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language profile."""
    profiles = language_id.learn_profiles(docs.select("doc_id", "text", "lang"))
    marked = language_id.with_language(docs, profiles, into="_language")
    known = (F.col("_language.lang") != language_id.UNDETERMINED) & (F.col("_language.score") >= MIN_LANGUAGE_SCORE)
    return marked.where(known).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.without_near_duplicates(docs, run_folder(spark, "near-duplicates"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    marked = decontamination.with_shared_passages(docs, benchmark, into="_leaks")
    return marked.where(F.size("_leaks.passages") == 0).select(*docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks, in training order."""
    return curriculum.training_order(docs)


def as_token_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents in the order of the files they are read from and
    list where each lies in the token blocks."""
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
    return token_blocks.token_report(placed, token_blocks.tokenizer_path("word_bpe_49k.json"), order_by=("file", "row"))


STAGES = [
    ("language_id", in_known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_passages),
    ("curriculum_mix", in_training_order),
    ("token_blocks", as_token_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
