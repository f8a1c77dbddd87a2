"""Line-first cleaning of documents.

Every line of a text is judged by itself: lines that are navigation (short
items between separators, or mostly symbols), boilerplate (cookie, script,
copyright and login notices) or long runs of words without any sentence
punctuation are removed.  A document is then rejected when it loses more than
``MAX_LOST`` of its word characters, or when it fails the two base rules: too
few words, or mostly repeated three-word windows.

Words are separated by blank, tab, line feed, vertical tab, form feed and
carriage return only.  Null and empty texts have no words and are rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.llm.texts import per_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.5
#: A line of more words than this needs sentence punctuation somewhere.
UNPUNCTUATED_WORDS = 30
#: A line is mostly symbols when more than this share of its words carry one.
MAX_SYMBOL_WORDS = 0.5
SYMBOLS = b"#*$%&|<>"
#: A word from its first symbol on, so each word that carries one matches once.
SYMBOL_WORD = re.compile(rf"[{re.escape(SYMBOLS.decode())}]\S*")
BLANKS = b" \t\n\v\f\r"
SEPARATORS = re.compile(r"\s[|»›>•·]\s")
SENTENCE_MARKS = re.compile(r"[.!?…;:,。！？؟।]")
BOILERPLATE = re.compile(
    r"cookie policy|accept (all )?cookies|enable javascript|all rights reserved|terms of (use|service)"
    r"|privacy policy|click here|sign in|log ?in to|subscribe to our|lorem ipsum|share on (facebook|twitter)",
    re.IGNORECASE)


def count_word_chars(text: str, data: bytes) -> int:
    """Code points of ``text`` (``data`` in UTF-8) that belong to words."""
    return len(text) - (len(data) - len(data.translate(None, BLANKS)))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def line_fails(line: str) -> bool:
    """True for navigation, symbols, boilerplate and unpunctuated word runs."""
    separators = len(SEPARATORS.findall(line))
    words = len(line.split())
    if separators >= 2 and separators * 6 >= words:
        return True
    if len(SYMBOL_WORD.findall(line)) > MAX_SYMBOL_WORDS * words:
        return True
    if words <= UNPUNCTUATED_WORDS and BOILERPLATE.search(line):
        return True
    return words > UNPUNCTUATED_WORDS and not SENTENCE_MARKS.search(line)


def judge(text: str) -> tuple:
    data = text.encode()
    words = data.split()
    n_words = len(words)
    word_chars = count_word_chars(text, data)
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(" \t\v\f\r")]
    n_repeated = repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    kept_lines = [line for line in lines if not line_fails(line)]
    clean = "\n".join(kept_lines)
    left = count_word_chars(clean, clean.encode())
    kept = not base_failed and left >= (1 - MAX_LOST) * word_chars
    return (n_words, word_chars, n_symbols, len(filled) - len(set(filled)), n_repeated,
            base_failed, kept, len(lines) - len(kept_lines), clean)


_judge = per_text(judge, {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(),
    "kept": pa.bool_(), "n_removed_lines": pa.int64(), "clean_text": pa.string()},
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,n_removed_lines:bigint,clean_text:string>")


def with_line_quality(docs: DataFrame, text: str = "text", into: str = "line_quality") -> DataFrame:
    """``docs`` with a struct of text statistics, the verdict ``kept``, the
    number of removed lines and the cleaned text in column ``into``."""
    return docs.withColumn(into, _judge(F.col(text)))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_line_quality(docs).select("doc_id", "line_quality.*").drop("clean_text")
