"""Income-band classification with calibrated probabilities, and
semi-supervised refitting of the Bayes model with unlabelled respondents.

The income-band classifier is a multinomial logistic regression over the
one-hot encoded answers, trained with Spark ML (distributed L-BFGS over
tree-aggregated gradients).  Unlike naive Bayes it does not multiply
correlated answers as if they were independent, so its probabilities are
calibrated without post-processing.  Unseen answers get their own
"unknown" slot, so every test line gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.operators.model import CountModel
from catbayes.operators.scoring import numbered, smoothed_score_arrays
from catbayes.plans.common import labelled
from catbayes.plans.respondents import answer_vector, snapshot
from catbayes.sources.storage import run_folder, written

BANDS = ("low", "mid", "high")
WIDTH = 12


def _answer_columns(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """One categorical column per position; every value is prefixed so an
    empty answer is a category of its own, and a missing one is ``none``."""
    return df.select("line_id", "label", *[
        F.coalesce(F.concat(F.lit("v:"), F.get(F.col("features"), i)), F.lit("none")).alias(f"a{i}")
        for i in range(width)])


def band_classifier(train: DataFrame, reg: float = 0.003, width: int = WIDTH) -> PipelineModel:
    """Fit the one-hot logistic regression on ``line_id, features, label``
    rows whose label is one of :data:`BANDS`."""
    inputs = [f"a{i}" for i in range(width)]
    stages = [
        StringIndexer(inputCols=inputs, outputCols=[f"i{i}" for i in range(width)], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"i{i}" for i in range(width)], outputCols=[f"o{i}" for i in range(width)],
                      handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[f"o{i}" for i in range(width)], outputCol="x"),
        StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", regParam=reg,
                           elasticNetParam=0.0, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(_answer_columns(train, width))


def band_probabilities(model: PipelineModel, test: DataFrame, width: int = WIDTH) -> DataFrame:
    """``line_id, p_low, p_mid, p_high`` for ``line_id, features`` rows."""
    labels = model.stages[-2].labels
    rows = _answer_columns(test.withColumn("label", F.lit(labels[0])), width)
    probs = model.transform(rows).select("line_id", vector_to_array("probability").alias("_p"))
    return probs.select("line_id", *[F.col("_p")[labels.index(b)].alias(f"p_{b}") for b in BANDS])


def _band_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(spark, tables_dir, "train_lines", ("line_id",)).where(F.col("label").isin(*BANDS))


def income_band_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, prediction``: low, mid or high for every accepted test line
    (the most probable band; ties to the first of low, mid, high)."""
    probs = income_band_probabilities(spark, tables_dir)
    best = (F.when((F.col("p_low") >= F.col("p_mid")) & (F.col("p_low") >= F.col("p_high")), "low")
            .when(F.col("p_mid") >= F.col("p_high"), "mid").otherwise("high"))
    return probs.select("line_id", best.alias("prediction"))


def income_band_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of the three bands for every accepted test line."""
    model = band_classifier(_band_lines(spark, tables_dir))
    test = labelled(spark, tables_dir, "test_lines", ("line_id",))
    return band_probabilities(model, test)


def _posteriors(scores: Column) -> Column:
    """``label, posterior`` for an array of log scores ``label, s``, stabilised
    by the largest."""
    top = F.array_max(F.transform(scores, lambda c: c["s"]))
    total = F.aggregate(scores, F.lit(0.0), lambda acc, c: acc + F.exp(c["s"] - top))
    return F.transform(scores, lambda c: F.struct(c["label"].alias("label"), (F.exp(c["s"] - top) / total).alias("posterior")))


def semi_supervised_em(spark: SparkSession, tables_dir: str, alpha: float = 1.0, max_rounds: int = 100,
                       tolerance: float = 1e-4, out_dir: str | None = None) -> DataFrame:
    """Expectation-maximisation over labelled and unlabelled respondents.

    Start from the model of the labelled latest revisions.  Each round
    soft-labels the unlabelled ones with the current smoothed model (their
    class posteriors), refits from the labelled counts plus the posterior-
    weighted counts of the unlabelled, and stops when no prior moves more
    than ``tolerance``; if that takes more than ``max_rounds`` it fails.  Each round's weights are
    written under the checkpoint folder, so lineage stays one round long.

    Returns the final model ``pos, value, label, n, p, prior`` with
    fractional counts ``n``; ``p`` and ``prior`` are unsmoothed ratios."""
    out = out_dir or run_folder(spark, "semi_supervised_em")
    latest = answer_vector(snapshot(spark, tables_dir))
    known = latest.where(F.col("income_band").isNotNull()).withColumn("label", F.col("income_band"))
    unknown = latest.where(F.col("income_band").isNull()).select("respondent_id", "features")
    base = CountModel.fit(known)
    known_classes = base.classes.select("label", F.col("n").cast("double").alias("n"))
    known_features = base.features.select("pos", "value", "label", F.col("n").cast("double").alias("n"))
    model = CountModel(known_classes, known_features)
    vectors = numbered(unknown.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("m")), (), "features", ["m"])
    previous = None
    for rnd in range(max_rounds):
        scores = smoothed_score_arrays(vectors, model, [alpha])
        # The sums of both tables in one pass: position -1 stands for the class itself.
        itself = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("value")))
        answers = F.transform("features", lambda v, i: F.struct(i.alias("pos"), v.alias("value")))
        soft = written(
            scores.select("m", F.concat(itself, answers).alias("cells"), F.inline(_posteriors(F.get("smoothed", 0)["scores"])))
            .select("label", (F.col("posterior") * F.col("m")).alias("w"), F.inline("cells"))
            .where("pos < 0 OR value IS NOT NULL").groupBy("pos", "value", "label").agg(F.sum("w").alias("n")),
            f"{out}/round{rnd}/soft")
        soft_classes = soft.where("pos < 0").select("label", "n")
        soft_features = soft.where("pos >= 0")
        classes = known_classes.unionByName(soft_classes).groupBy("label").agg(F.sum("n").alias("n"))
        features = known_features.unionByName(soft_features).groupBy("pos", "value", "label") \
            .agg(F.sum("n").alias("n"))
        classes.write.parquet(f"{out}/round{rnd}/classes")
        features.write.parquet(f"{out}/round{rnd}/features")
        model = CountModel(spark.read.parquet(f"{out}/round{rnd}/classes"),
                           spark.read.parquet(f"{out}/round{rnd}/features"))
        priors = {r["label"]: r["prior"] for r in model.priors().collect()}
        if previous is not None and all(abs(priors.get(k, 0.0) - previous.get(k, 0.0)) < tolerance
                                        for k in set(priors) | set(previous)):
            break
        previous = priors
    else:
        raise RuntimeError(f"priors still moved by more than {tolerance} after {max_rounds} rounds")
    return model.table()
