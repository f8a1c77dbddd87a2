"""Testing the model over time: every month is classified by what was known
before it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catbayes.functions.columns import utc_month_start
from catbayes.operators import counting
from catbayes.operators.evaluation import accuracy
from catbayes.operators.model import CountModel
from catbayes.plans.common import classify_counted, labelled
from catbayes.sources.storage import run_folder, written

MONTH = "month_start"


def models_of_earlier_months(counts: DataFrame) -> CountModel:
    """One model for each month after the first, of the months before it, from
    monthly counts (``month_start, kind, pos, value, label, n``).

    Counts are added up along the months in which a key occurs.  Each sum
    holds from the next month until the key occurs again, so no month's counts
    are added more than once."""
    keys = ["kind", "pos", "value", "label"]
    last = counts.agg(F.max(MONTH)).first()[0]
    months = Window.partitionBy(*keys).orderBy(MONTH)
    sums = counts.select(*keys, F.sum("n").over(months).alias("n"), F.add_months(MONTH, 1).alias("first"),
                         F.coalesce(F.lead(MONTH).over(months), F.lit(last)).alias("last")).where("first <= last")
    held = sums.select(*keys, "n", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias(MONTH))
    return CountModel.from_count_rows(held, [MONTH])


def backtest(lines: DataFrame, out_dir: str) -> DataFrame:
    """``month_start, trained_on, n, correct, accuracy`` from labelled lines
    (month_start, features, label)."""
    vectors = written(counting.counted_vectors(lines, [MONTH]), f"{out_dir}/vectors")
    monthly = written(counting.count_rows(vectors, [MONTH], weight="n"), f"{out_dir}/monthly-counts")
    earlier = models_of_earlier_months(monthly)
    model = CountModel.from_count_rows(written(earlier.count_rows(), f"{out_dir}/earlier-counts"), [MONTH])
    trained = model.classes.groupBy(MONTH).agg(F.sum("n").alias("trained_on"))
    verdicts = classify_counted(vectors.join(trained.select(MONTH), MONTH, "semi"), model)
    return trained.join(accuracy(verdicts, [MONTH], weight="n"), MONTH).select(
        MONTH, "trained_on", "n", "correct", "accuracy")


def monthly_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of each month's training lines under the model of all lines
    that landed in earlier months."""
    lines = labelled(spark, tables_dir, "train_lines", ("landed_at",)).withColumn(MONTH, utc_month_start("landed_at"))
    return backtest(lines, out_dir or run_folder(spark, "monthly_backtest"))
