"""Parsers for the two text layouts that carry a model between jobs:

* count files: ``CLASS<TAB>label<TAB>n`` and ``value<TAB>attr<i><TAB>label<TAB>n``;
* probability tables: the same two shapes with a probability in place of n.

Both parsers return every input row with an ``accepted`` flag, so rejected
lines can be quarantined with their identifiers.  Class and feature rows are
told apart by their field count (three or four), so a feature value or label
spelled ``CLASS`` cannot be mistaken for a class row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catbayes.functions.columns import ATTR_PREFIX, CLASS_TAG, split_fields

# A decimal number as written by Java, Python or C: digits with an optional
# fraction and exponent.
_DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"


def _decimal_double(c: Column) -> tuple[Column, Column]:
    return c.rlike(_DECIMAL) & c.try_cast("double").isNotNull(), c.try_cast("double")


def _digits_bigint(c: Column) -> tuple[Column, Column]:
    return c.rlike("^[0-9]+\\z") & c.try_cast("bigint").isNotNull(), c.try_cast("bigint")


def _parse(lines: DataFrame, keep: Sequence[str], number) -> DataFrame:
    # Every derived column is a flat expression over the split fields, so the
    # optimizer can inline them into filters without the plan growing.
    f = F.col("_f")
    staged = lines.select(*keep, split_fields("value").alias("_f"))
    class_ok, class_num = number(F.get(f, 2))
    value_ok, value_num = number(F.get(f, 3))
    pos = F.substring(F.get(f, 1), len(ATTR_PREFIX) + 1, 1 << 20).try_cast("int")
    is_class = (F.size(f) == 3) & (F.get(f, 0) == CLASS_TAG) & class_ok
    is_value = ((F.size(f) == 4) & F.get(f, 1).rlike("^" + ATTR_PREFIX + "[0-9]+\\z") & pos.isNotNull()
                & value_ok)
    typed = staged.select(*keep, "_f", F.when(is_class, "class").when(is_value, "value").alias("kind"))
    kind = F.col("kind")
    return typed.select(
        *keep,
        kind.isNotNull().alias("accepted"),
        "kind",
        F.when(kind == "value", pos).alias("pos"),
        F.when(kind == "value", F.get(f, 0)).alias("value"),
        F.when(kind == "class", F.get(f, 1)).when(kind == "value", F.get(f, 2)).alias("label"),
        F.when(kind == "class", class_num).when(kind == "value", value_num).alias("number"),
    )


def parse_count_lines(lines: DataFrame, keep: Sequence[str] = ("shard", "line_no")) -> DataFrame:
    """``keep..., accepted, kind, pos, value, label, n``.

    A count must be decimal digits only; it is read as bigint, so counts
    above 2^31 are fine and anything else (signs, exponents, ``n/a``) is
    rejected."""
    return _parse(lines, keep, _digits_bigint).withColumnRenamed("number", "n")


def parse_probability_lines(lines: DataFrame, keep: Sequence[str] = ("model", "line_no")) -> DataFrame:
    """``keep..., accepted, kind, pos, value, label, p`` with p read as a
    double; lines of other shapes or with an unreadable number are
    rejected."""
    return _parse(lines, keep, _decimal_double).withColumnRenamed("number", "p")
