"""Column expressions shared by the parsers, scorers and writers.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation (or, for the array lambdas, in the JVM's interpreted
higher-order functions) and never crosses into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# The tag that marks a class-count line in the count and probability text layouts.
CLASS_TAG = "CLASS"

# Prefix of the position field in feature-count lines: attr0, attr1, ...
ATTR_PREFIX = "attr"


def _quoted(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(value: str | Column) -> Column:
    """Drop one carriage return that ends the text (a Windows line end)."""
    text = col_of(value)
    return F.when(text.endswith("\r"), F.regexp_replace(text, "\\r\\z", "")).otherwise(text)


def split_fields(value: str | Column, sep: str = TAB) -> Column:
    """Split a line at every ``sep`` after dropping one final carriage return
    and all trailing separators, so trailing empty fields disappear while
    empty fields in the middle stay as empty strings.

    The result always has at least one element: a blank line gives ``[""]``.
    """
    text = strip_final_cr(value)
    body = F.when(text.endswith(sep), F.regexp_replace(text, _quoted(sep) + "+\\z", "")).otherwise(text)
    return F.split(body, re.escape(sep), -1)  # one plain character is split at without a regular expression


def last_field(fields: str | Column) -> Column:
    return F.element_at(col_of(fields), -1)


def all_but_last(fields: str | Column) -> Column:
    f = col_of(fields)
    return F.slice(f, 1, F.size(f) - 1)


def has_line_break_or_tab(c: str | Column) -> Column:
    """True when a text cannot be written into one tab-separated field."""
    return col_of(c).rlike("[\\t\\n\\r]")


def ordered_product(terms: str | Column, start: str | Column) -> Column:
    """Multiply ``start`` by the ``p`` field of each struct in ``terms`` after
    sorting the structs (by their first field, the position).

    Floating-point products depend on order, so the fold is done in position
    order, starting from ``start``, to give reproducible scores."""
    return F.aggregate(F.array_sort(col_of(terms)), col_of(start), lambda acc, t: acc * t["p"])


def ordered_sum(terms: str | Column, start: str | Column) -> Column:
    """Like :func:`ordered_product` but adds the ``p`` fields."""
    return F.aggregate(F.array_sort(col_of(terms)), col_of(start), lambda acc, t: acc + t["p"])


def first_missing_rank(ranks: str | Column) -> Column:
    """The smallest integer from 1 that is not in a sorted array of distinct
    positive integers."""
    return F.aggregate(
        F.array_sort(col_of(ranks)),
        F.lit(1),
        lambda m, r: F.when(r == m, m + 1).otherwise(m),
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / micros_per_day).cast("int"))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
