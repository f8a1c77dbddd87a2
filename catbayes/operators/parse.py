"""Turning raw text lines into labelled feature vectors.

Two line layouts exist:

* labelled lines, ``v0<TAB>v1<TAB>...<TAB>label`` -- the input of every
  counting and scoring job;
* raw comma records, ``v0,v1,...,label`` -- the survey export, which is
  cut at its last comma into a body and a label before it is used.

Values are opaque strings: nothing is trimmed, case-folded or normalised, so
``' low'``, ``'Mid'`` and ``'?'`` are ordinary values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catbayes.functions.columns import TAB, all_but_last, last_field, split_fields, strip_final_cr


def parse_labelled(lines: DataFrame, value_col: str = "value", sep: str = TAB,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per line with ``accepted``, ``features`` and ``label`` added.

    ``keep`` lists the input columns carried along (default: all but the
    value).  Rejected lines stay in the output with ``accepted = false`` so
    callers can quarantine them; use :func:`accepted_lines` to drop them."""
    keep = [c for c in lines.columns if c != value_col] if keep is None else keep
    fields = split_fields(value_col, sep)
    staged = lines.select(*keep, fields.alias("_fields"))
    accepted = F.size("_fields") >= 2
    return staged.select(
        *keep,
        accepted.alias("accepted"),
        F.when(accepted, all_but_last("_fields")).alias("features"),
        F.when(accepted, last_field("_fields")).alias("label"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").drop("accepted")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).drop("accepted", "features", "label")


def split_last_comma(lines: DataFrame, value_col: str = "value",
                     keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Cut each line at its last ``sep`` into ``body`` and ``label``.

    One final carriage return is dropped first.  A line is accepted when it is
    longer than one character and holds the separator; everything else is kept
    with ``accepted = false``.  Body and label are exact: other separators,
    tabs, quotes and blanks stay, so ``'39, x, >50K'`` has the label
    ``' >50K'`` and ``'a,b,'`` an empty label."""
    keep = [c for c in lines.columns if c != value_col] if keep is None else keep
    staged = lines.select(*keep, strip_final_cr(value_col).alias("_text"))
    text = F.col("_text")
    accepted = (F.length(text) > 1) & (F.instr(text, sep) > 0)
    return staged.select(
        *keep,
        accepted.alias("accepted"),
        F.when(accepted, F.regexp_extract(text, "(?s)^(.*)" + _lit_regex(sep), 1)).alias("body"),
        F.when(accepted, F.substring_index(text, sep, -1)).alias("label"),
    )


def _lit_regex(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_body_fields(prepared: DataFrame, body_col: str = "body", sep: str = ",") -> DataFrame:
    """Split a prepared body at every ``sep`` into ``features``.

    Trailing empty fields are removed and nothing is trimmed, so
    ``' private'`` and ``'private'`` stay different.  A body without any
    non-empty field is rejected (``accepted = false``); rows already rejected
    stay rejected."""
    stripped = F.regexp_replace(F.col(body_col), _lit_regex(sep) + "+\\z", "")
    staged = prepared.withColumn("_stripped", stripped)
    ok = F.length("_stripped") > 0
    if "accepted" in prepared.columns:
        ok = F.col("accepted") & ok
    return (staged.withColumn("accepted", F.coalesce(ok, F.lit(False)))
            .withColumn("features", F.when(F.col("accepted"),
                                           F.split("_stripped", _lit_regex(sep), -1)))
            .drop("_stripped"))
