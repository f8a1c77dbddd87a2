import pytest

from catbayes.llm.language_id import Profiles, learn_profiles, predicted_languages, with_language


def test_held_out_accuracy(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = predicted_languages(spark, tables_dir).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_distance_by_hand():
    # "ab" starts with the n-grams a and b; its five others are in no profile.
    profiles = Profiles({"x": [ord("a"), ord("b")], "y": [ord("b"), ord("a")]})
    assert profiles.nearest("ab") == ("x", pytest.approx(1 - 5 / 7))
    assert profiles.nearest("12 !")[0] == "und"


def test_odd_rows(odd_docs, no_docs):
    profiles = learn_profiles(odd_docs)
    got = {r.text: r.language for r in with_language(odd_docs, profiles).collect()}
    assert got[None] == got[""] == got["123 456"] == ("und", 0.0)
    assert got["same words here"].lang == "en"
    nothing = learn_profiles(no_docs)
    assert {r.language.lang for r in with_language(odd_docs, nothing).collect()} == {"und"}
    assert with_language(no_docs, profiles).count() == 0
