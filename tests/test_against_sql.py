"""The line-table jobs compared with their DuckDB restatements."""

import glob
import math
import os

import duckdb
import pytest

from catbayes.plans import evaluation, reference_sql, survey, training

CASES = [
    (training.count_classes, reference_sql.CLASS_COUNTS_SQL),
    (training.count_attribute_values, reference_sql.FEATURE_COUNTS_SQL),
    (training.fit_model, reference_sql.MODEL_TABLE_SQL),
    (training.merge_half_models, reference_sql.MODEL_TABLE_SQL),
    (training.training_row_count, reference_sql.TRAINING_ROW_COUNT_SQL),
    (training.training_vector_conflicts, reference_sql.VECTOR_CONFLICTS_SQL),
    (evaluation.classify_test_lines, reference_sql.TEST_LINE_VERDICTS_SQL),
    (evaluation.evaluate_holdout, reference_sql.HOLDOUT_TALLY_SQL),
    (evaluation.accuracy_by_landing_day, reference_sql.LANDING_DAY_ACCURACY_SQL),
    (evaluation.confusion_matrix, reference_sql.CONFUSION_MATRIX_SQL),
    (evaluation.predict_vectors, reference_sql.VECTOR_PREDICTIONS_SQL),
    (evaluation.class_scores, reference_sql.CLASS_SCORES_SQL),
    (evaluation.tally_verdicts, reference_sql.VERDICT_TALLY_SQL),
    (evaluation.verify_label_agreement, reference_sql.LABEL_AGREEMENT_SQL),
    (survey.survey_holdout_tally, reference_sql.SURVEY_HOLDOUT_TALLY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.12g}")) if not math.isnan(v) else ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    df = job(spark, tables_dir)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    res = duck.execute(sql)
    names = [d[0] for d in res.description]
    want = sorted((tuple(_norm(row[names.index(c)]) for c in cols) for row in res.fetchall()), key=repr)
    assert got == want
