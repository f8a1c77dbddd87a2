"""DuckDB SQL restating what the line-table jobs return, over views named
after the tables.  The test suite runs these next to the Spark jobs and
compares the results; they are specifications, not an execution path.

Lines are parsed as the jobs parse them: one final carriage return dropped,
trailing tabs removed, split at every tab, at least two fields kept.
"""

# Parsed lines of a table (placeholders {table} and {extra}, more columns to
# keep): line_id, extra..., features, label.
_PARSED = """
SELECT line_id, {extra} f[1:len(f) - 1] AS features, f[len(f)] AS label
FROM (SELECT line_id, {extra}
             string_split(regexp_replace(regexp_replace(value, '\\r$', ''), '\\t+$', ''), chr(9)) AS f
      FROM {table})
WHERE len(f) >= 2
"""

# The model of the rows of ``tr`` and the scores of the distinct vectors of
# ``te`` (both: line_id, features, label), with the verdicts of ``te``.
_SCORING = """
cc AS (SELECT label, count(*) AS n FROM tr GROUP BY label),
pri AS (SELECT label, n::DOUBLE / (sum(n) OVER ())::DOUBLE AS prior FROM cc),
fc AS (SELECT pos, value, label, count(*) AS n
       FROM (SELECT unnest(range(len(features))) AS pos, unnest(features) AS value, label FROM tr)
       GROUP BY ALL),
lik AS (SELECT pos, value, label, n::DOUBLE / (sum(n) OVER (PARTITION BY label))::DOUBLE AS p FROM fc),
vec AS (SELECT DISTINCT features FROM te),
cell AS (SELECT features, unnest(range(len(features))) AS pos, unnest(features) AS value FROM vec),
sc AS (SELECT c.features, k.label,
              list_reduce(list_prepend(k.prior, list(coalesce(l.p, 1.0) ORDER BY c.pos)),
                          lambda a, b: a * b) AS score
       FROM cell c CROSS JOIN pri k
       LEFT JOIN lik l ON l.pos = c.pos AND l.value = c.value AND l.label = k.label
       GROUP BY c.features, k.label, k.prior),
best AS (SELECT features, label AS prediction FROM sc WHERE score > 0
         QUALIFY row_number() OVER (PARTITION BY features ORDER BY score DESC, label) = 1),
verdicts AS (SELECT t.*, b.prediction,
                    coalesce(b.prediction = t.label, false) AS correct
             FROM te t LEFT JOIN best b USING (features))
"""

# The model of the training lines and the scores of the distinct test vectors.
_MODEL_AND_SCORES = f"""
tr AS ({_PARSED.format(table="train_lines", extra="")}),
te AS ({_PARSED.format(table="test_lines", extra="landed_at,")}),
{_SCORING}"""

# Raw comma lines cut at the last comma, rejoined with a tab and parsed as
# labelled lines; line_id % 5 = 0 are test lines.
_SURVEY_ROWS = """
prep AS (SELECT line_id, regexp_replace(value, '\r$', '') AS t FROM survey_lines),
joined AS (SELECT line_id, regexp_extract(t, '(?s)^(.*),', 1) || chr(9) || regexp_extract(t, '(?s)([^,]*)$', 1) AS value
           FROM prep WHERE length(t) > 1 AND contains(t, ',')),
rows AS (SELECT line_id, f[1:len(f) - 1] AS features, f[len(f)] AS label
         FROM (SELECT line_id,
                      string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\t+$', ''), chr(9)) AS f
               FROM joined)
         WHERE len(f) >= 2),
tr AS (SELECT * FROM rows WHERE line_id % 5 <> 0),
te AS (SELECT * FROM rows WHERE line_id % 5 = 0),
"""

SURVEY_HOLDOUT_TALLY_SQL = f"""
WITH {_SURVEY_ROWS}{_SCORING}
SELECT correct, count(*) AS n FROM verdicts GROUP BY correct
"""

HOLDOUT_TALLY_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT correct, count(*) AS n FROM verdicts GROUP BY correct
"""

TEST_LINE_VERDICTS_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT line_id, prediction, correct FROM verdicts
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT label, prediction, count(*) AS n FROM verdicts GROUP BY ALL
"""

HOLDOUT_ACCURACY_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT count(*) AS n, count(*) FILTER (WHERE correct) AS correct,
       (count(*) FILTER (WHERE correct))::DOUBLE / nullif(count(*), 0) AS accuracy
FROM verdicts
"""

VECTOR_PREDICTIONS_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT v.features, b.prediction FROM vec v LEFT JOIN best b USING (features)
"""

CLASS_SCORES_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT features, label, score FROM sc
"""

CLASS_COUNTS_SQL = f"""
WITH tr AS ({_PARSED.format(table="train_lines", extra="")})
SELECT label, count(*) AS n FROM tr GROUP BY label
"""

FEATURE_COUNTS_SQL = f"""
WITH tr AS ({_PARSED.format(table="train_lines", extra="")})
SELECT pos::INTEGER AS pos, value, label, count(*) AS n
FROM (SELECT unnest(range(len(features))) AS pos, unnest(features) AS value, label FROM tr)
GROUP BY ALL
"""

MODEL_TABLE_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT f.pos::INTEGER AS pos, f.value, f.label, f.n, l.p, k.prior
FROM fc f JOIN lik l USING (pos, value, label) JOIN pri k USING (label)
"""

TRAINING_ROW_COUNT_SQL = """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE len(f) >= 2) AS accepted,
       count(*) FILTER (WHERE len(f) < 2) AS rejected
FROM (SELECT string_split(regexp_replace(regexp_replace(value, '\\r$', ''), '\\t+$', ''), chr(9)) AS f
      FROM train_lines)
"""

VERDICT_TALLY_SQL = """
SELECT f[len(f)] AS verdict, count(*) AS n
FROM (SELECT string_split(regexp_replace(regexp_replace(value, '\\r$', ''), '\\t+$', ''), chr(9)) AS f
      FROM verdict_lines)
WHERE len(f) >= 2
GROUP BY ALL
"""

LABEL_AGREEMENT_SQL = f"""
WITH p AS ({_PARSED.format(table="prediction_lines", extra="")}),
     t AS ({_PARSED.format(table="test_lines", extra="")})
SELECT features, count(DISTINCT label) = 1 AS agree
FROM (SELECT features, label FROM p UNION ALL SELECT features, label FROM t)
GROUP BY features
"""

VECTOR_CONFLICTS_SQL = f"""
WITH tr AS ({_PARSED.format(table="train_lines", extra="")})
SELECT features, count(*) AS n, count(DISTINCT label) AS labels, count(DISTINCT label) = 1 AS agree
FROM tr GROUP BY features
"""

LANDING_DAY_ACCURACY_SQL = f"""
WITH {_MODEL_AND_SCORES}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, count(*) AS n,
       count(*) FILTER (WHERE correct) AS correct,
       (count(*) FILTER (WHERE correct))::DOUBLE / count(*) AS accuracy
FROM verdicts GROUP BY ALL
"""
