"""Scoring feature vectors against priors and likelihoods.

For a vector x and a class c the score is

    prior(c) * p(0, x_0, c) * p(1, x_1, c) * ...

multiplied in position order as doubles.  Positions whose (pos, value, class)
has no likelihood are skipped (a factor of 1) unless ``unseen="zero"``.  The
prediction is the class with the largest score above 0; ties go to the
smallest label in byte order; no positive score means no prediction.

Plan shape, built for large test sets and large models:

1. each distinct vector is scored once (callers pass distinct vectors and
   join the predictions back to their rows) and written with a number, which
   stands for it in all shuffles;
2. the vector's cells are equi-joined with the likelihood table on
   (pos, value) -- Spark broadcasts the table when its measured size allows
   and sort-merges otherwise, so the model never has to fit in memory;
3. the matches are folded per (vector, class) and reduced per vector where
   they are: the vectors are dealt out by their number before, so a model
   small enough to be broadcast leaves nothing to shuffle;
4. classes that matched nothing score their prior alone.  Instead of pairing
   every vector with every class, the classes are ranked by
   (prior desc, label asc) and each vector looks up the first rank it did not
   match -- the best class among the unmatched ones -- with one more
   equi-join.  The work is proportional to the matches, not to
   vectors x classes.

Jobs that need the score of every class keep one row per vector with an array
of scores.

``by`` columns score against several models at once (folds, sites, model
versions): vectors and model tables carrying the same ``by`` values belong
together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catbayes.functions.columns import first_missing_rank, ordered_product, ordered_sum
from catbayes.sources.storage import run_folder, written

VECTORS_AT_ONCE = 100_000
#: Positions of a model that get a column each while vectors are scored.
COLUMNS = 50


def ranked_classes(priors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., label, prior, class_rank``: classes ordered by prior
    descending, then label.  The window runs over the class table, one row
    per class and model."""
    w = Window.partitionBy(*by).orderBy(F.desc("prior"), F.asc("label"))
    return priors.select(*by, "label", "prior").withColumn("class_rank", F.row_number().over(w))


def numbered(vectors: DataFrame, by: Sequence[str], vec: str, keep: Sequence[str] = ()) -> DataFrame:
    """``by..., vec, keep..., _vector``: the vectors written with a number each."""
    spark = vectors.sparkSession
    rows = vectors.select(*by, vec, *keep, F.monotonically_increasing_id().alias("_vector"))
    stored = written(rows, run_folder(spark, "vectors"))
    # Dealt out for equal shares whose cells a task can sort in memory.
    parts = max(spark.sparkContext.defaultParallelism, -(-stored.count() // VECTORS_AT_ONCE))
    return stored.repartition(parts, "_vector")


def _stored(table: DataFrame) -> DataFrame:
    """A table derived from the model, written so that Spark knows its size
    and broadcasts it if it is small."""
    return written(table, run_folder(table.sparkSession, "scoring"))


def _start(prior: Column, log_space: bool) -> Column:
    return F.ln(prior) if log_space else prior


def _width(vec: str) -> Column:
    return F.size(F.filter(F.col(vec), lambda v: v.isNotNull()))


def one_term_each(likelihoods: DataFrame, by: Sequence[str]) -> list[int] | None:
    """The positions of a model in order; None if there are more than
    ``COLUMNS`` or a class has several likelihoods for the same value."""
    found = likelihoods.select("pos").distinct().limit(COLUMNS + 1).collect()
    repeated = likelihoods.groupBy(*by, "pos", "value", "label").count().where("count > 1")
    return None if len(found) > COLUMNS or not repeated.isEmpty() else sorted(r.pos for r in found)


def class_hit_scores(vectors: DataFrame, classes: DataFrame, likelihoods: DataFrame,
                     by: Sequence[str] = (), vec: str = "features", log_space: bool = False,
                     unseen: str = "skip") -> DataFrame:
    """Scores of the :func:`ranked_classes` that each of the :func:`numbered`
    vectors matches at least once: ``_vector, label, class_rank, score``."""
    by = list(by)
    term = F.ln("p") if log_space else F.col("p")
    lik = _stored(likelihoods.select(*by, "pos", "value", "label", term.alias("t")).join(classes, [*by, "label"]))
    cells = (vectors.select(*by, "_vector", _width(vec).alias("_width"), F.posexplode(vec).alias("pos", "value"))
             .where(F.col("value").isNotNull()))
    matches = cells.join(lik, [*by, "pos", "value"]).groupBy("_vector", "label", "prior", "class_rank")
    count = F.count(F.lit(1)).alias("_n"), F.first("_width").alias("_width")
    start = _start(F.col("prior"), log_space)
    positions = one_term_each(lik, by)
    if positions is None:
        per_class = matches.agg(*count, F.collect_list(F.struct("pos", F.col("t").alias("p"))).alias("terms"))
        score = (ordered_sum if log_space else ordered_product)("terms", start)
    else:  # a column for each position is much faster than a list to sort
        per_class = matches.agg(*count, *(F.max(F.when(F.col("pos") == j, F.col("t"))).alias(f"_t{j}") for j in positions))
        score = start
        for j in positions:
            score = score + F.coalesce(f"_t{j}", F.lit(0.0)) if log_space else score * F.coalesce(f"_t{j}", F.lit(1.0))
    if unseen == "zero":
        score = F.when(F.col("_n") == F.col("_width"), score).otherwise(
            F.lit(float("-inf")) if log_space else F.lit(0.0))
    elif unseen != "skip":
        raise ValueError(f"unknown unseen rule {unseen!r}")
    return per_class.select("_vector", "label", "class_rank", score.alias("score"))


def best_class(vectors: DataFrame, priors: DataFrame, likelihoods: DataFrame,
               by: Sequence[str] = (), vec: str = "features", log_space: bool = False,
               unseen: str = "skip", keep: Sequence[str] = ()) -> DataFrame:
    """``by..., features, keep..., prediction, score`` for each distinct vector.

    In product space a class needs a score above 0 to be predicted; in log
    space (sums of logarithms, no underflow) any finite score counts."""
    by = list(by)
    vectors = numbered(vectors, by, vec, keep)
    classes = _stored(ranked_classes(priors, by))
    per_class = class_hit_scores(vectors, classes, likelihoods, by, vec, log_space, unseen)
    valid = F.col("score") > (F.lit(float("-inf")) if log_space else F.lit(0.0))
    per_vec = per_class.groupBy("_vector").agg(
        F.min(F.when(valid, F.struct((-F.col("score")).alias("neg"), F.col("label")))).alias("best"),
        F.collect_list("class_rank").alias("ranks"))
    fb_rank = first_missing_rank(F.coalesce(F.col("ranks"), F.array().cast("array<int>")))
    if unseen == "zero":
        # An unmatched class is ruled out unless the vector has no value at all.
        fb_rank = F.when(_width(vec) == 0, fb_rank)
    fallback = classes.select(*by, F.col("class_rank").alias("fb_rank"),
                              F.col("label").alias("fb_label"), F.col("prior").alias("fb_prior"))
    scored = (vectors.join(per_vec, "_vector", "left")
              .withColumn("fb_rank", fb_rank)
              .join(fallback, [*by, "fb_rank"], "left"))
    fb_score = _start(F.col("fb_prior"), log_space)
    fb_ok = fb_score > (F.lit(float("-inf")) if log_space else F.lit(0.0))
    fl = F.when(fb_ok, F.col("fb_label"))
    fs = F.when(fb_ok, fb_score)
    hl = F.col("best.label")
    hs = -F.col("best.neg")
    pick_hit = hl.isNotNull() & (fl.isNull() | (hs > fs) | ((hs == fs) & (hl < fl)))
    return scored.select(*by, vec, *keep,
                         F.when(pick_hit, hl).otherwise(fl).alias("prediction"),
                         F.when(pick_hit, hs).otherwise(fs).alias("score"))


def with_classes(vectors: DataFrame, classes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``vectors`` with ``classes``, an array of all classes of their model."""
    columns = [c for c in classes.columns if c not in by]
    of_model = F.sort_array(F.collect_list(F.struct("class_rank", *(c for c in columns if c != "class_rank"))))
    if not by:
        return vectors.crossJoin(classes.agg(of_model.alias("classes")))
    return vectors.join(classes.groupBy(*by).agg(of_model.alias("classes")), list(by))


def class_score_arrays(vectors: DataFrame, priors: DataFrame, likelihoods: DataFrame,
                       by: Sequence[str] = (), vec: str = "features", log_space: bool = False) -> DataFrame:
    """``by..., features, scores``: for each distinct vector an array of
    ``label, score`` for every class of the model, unmatched classes scoring
    their prior alone."""
    by = list(by)
    vectors = numbered(vectors, by, vec)
    classes = _stored(ranked_classes(priors, by))
    hits = (class_hit_scores(vectors, classes, likelihoods, by, vec, log_space).groupBy("_vector")
            .agg(F.map_from_entries(F.collect_list(F.struct("class_rank", "score"))).alias("_hits")))
    scores = F.transform("classes", lambda c: F.struct(c["label"].alias("label"), F.coalesce(
        F.try_element_at("_hits", c["class_rank"]), _start(c["prior"], log_space)).alias("score")))
    return with_classes(vectors.join(hits, "_vector", "left"), classes, by).select(*by, vec, scores.alias("scores"))


def all_class_scores(vectors: DataFrame, priors: DataFrame, likelihoods: DataFrame,
                     by: Sequence[str] = (), vec: str = "features",
                     log_space: bool = False) -> DataFrame:
    """:func:`class_score_arrays` with a row for each class:
    ``by..., features, label, score``."""
    return class_score_arrays(vectors, priors, likelihoods, by, vec, log_space).select(*by, vec, F.inline("scores"))


def smoothed_score_arrays(vectors: DataFrame, model, alphas: Sequence[float] = (1.0,),
                          vec: str = "features") -> DataFrame:
    """The :func:`numbered` vectors with ``smoothed``, an array of ``alpha,
    scores`` where ``scores`` holds ``label, s`` for every class.

    Every position of the vector contributes
    ``(n(j,v,c) + a) / (n(c) + a * (V(j) + 1))`` with ``n(j,v,c) = 0`` when
    unseen, V(j) being the number of distinct training values at position j
    (0 for positions that no training row reaches).  Priors are not smoothed.
    Logarithms are summed in position order from the log prior.  Several
    smoothing strengths ``a`` are evaluated in the same pass."""
    by = list(model.by)
    pri = model.priors().select(*by, "label", "prior", F.col("n").alias("n_c"))
    classes = _stored(ranked_classes(pri, by).join(pri.select(*by, "label", "n_c"), [*by, "label"]))
    # Each value with the classes that have it, as two arrays: ranks and counts.
    in_class = F.sort_array(F.collect_list(F.struct("class_rank", "n")))
    values = _stored(model.features.where(F.col("n") > 0).join(classes, [*by, "label"])
                     .groupBy(*by, "pos", "value").agg(in_class.alias("c"))
                     .select(*by, "pos", "value", F.col("c.class_rank").alias("ranks"), F.col("c.n").alias("n")))
    distinct_values = values.groupBy(*by, "pos").agg(F.count(F.lit(1)).alias("V"))
    cells = (vectors.select(*by, "_vector", F.posexplode(vec).alias("pos", "value"))
             .where(F.col("value").isNotNull())
             .join(values, [*by, "pos", "value"], "left").join(distinct_values, [*by, "pos"], "left")
             .groupBy("_vector")
             .agg(F.sort_array(F.collect_list(F.struct("pos", F.coalesce("V", F.lit(0)).alias("V"), "ranks", "n")))
                  .alias("_cells")))

    def log_score(c: Column, a: Column) -> Column:
        def add(total: Column, cell: Column) -> Column:
            n = F.get(cell["n"], (F.array_position(cell["ranks"], c["class_rank"]) - 1).cast("int"))
            return total + F.ln((F.coalesce(n, F.lit(0)) + a) / (c["n_c"] + a * (cell["V"] + 1)))

        return F.coalesce(F.aggregate("_cells", F.ln(c["prior"]), add), F.ln(c["prior"]))  # null: no values

    smoothed = F.transform(F.array(*[F.lit(float(a)) for a in alphas]), lambda a: F.struct(
        a.alias("alpha"), F.transform("classes", lambda c: F.struct(
            c["label"].alias("label"), log_score(c, a).alias("s"))).alias("scores")))
    return (with_classes(vectors.join(cells, "_vector", "left"), classes, by)
            .select(*vectors.columns, smoothed.alias("smoothed")))


def smoothed_class_scores(vectors: DataFrame, model, alphas: Sequence[float] = (1.0,),
                          vec: str = "features") -> DataFrame:
    """:func:`smoothed_score_arrays` with a row for each strength and class:
    ``by..., alpha, label, features, s``."""
    by = list(model.by)
    per_alpha = smoothed_score_arrays(numbered(vectors, by, vec), model, alphas, vec).select(*by, vec, F.inline("smoothed"))
    return per_alpha.select(*by, "alpha", vec, F.inline("scores")).select(*by, "alpha", "label", vec, "s")


def smoothed_predictions(vectors: DataFrame, model, alphas: Sequence[float] = (1.0,),
                         vec: str = "features") -> DataFrame:
    """``by..., features, predictions``: for each vector an array of ``alpha,
    prediction, log_score``.  The largest score wins, ties go to the smallest
    label."""
    by = list(model.by)

    def best(of_alpha: Column) -> Column:
        first = F.array_min(F.transform(of_alpha["scores"], lambda c: F.struct((-c["s"]).alias("neg"), c["label"].alias("label"))))
        return F.struct(of_alpha["alpha"].alias("alpha"), first["label"].alias("prediction"),
                        (-first["neg"]).alias("log_score"))

    return smoothed_score_arrays(numbered(vectors, by, vec), model, alphas, vec).select(
        *by, vec, F.transform("smoothed", best).alias("predictions"))


def smoothed_best_class(vectors: DataFrame, model, alphas: Sequence[float] = (1.0,),
                        vec: str = "features") -> DataFrame:
    """:func:`smoothed_predictions` with a row for each strength:
    ``by..., alpha, features, prediction, log_score``."""
    return (smoothed_predictions(vectors, model, alphas, vec).select(*model.by, vec, F.inline("predictions"))
            .select(*model.by, "alpha", vec, "prediction", "log_score").where("prediction IS NOT NULL"))
