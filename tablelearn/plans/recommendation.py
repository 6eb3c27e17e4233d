"""Recommendation jobs: explicit ALS on the ratings, hold-out ALS on the second export, implicit ALS.

Repeated (user, item) ratings stay separate rows throughout: the model sees each rating row, and
every rating row is scored in place (one prediction per row, never a pair-to-pair join).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.formatting import shortest_decimals
from tablelearn.operators.als import FactorModel, fit_als
from tablelearn.operators.ingest import parse_colon_ratings, parse_ratings
from tablelearn.operators.split import assign_split, train_test_split
from tablelearn.operators.top_products import top_products
from tablelearn.plans.common import ingest_table, parse_table, valid_ratings, write_and_read, write_table
from tablelearn.session import output_dir, scratch_dir
from tablelearn.sources.tables import read_table

TOP_K = 10
EXPLICIT = dict(rank=10, iterations=10, reg=0.01, seed=11)
HOLDOUT = dict(rank=10, iterations=20, reg=1.0, seed=11)
IMPLICIT = dict(rank=10, iterations=20, reg=1.0, alpha=1.0, seed=11, implicit=True)
HOLDOUT_FRACTION = 0.8
NEUTRAL_RATING = 2.5


def ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_ratings(spark, source_dir)


def colon_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_table(spark, source_dir, "colon_rating_lines").accepted


def _typed_once(rows: DataFrame) -> DataFrame:
    """A written copy of parsed ratings. A fit reads its rows more than once and scoring reads them again; parsing
    and de-duplicating the lines each time would cost more than the fit."""
    return write_and_read(rows.sparkSession, rows, scratch_dir(rows.sparkSession, "ratings"))


def _explicit(spark: SparkSession, source_dir: str, *place: str) -> tuple[FactorModel, DataFrame]:
    """The explicit model and the ratings it was fitted on, with the columns ``place`` beside user, item and rating."""
    rows = _typed_once(ratings(spark, source_dir).select("user_id", "item_id", "rating", *place))
    return fit_als(rows, **EXPLICIT), rows


def distinct_rating_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user (the user column) with at least one valid rating; copies of a line can't change them."""
    parsed = parse_ratings(read_table(spark, source_dir, "rating_lines"))
    return parsed.where(F.col("reason").isNull()).select("user_id").distinct()


def als_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """side, id, factors of every user and item of the explicit rank-10 model."""
    model, _ = _explicit(spark, source_dir)
    return model.factors()


def als_rating_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid rating row with its prediction (double dot product of the factors)."""
    model, rows = _explicit(spark, source_dir, "file", "line_no")
    return model.score(rows).select("file", "line_no", "user_id", "item_id", "rating", "prediction")


def als_train_mse(spark: SparkSession, source_dir: str) -> DataFrame:
    """n_ratings and the mean squared error over the training rating rows."""
    model, rows = _explicit(spark, source_dir)
    scored = model.score(rows)
    return scored.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg((F.col("rating") - F.col("prediction")) ** 2).alias("train_mse"),
    )


def recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    model, _ = _explicit(spark, source_dir)
    return model.recommend(TOP_K)


def format_recommendations(recs: DataFrame) -> DataFrame:
    """user_id, value = 'item:score,' for each rank in order (trailing comma included)."""
    entry = F.concat(F.col("item_id").cast("string"), F.lit(":"), shortest_decimals("score"), F.lit(","))
    grouped = recs.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", entry.alias("e")))).alias("es"))
    return grouped.select("user_id", F.array_join(F.transform("es", lambda s: s["e"]), "").alias("value"))


def recommendation_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return format_recommendations(recommendations(spark, source_dir))


def als_recommend_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Whole job: writes factors, training error and recommendation tables; returns the top-k rows.

    After the fit, the three outputs depend only on the model and the written ratings, so they are
    produced concurrently from separate threads.
    """
    out = output_dir(spark, "als_recommend_job", output)
    rows = ingest_table(spark, source_dir, "rating_lines", f"{out}/ratings")
    model = fit_als(rows, **EXPLICIT)
    train_mse = model.score(rows).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg((F.col("rating") - F.col("prediction")) ** 2).alias("train_mse")
    )

    def write_recommendations() -> DataFrame:
        recs = write_and_read(spark, model.recommend(TOP_K), f"{out}/recommendations")
        write_table(format_recommendations(recs), f"{out}/recommendation_lines")
        return recs

    with ThreadPoolExecutor(max_workers=3) as pool:
        recs = pool.submit(write_recommendations)
        others = [pool.submit(write_table, model.factors(), f"{out}/factors"), pool.submit(write_table, train_mse, f"{out}/train_mse")]
        for done in others:
            done.result()
        return recs.result()


def recent_users(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """user_id of everyone with a valid second-export rating that arrived in the newest ``days`` days."""
    parsed = parse_colon_ratings(read_table(spark, source_dir, "colon_rating_lines")).where(F.col("reason").isNull())
    newest = parsed.agg(F.max("received_at")).first()[0]
    since = F.lit(newest).cast("timestamp") - F.expr(f"make_dt_interval({int(days)})")
    return parsed.where(F.col("received_at") >= since).select("user_id").distinct()


def recommend_chosen_users(spark: SparkSession, source_dir: str, users: DataFrame | None = None) -> DataFrame:
    """The top 10 items of chosen users only: those in ``users`` (a table with user_id), by default the
    recently active ones. Users without a valid rating have no rows."""
    model, _ = _explicit(spark, source_dir)
    return model.recommend(TOP_K, recent_users(spark, source_dir) if users is None else users)


def similar_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every item, the 10 items with the most similar factors, for "more like this" lists."""
    model, _ = _explicit(spark, source_dir)
    return model.similar_items(TOP_K)


TUNED_REGULARISATIONS = (0.01, 0.1, 1.0)


def als_tuning_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Choose the regularisation on validation ratings and report the error on unseen test ratings.

    Keyed 60/20/20 split. One row per regularisation: regularisation, n_train, n_validation, n_test,
    validation_rmse, test_rmse, baseline_rmse (always guessing the mean training rating), chosen. Ratings
    whose user or item has no training row are left out. The chosen model's factors are written.
    """
    out = output_dir(spark, "als_tuning_job", output)
    rows = assign_split(ingest_table(spark, source_dir, "rating_lines", f"{out}/ratings"), 0.6)
    train = rows.where("side = 'train'")
    held_out = rows.where("side = 'test'").withColumn("validation", F.col("u") < F.lit(0.8))
    totals = train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")).first()

    def measured(reg: float) -> tuple:
        model = fit_als(train, **{**EXPLICIT, "reg": reg})
        error = (F.col("rating") - F.col("prediction")) ** 2
        guess = (F.col("rating") - F.lit(totals["mean"])) ** 2
        validation, test = F.col("validation"), ~F.col("validation")
        row = model.score(held_out).agg(
            F.count_if(validation),
            F.count_if(test),
            F.sqrt(F.avg(F.when(validation, error))),
            F.sqrt(F.avg(F.when(test, error))),
            F.sqrt(F.avg(F.when(test, guess))),
        ).first()
        return model, (reg, totals["n"], *row)

    with ThreadPoolExecutor(max_workers=len(TUNED_REGULARISATIONS)) as pool:
        fits = list(pool.map(measured, TUNED_REGULARISATIONS))
    model, best = min(fits, key=lambda fit: (math.inf if fit[1][4] is None else fit[1][4], fit[1][0]))
    write_table(model.factors(), f"{out}/factors")
    schema = (
        "regularisation double, n_train bigint, n_validation bigint, n_test bigint, "
        "validation_rmse double, test_rmse double, baseline_rmse double, chosen boolean"
    )
    return spark.createDataFrame([(*row, row[0] == best[0]) for _, row in fits], schema)


# -- hold-out evaluation on the second export ----------------------------------------------------

def _holdout(spark: SparkSession, rows: DataFrame, params: dict, rating_col: str = "rating"):
    train, test = train_test_split(rows, HOLDOUT_FRACTION)
    model = fit_als(train, rating_col=rating_col, **params)
    return model, train, test


def _rmse_cols(target: str, pred: str, name: str):
    return F.sqrt(F.avg((F.col(target) - F.col(pred)) ** 2)).alias(name)


def als_holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    model, _, test = _holdout(spark, _typed_once(colon_ratings(spark, source_dir)), HOLDOUT)
    return model.score(test).select("file", "line_no", "user_id", "item_id", "rating", "prediction")


def als_holdout_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Whole job; one row: n_ratings, n_users, n_items, n_train, n_test, n_test_scored, train/test RMSE."""
    out = output_dir(spark, "als_holdout_job", output)
    rows = ingest_table(spark, source_dir, "colon_rating_lines", f"{out}/ratings")
    model, train, test = _holdout(spark, rows, HOLDOUT)
    scored = model.score(test).select("file", "line_no", "user_id", "item_id", "rating", "prediction")
    totals = assign_split(rows, HOLDOUT_FRACTION).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        *_side_counts(),
    )
    errors = model.score(train).agg(_rmse_cols("rating", "prediction", "train_rmse"))
    return _evaluated(spark, model, out, totals, errors, scored, "test_predictions", _rmse_cols("rating", "prediction", "test_rmse"))


def _side_counts() -> list[Column]:
    return [F.count_if(F.col("side") == side).alias(f"n_{side}") for side in ("train", "test")]


def _evaluated(spark: SparkSession, model: FactorModel, out: str, totals: DataFrame, errors: DataFrame, scored: DataFrame,
               name: str, test_rmse: Column) -> DataFrame:
    """Write the factors and the scored test rows while counting rows and measuring the training error; all
    four depend only on the model and the written ratings. Returns the counts and errors as one row."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = pool.submit(write_table, model.factors(), f"{out}/factors")
        first = [pool.submit(one_row.first) for one_row in (totals, errors)]
        tested = pool.submit(write_and_read, spark, scored, f"{out}/{name}").result().agg(F.count(F.lit(1)).alias("n_test_scored"), test_rmse)
        written.result()
        counts, trained = (done.result() for done in first)
    known = [F.lit(n).cast("long").alias(c) for c, n in counts.asDict().items()]
    return tested.select(*known, "n_test_scored", F.lit(trained["train_rmse"]).cast("double").alias("train_rmse"), "test_rmse")


# -- implicit feedback ----------------------------------------------------------------------------

def implicit_preferences(rows: DataFrame) -> DataFrame:
    """strength = rating - 2.5 (negative is dislike); liked = 1.0 when strength > 0 else 0.0."""
    strength = F.col("rating") - F.lit(NEUTRAL_RATING)
    return rows.withColumn("strength", strength).withColumn("liked", F.when(strength > 0, 1.0).otherwise(0.0))


def implicit_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return implicit_preferences(colon_ratings(spark, source_dir)).select(
        "user_id", "item_id", "strength", "liked", "file", "line_no"
    )


def clamped_scores(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Scores of rows with known user and item, limited to [0, 1]; unknown ids are dropped first."""
    scored = model.score(rows, "raw_score")
    return scored.withColumn("score", F.least(F.greatest(F.col("raw_score"), F.lit(0.0)), F.lit(1.0)))


def clamp_implicit_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    prefs = implicit_preferences(_typed_once(colon_ratings(spark, source_dir)))
    model, _, test = _holdout(spark, prefs, IMPLICIT, rating_col="strength")
    return clamped_scores(model, test).select("file", "line_no", "user_id", "item_id", "liked", "score")


def als_implicit_holdout_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Whole job; one row: n_train, n_test, n_test_scored, train_rmse, test_rmse (clamped vs liked)."""
    out = output_dir(spark, "als_implicit_holdout_job", output)
    rows = ingest_table(spark, source_dir, "colon_rating_lines", f"{out}/ratings")
    prefs = implicit_preferences(rows)
    model, train, test = _holdout(spark, prefs, IMPLICIT, rating_col="strength")
    scored = clamped_scores(model, test).select("file", "line_no", "user_id", "item_id", "liked", "score")
    totals = assign_split(rows, HOLDOUT_FRACTION).agg(*_side_counts())
    errors = clamped_scores(model, train).agg(_rmse_cols("liked", "score", "train_rmse"))
    return _evaluated(spark, model, out, totals, errors, scored, "test_scores", _rmse_cols("liked", "score", "test_rmse"))


def als_ranking_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """How many held-out liked items stand in each user's top 10, beside recommending the most liked items.

    One row per method ('model', 'popular'): method, n_users, n_relevant, n_hits, precision, recall, hit_rate.
    A user's candidates are the items with a training row that the user did not rate in training; relevant
    are those that the user likes in a test row. Users with a training row and a relevant item count.
    """
    out = output_dir(spark, "als_ranking_job", output)
    prefs = implicit_preferences(ingest_table(spark, source_dir, "colon_rating_lines", f"{out}/ratings"))
    model, train, test = _holdout(spark, prefs, IMPLICIT, rating_col="strength")
    rated = train.select("user_id", "item_id").distinct()
    liked = test.where("liked = 1").select("user_id", "item_id").distinct()
    relevant = write_and_read(
        spark,
        liked.join(rated, ["user_id", "item_id"], "left_anti")
        .join(model.user_factors.select("user_id"), "user_id", "left_semi")
        .join(model.item_factors.select("item_id"), "item_id", "left_semi"),
        f"{out}/relevant",
    )
    users = model.user_factors.join(relevant, "user_id", "left_semi")
    rated = rated.join(relevant, "user_id", "left_semi")
    # The number of likes as a product of one-component vectors, so both methods take the same path.
    likes = train.groupBy("item_id").agg(F.array(F.sum("liked")).alias("likes"))
    sides = {"model": (users, model.item_factors), "popular": (users.select("user_id", F.array(F.lit(1.0))), likes)}
    results = []
    for method, (left, right) in sides.items():
        top = top_products(left, right, TOP_K, skip=rated).toDF("user_id", "rank", "item_id", "score")
        top = write_and_read(spark, top, f"{out}/top_{method}").withColumn("hit", F.lit(1))
        per_user = relevant.join(top, ["user_id", "item_id"], "left").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("relevant"), F.count("hit").alias("hits")
        )
        n_users, n_relevant, n_hits = F.count(F.lit(1)), F.coalesce(F.sum("relevant"), F.lit(0)), F.coalesce(F.sum("hits"), F.lit(0))
        results.append(
            per_user.agg(
                F.lit(method).alias("method"),
                n_users.alias("n_users"),
                n_relevant.alias("n_relevant"),
                n_hits.alias("n_hits"),
                F.try_divide(n_hits.cast("double"), TOP_K * n_users).alias("precision"),
                F.try_divide(n_hits.cast("double"), n_relevant).alias("recall"),
                F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
            )
        )
    return results[0].unionByName(results[1])


# Bands of a user's training rating count, as (name, lowest count); a band runs up to the next one.
ACTIVITY_BANDS = [("cold", 0), ("1-2", 1), ("3-9", 3), ("10-99", 10), ("100+", 100)]


def _activity_band(n: Column) -> Column:
    expr = None
    for name, low in reversed(ACTIVITY_BANDS):
        expr = F.when(n >= low, F.lit(name)) if expr is None else expr.when(n >= low, F.lit(name))
    return expr


def als_holdout_rmse_by_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out error of the explicit second-export model by the user's training activity.

    One row per band of training rating counts (cold = none, 1-2, 3-9, 10-99, 100+): n_users
    (distinct test users in the band), n_test (test rows), n_scored (rows whose user and item have
    factors), test_rmse over the scored rows (null when none). Cold users have no factors, so their
    rows are counted but never scored. Per-user training counts are one partial-then-final
    aggregate; they join the test rows on user_id, a shuffle join that adaptive execution splits
    for heavy users when the count table is too large to broadcast.
    """
    model, train, test = _holdout(spark, _typed_once(colon_ratings(spark, source_dir)), HOLDOUT)
    activity = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    banded = test.join(activity, "user_id", "left").withColumn("band", _activity_band(F.coalesce("n_train", F.lit(0))))
    scored = model.score(banded.select("file", "line_no", "user_id", "item_id", "rating"))
    errors = scored.select("file", "line_no", ((F.col("rating") - F.col("prediction")) ** 2).alias("sq"))
    rows = banded.join(errors, ["file", "line_no"], "left")
    per_band = rows.groupBy("band").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_test"),
        F.count("sq").alias("n_scored"),
        F.sqrt(F.avg("sq")).alias("test_rmse"),
    )
    order = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(ACTIVITY_BANDS)], "band string, band_order int")
    return order.join(per_band, "band", "inner").orderBy("band_order").select(
        F.col("band").alias("activity"), "n_users", "n_test", "n_scored", "test_rmse"
    )
