"""Data-set summaries: keyed split sides, split counts, rating summaries and line quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import ingest as ing
from tablelearn.operators.split import assign_split
from tablelearn.plans.common import parse_table, valid_ratings, write_and_read
from tablelearn.session import scratch_dir
from tablelearn.sources.tables import read_table

# Training fraction of each labeled data set's keyed split.
SPLIT_FRACTIONS = {
    "count_vector_lines": 0.6,
    "qualitative_lines": 0.6,
    "libsvm_lines": 0.7,
    "regression_lines": 0.8,
    "colon_rating_lines": 0.8,
}


def keyed_split_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, file, line_no, u, side for every accepted row of the five labeled tables."""
    parts = []
    for table, fraction in SPLIT_FRACTIONS.items():
        rows = parse_table(spark, source_dir, table).accepted.select("file", "line_no")
        parts.append(assign_split(rows, fraction).select(F.lit(table).alias("table_name"), "file", "line_no", "u", "side"))
    return reduce(DataFrame.unionByName, parts)


def split_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, n_train, n_test, n_total per labeled table."""
    sides = keyed_split_assignment(spark, source_dir)
    return sides.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("side") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
        F.count(F.lit(1)).alias("n_total"),
    )


RATING_SOURCES = ("rating_lines", "colon_rating_lines")
SUMMARY_SOURCES = RATING_SOURCES + ("all",)


def _tagged_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """user_id, item_id and one 0/1 flag per ratings source, for every valid rating line."""
    parts = []
    for source in RATING_SOURCES:
        flags = [F.lit(1 if s == source else 0).alias(f"in_{s}") for s in RATING_SOURCES]
        rows = valid_ratings(spark, source_dir) if source == "rating_lines" else parse_table(spark, source_dir, source).accepted
        parts.append(rows.select("user_id", "item_id", *flags))
    return reduce(DataFrame.unionByName, parts)


def _summary_rows(values: Column) -> Column:
    return F.inline(values)


def _ratings_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """kind ('user' or 'item'), id, and its valid rating lines per source (n_<source>, n_all).

    Each rating is emitted under its user key and its item key and counted in one
    partial-then-final aggregate, so a hot item or a heavy user costs one partial row per task.
    """
    tagged = _tagged_ratings(spark, source_dir)
    keys = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
        F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("id")),
    )
    flags = [f"in_{s}" for s in RATING_SOURCES]
    return (
        tagged.select(F.explode(keys).alias("k"), *flags)
        .groupBy(F.col("k.kind").alias("kind"), F.col("k.id").alias("id"))
        .agg(*[F.sum(f).alias(f"n_{s}") for f, s in zip(flags, RATING_SOURCES)])
        .withColumn("n_all", sum((F.col(f"n_{s}") for s in RATING_SOURCES), F.lit(0)))
    )


def rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """source ('rating_lines', 'colon_rating_lines', 'all'), n_ratings, n_users, n_items, hot_item_share.

    Distinct counts are exact, and every parsed rating is read once: each row is emitted under two
    keys, ('user', user_id) and ('item', item_id), and one aggregate counts its rows per source with
    partial aggregation on every task, so a hot item or a heavy user costs one partial row per task.
    The three summary rows are then sums over that per-id table.
    """
    per_id = _ratings_per_id(spark, source_dir)
    item = F.col("kind") == "item"
    user = F.col("kind") == "user"
    aggs = []
    for s in SUMMARY_SOURCES:
        n = F.col(f"n_{s}")
        aggs += [
            F.coalesce(F.sum(F.when(item, n)), F.lit(0)).cast("long").alias(f"{s}_ratings"),
            F.count(F.when(user & (n > 0), 1)).alias(f"{s}_users"),
            F.count(F.when(item & (n > 0), 1)).alias(f"{s}_items"),
            F.max(F.when(item, n)).alias(f"{s}_top"),
        ]
    totals = per_id.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("source"),
                F.col(f"{s}_ratings").alias("n_ratings"),
                F.col(f"{s}_users").alias("n_users"),
                F.col(f"{s}_items").alias("n_items"),
                (F.col(f"{s}_top") / F.col(f"{s}_ratings")).alias("hot_item_share"),
            )
            for s in SUMMARY_SOURCES
        ]
    )
    return totals.select(_summary_rows(rows))


ACTIVITY_ACCURACY = 10_000


def rating_activity_profile(spark: SparkSession, source_dir: str, accuracy: int = ACTIVITY_ACCURACY) -> DataFrame:
    """How ratings spread over users and items, per source and for both sources together.

    One row per (source, kind) with kind 'user' or 'item': n_ids (ids with at least one valid
    rating), n_ratings, mean_per_id, the 50th, 90th and 99th percentiles and the maximum of
    ratings per id, and top_share (the busiest id's share of n_ratings). This is the skew that sizes
    the recommender's blocks and the scoring joins. Percentiles come from a bounded quantile
    sketch (rank error about 1/``accuracy``), never from holding a group's values in one task.
    The counts per id are written, so that the lines are parsed once and not again for each source.
    """
    per_id = write_and_read(spark, _ratings_per_id(spark, source_dir), scratch_dir(spark, "ratings-per-id"))
    parts = []
    for s in SUMMARY_SOURCES:
        n = F.col(f"n_{s}")
        active = per_id.where(n > 0)
        parts.append(
            active.groupBy("kind").agg(
                F.lit(s).alias("source"),
                F.count(F.lit(1)).alias("n_ids"),
                F.sum(n).cast("long").alias("n_ratings"),
                F.avg(n.cast("double")).alias("mean_per_id"),
                F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy).alias("q"),
                F.max(n).cast("long").alias("max_per_id"),
            )
        )
    profile = reduce(DataFrame.unionByName, parts)
    return profile.select(
        "source",
        "kind",
        "n_ids",
        "n_ratings",
        "mean_per_id",
        F.col("q")[0].cast("long").alias("p50_per_id"),
        F.col("q")[1].cast("long").alias("p90_per_id"),
        F.col("q")[2].cast("long").alias("p99_per_id"),
        "max_per_id",
        (F.col("max_per_id") / F.col("n_ratings")).alias("top_share"),
    )


APPROX_LG_K = 14


def approx_rating_summary(spark: SparkSession, source_dir: str, lg_k: int = APPROX_LG_K) -> DataFrame:
    """As the rating summary, with HyperLogLog distinct counts (about 0.8 % error at ``lg_k`` 14).

    One pass: per source a row count and fixed-size mergeable sketches of users and items (no
    shuffle of ids); the 'all' row merges the two sources' sketches.
    """
    tagged = _tagged_ratings(spark, source_dir)
    aggs = []
    for s in RATING_SOURCES:
        inside = F.col(f"in_{s}") == 1
        aggs += [
            F.sum(f"in_{s}").cast("long").alias(f"{s}_ratings"),
            F.hll_sketch_agg(F.when(inside, F.col("user_id")), lg_k).alias(f"{s}_users"),
            F.hll_sketch_agg(F.when(inside, F.col("item_id")), lg_k).alias(f"{s}_items"),
        ]
    aggs += [
        F.count(F.lit(1)).alias("all_ratings"),
        F.hll_sketch_agg("user_id", lg_k).alias("all_users"),
        F.hll_sketch_agg("item_id", lg_k).alias("all_items"),
    ]
    totals = tagged.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("source"),
                F.coalesce(F.col(f"{s}_ratings"), F.lit(0)).cast("long").alias("n_ratings"),
                F.coalesce(F.hll_sketch_estimate(f"{s}_users"), F.lit(0)).cast("long").alias("n_users"),
                F.coalesce(F.hll_sketch_estimate(f"{s}_items"), F.lit(0)).cast("long").alias("n_items"),
            )
            for s in SUMMARY_SOURCES
        ]
    )
    return totals.select(_summary_rows(rows))


QUALITY_TABLES = [
    "rating_lines",
    "colon_rating_lines",
    "count_vector_lines",
    "regression_lines",
    "libsvm_lines",
    "qualitative_lines",
    "point_lines",
    "basket_lines",
]


def _quality_of(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    raw = read_table(spark, source_dir, table)
    if table == "colon_rating_lines":
        # copies may differ here, so all are parsed before one is chosen
        order = F.struct(F.col("reason").isNotNull().alias("bad"), F.col("received_at").isNull().alias("late"), "received_at", "value", "reason")
        best = ing.parse_colon_ratings(raw).groupBy("file", "line_no").agg(F.min(order).alias("_m"), F.count(F.lit(1)).alias("_copies"))
        parsed = best.select("file", "line_no", "_copies", "_m.value", "_m.reason")
    else:
        # one aggregate gives both the distinct line (copies of a line are equal) and its copy count
        lines = raw.groupBy("file", "line_no").agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("_copies"))
        parsed = ing.PARSERS[table](lines)
    if table == "libsvm_lines":
        skipped = F.col("reason") == "skipped"
        rejected = F.col("reason").isNotNull() & ~skipped
    else:
        skipped = F.lit(False)
        rejected = F.col("reason").isNotNull()
    per_file = parsed.groupBy("file").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("value") == "", 1).otherwise(0)).cast("long").alias("n_empty"),
        F.sum(F.when(rejected, 1).otherwise(0)).cast("long").alias("n_rejected"),
        F.sum(F.when(skipped, 1).otherwise(0)).cast("long").alias("n_skipped"),
    )
    return per_file.select(
        F.lit(table).alias("table_name"),
        "file",
        "n_rows",
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_repeated"),
        "n_empty",
        "n_rejected",
        "n_skipped",
    )


def line_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (table_name, file): rows, distinct lines, repeats, empty, rejected and skipped lines.

    Each table is scanned once: one aggregate on the near-unique (file, line_no) keeps one copy of
    each line with its copy count, and the per-file aggregate is partial-then-final, so a file
    holding most of a table's rows still costs one partial row per task.
    """
    return reduce(DataFrame.unionByName, [_quality_of(spark, source_dir, t) for t in QUALITY_TABLES])


REASON_TABLES = [t for t in QUALITY_TABLES if t != "basket_lines"]


def _reasons_of(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    if table == "probe_lines":
        parsed = ing.parse_probes(read_table(spark, source_dir, table))
    else:
        parsed = ing.parse_distinct(read_table(spark, source_dir, table), table)
    rejected = parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "skipped"))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines")).select(
        F.lit(table).alias("table_name"), "reason", "n_lines"
    )


def quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, reason, n_lines: distinct rejected lines (requests for probe_lines) per reason.

    The first failed rule of each line is its reason, as written to the ingest quarantines, so the
    counts of a table add up to its rejected lines in the quality profile. Partial aggregation
    keeps a dominant reason to one partial row per task.
    """
    return reduce(DataFrame.unionByName, [_reasons_of(spark, source_dir, t) for t in REASON_TABLES + ["probe_lines"]])


SAMPLES_PER_REASON = 3


def smallest_per_group(df: DataFrame, groups: list[str], order: list[str], k: int) -> DataFrame:
    """The k rows with the smallest ``order`` values in every group, with their rank (1 = smallest).

    Done as k rounds of a grouped ``min`` over a struct (partial on every task, so a group holding
    most of the rows never sits in one task), each round excluding the rows already picked; the
    picks are at most k rows per group, so they are broadcast to the exclusion. ``order`` must
    identify a row within its group; keys are matched null-safely.
    """
    keys = groups + order
    others = [c for c in df.columns if c not in keys]
    picked: DataFrame | None = None
    for rank in range(1, k + 1):
        rest = df
        if picked is not None:
            seen = F.broadcast(picked.select(*[F.col(c).alias(f"_seen_{c}") for c in keys]))
            match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in keys])
            rest = df.join(seen, match, "left_anti")
        best = rest.groupBy(*groups).agg(F.min(F.struct(*order, *others)).alias("_m"))
        chosen = best.select(*groups, *[F.col(f"_m.{c}").alias(c) for c in order + others], F.lit(rank).alias("rank"))
        picked = chosen if picked is None else picked.unionByName(chosen)
    return picked


def quarantine_samples(spark: SparkSession, source_dir: str, k: int = SAMPLES_PER_REASON) -> DataFrame:
    """table_name, reason, rank, file, line_no, value: the first k rejected lines (by file, then
    line number) of every table and reject reason, so a reader sees what each rule rejects.

    Probe requests are keyed by request_id instead (file is null and line_no holds the id).
    """
    parts = []
    for table in REASON_TABLES + ["probe_lines"]:
        if table == "probe_lines":
            parsed = ing.parse_probes(read_table(spark, source_dir, table)).select(
                F.lit(None).cast("string").alias("file"), F.col("request_id").alias("line_no"), "value", "reason"
            )
        else:
            parsed = ing.parse_distinct(read_table(spark, source_dir, table), table)
        rejected = parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "skipped")).select(
            F.lit(table).alias("table_name"), "reason", "file", "line_no", "value"
        )
        parts.append(rejected)
    # the rejected lines are read k times; a written copy in the shared folder keeps the parse to once
    rejected = write_and_read(spark, reduce(DataFrame.unionByName, parts), scratch_dir(spark, "quarantine-samples"))
    samples = smallest_per_group(rejected, ["table_name", "reason"], ["file", "line_no"], k)
    return samples.select("table_name", "reason", "rank", "file", "line_no", "value")
