"""How good items are and how strict their raters, told apart."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.als import broadcast_if_small
from tablelearn.plans.common import ingest_table, write_and_read
from tablelearn.session import output_dir

# Effects have settled when none changes by more than this in a round.
SETTLED = 1e-6
MOST_ROUNDS = 500
# Ratings that one task holds sorted by user, about.
ROWS_PER_PART = 4_000_000


def rating_bias_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """One row for each user and item with a rating: side, id, n_ratings, mean_rating and adjusted_rating, which is the
    mean of all ratings plus the user's or item's own effect.

    A rating is explained by that mean, its user's effect and its item's effect; the effects minimise the squared
    error plus the squares of all effects. In turn, users take what items leave unexplained and items what users
    leave; a shift between both sides, which ratings can't tell apart, is settled at once in every round. The ratings
    are dealt out by user and sorted once. A round reads them there and moves only sums for items; the items' effects
    are written, so a lost executor costs one round.
    """
    out = output_dir(spark, "rating_bias_job", output)
    rows = ingest_table(spark, source_dir, "rating_lines", f"{out}/ratings")
    mean, n_rows = rows.agg(F.avg("rating"), F.count(F.lit(1))).first()

    def side(key: str) -> DataFrame:
        sums = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        return write_and_read(spark, sums.withColumn("excess", F.col("n_ratings") * (F.col("mean_rating") - F.lit(mean))), f"{out}/{key}")

    users, items = side("user_id"), side("item_id")
    # A stated number of partitions is kept, so that later steps know where a user's ratings are.
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_PART))
    pairs = rows.select("user_id", "item_id").repartition(n_parts, "user_id").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(users.drop("mean_rating"), "user_id").sortWithinPartitions("user_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _settled(spark, pairs, users, items, mean, out)
    finally:
        pairs.unpersist()


def _settled(spark: SparkSession, pairs: DataFrame, users: DataFrame, items: DataFrame, mean: float | None, out: str) -> DataFrame:
    """The effects of both sides, from ``pairs`` with n ratings each and their user's n_ratings and excess."""
    n_ids, own, n = users.count() + items.count(), F.col("own"), F.col("n")
    explained = F.sum(n * F.col("effect"))

    def met(effects: DataFrame) -> DataFrame:
        # The effect, a double, takes the room of two floats.
        return pairs.join(broadcast_if_small(effects.select("item_id", "effect"), 2), "item_id")

    b = items.withColumn("effect", F.lit(0.0))
    for turn in range(MOST_ROUNDS if mean is not None else 0):
        by_user = (F.col("excess") - explained.over(Window.partitionBy("user_id"))) / (F.col("n_ratings") + 1)
        # Each user's effect is spread over their ratings, so that the parts of all items add up to the sum over users.
        sums = [F.sum(n * own).alias("taken"), F.sum(n * own / F.col("n_ratings")).alias("part")]
        taken = met(b).withColumn("own", by_user).groupBy("item_id").agg(*sums)
        now = items.join(taken, "item_id").join(b.select("item_id", F.col("effect").alias("old")), "item_id")
        now = now.withColumn("effect", (F.col("excess") - F.col("taken")) / (F.col("n_ratings") + 1))
        now = write_and_read(spark, now.drop("taken"), f"{out}/rounds/{turn}")
        sum_b, sum_a = now.agg(F.sum("effect"), F.sum("part")).first()
        b = now.withColumn("effect", F.col("effect") - F.lit((sum_b - sum_a) / n_ids))
        # No user's effect moves further than the items' effects that it follows from.
        if b.agg(F.max(F.abs(F.col("effect") - F.col("old")))).first()[0] < SETTLED:
            break
    a = users.join(met(b).groupBy("user_id").agg(explained.alias("taken")), "user_id")
    a = a.withColumn("effect", (F.col("excess") - F.col("taken")) / (F.col("n_ratings") + 1))
    parts = [
        x.select(F.lit(name).alias("side"), F.col(key).alias("id"), "n_ratings", "mean_rating", (F.col("effect") + F.lit(mean)).alias("adjusted_rating"))
        for x, name, key in ((a, "user", "user_id"), (b, "item", "item_id"))
    ]
    return write_and_read(spark, parts[0].unionByName(parts[1]), f"{out}/adjusted")
