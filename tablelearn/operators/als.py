"""Matrix factorisation (ALS) for ratings: fitting, scoring and top-k recommendations.

Fitting is Spark ML's blocked ALS. Scores are always recomputed here in double precision as the
dot product of the stored float factors, so every reported score equals the factor dot product.

Scoring joins rows to the factor tables on user and item. Ratings are heavily skewed (one item can
hold a large share of all rows), so a factor table is broadcast only when its size is checked
to be under a bound; above it the join is a shuffle join that adaptive execution splits on hot
keys. Unknown ids never get a score: the inner joins drop them (they are never scored as NaN or
clamped).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.top_products import top_products

# Factor tables of at most this size are broadcast to the scoring joins.
BROADCAST_MAX_BYTES = 128 << 20

# Ratings that one block of users or items of the factorisation holds on average, and the fewest blocks.
RATINGS_PER_BLOCK = 5_000_000
FEWEST_BLOCKS = 8


def blocks_for(n_ratings: int) -> int:
    """Blocks of users and of items for a number of ratings. The start values depend on them, so they follow the
    data and not the cluster: the same ratings give the same model everywhere."""
    return max(FEWEST_BLOCKS, -(-n_ratings // RATINGS_PER_BLOCK))


def broadcast_if_small(factors: DataFrame, rank: int, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after checking the table's size: an id, an array header and ``rank`` floats a row."""
    return F.broadcast(factors) if factors.count() * (48 + 4 * rank) <= max_bytes else factors


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two float arrays, accumulated in double."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(ca, cb, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


# Longest vectors whose products are written out one by one.
WRITTEN_OUT = 64


def dot_of(a: str, b: str, n: int) -> Column:
    """As ``dot``, for arrays of ``n`` floats: the same sum written out, which Spark compiles; functions on arrays it
    interprets element by element."""
    if n > WRITTEN_OUT:
        return dot(a, b)
    total = F.lit(0.0)
    for i in range(n):
        total = total + F.get(a, F.lit(i)).cast("double") * F.get(b, F.lit(i)).cast("double")
    return total


@dataclass
class FactorModel:
    model: ALSModel

    @property
    def user_factors(self) -> DataFrame:
        return self.model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("user_f"))

    @property
    def item_factors(self) -> DataFrame:
        return self.model.itemFactors.select(F.col("id").alias("item_id"), F.col("features").alias("item_f"))

    def factors(self) -> DataFrame:
        """side ('user' or 'item'), id, factors array<float>."""
        users = self.model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), F.col("features").alias("factors"))
        items = self.model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), F.col("features").alias("factors"))
        return users.unionByName(items)

    def score(self, pairs: DataFrame, out: str = "prediction") -> DataFrame:
        """Adds the double dot product for rows whose user and item both have factors."""
        users = broadcast_if_small(self.user_factors, self.model.rank)
        items = broadcast_if_small(self.item_factors, self.model.rank)
        joined = pairs.join(users, "user_id", "inner").join(items, "item_id", "inner")
        return joined.withColumn(out, dot_of("user_f", "item_f", self.model.rank)).drop("user_f", "item_f")

    def recommend(self, k: int = 10, users: DataFrame | None = None) -> DataFrame:
        """user_id, rank (1 = best), item_id, score: the k best items of every user, ties by item id.

        ``users`` (a table with user_id) limits the work to these users; ids without factors have no rows.
        """
        left = self.user_factors
        if users is not None:
            left = left.join(users.select("user_id").distinct(), "user_id", "left_semi")
        return top_products(left, self.item_factors, k).toDF("user_id", "rank", "item_id", "score")

    def similar_items(self, k: int = 10) -> DataFrame:
        """item_id, rank (1 = closest), similar_item_id, similarity: the k other items whose factors have the
        largest cosine with the item's. Items whose factors are all 0 take no part."""
        length = F.sqrt(dot("item_f", "item_f"))
        unit = self.item_factors.withColumn("length", length).where("length > 0")
        unit = unit.select("item_id", F.transform("item_f", lambda v: v.cast("double") / F.col("length")).alias("unit"))
        # One more than asked for, as an item may be among its own closest.
        near = top_products(unit, unit, k + 1).toDF("item_id", "rank", "similar_item_id", "similarity")
        order = Window.partitionBy("item_id").orderBy("rank")
        others = near.where("item_id != similar_item_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return others.withColumn("similarity", F.greatest(F.least("similarity", F.lit(1.0)), F.lit(-1.0)))


def fit_als(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 10,
    reg: float = 0.01,
    implicit: bool = False,
    alpha: float = 1.0,
    seed: int = 11,
    rating_col: str = "rating",
    blocks: int | None = None,
) -> FactorModel:
    """Explicit or implicit-feedback ALS, by as many tasks as ``blocks``, by default ``blocks_for`` the ratings."""
    blocks = blocks or blocks_for(ratings.count())
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=implicit,
        alpha=alpha,
        userCol="user_id",
        itemCol="item_id",
        ratingCol=rating_col,
        coldStartStrategy="drop",
        nonnegative=False,
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=10,
    )
    return FactorModel(als.fit(ratings.select("user_id", "item_id", rating_col)))
