"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import scratch_dir


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    ``links`` has two columns of node numbers. Links are rewired towards the smallest neighbour, first
    from larger neighbours, then from smaller ones, until every component is a star around its
    smallest node; that takes a number of rounds that grows with the logarithm of the longest path.
    Neighbours are never gathered in one place, and every round is written to the shared folder.
    Null nodes are ignored; no links give an empty table.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    path, state = scratch_dir(spark, "components"), None
    turn = 0
    while True:
        stars.write.parquet(f"{path}/{turn}")
        stars = spark.read.parquet(f"{path}/{turn}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
        state, turn = now, turn + 1
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        stars = small.union(least.select("u", "m")).distinct()
