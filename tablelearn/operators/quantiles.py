"""Exact order statistics of grouped values, however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.session import scratch_dir


def running_counts(spark: SparkSession, counts: DataFrame, group: list[str]) -> DataFrame:
    """``counts`` (the group's columns, value and n, once for each value) with upto, the group's count up to the value,
    and total.

    Values are range-partitioned, so that a running count needs only the partitions' totals: no group is sorted in
    one task.
    """
    path = scratch_dir(spark, "running-counts")
    counts.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.schema(T.StructType([*counts.schema.fields, T.StructField("part", T.IntegerType())])).parquet(path)
    totals = counts.groupBy(*group, "part").agg(F.sum("n").alias("in_part"))
    parts = Window.partitionBy(*group).orderBy("part")
    totals = totals.select(
        *group,
        "part",
        (F.sum("in_part").over(parts) - F.col("in_part")).alias("before"),
        F.sum("in_part").over(Window.partitionBy(*group)).alias("total"),
    )
    within = Window.partitionBy(*group, "part").orderBy("value")
    placed = counts.withColumn("upto", F.sum("n").over(within)).join(totals, [*group, "part"])
    return placed.withColumn("upto", F.col("upto") + F.col("before")).drop("part", "before")


def quantiles(spark: SparkSession, values: DataFrame, shares: tuple[float, ...]) -> DataFrame:
    """grp, share, quantile for a table (grp, value): the value at position share * (n - 1) of the group's
    ascending order, interpolated linearly between neighbours. Equal values are counted first."""
    counts = values.toDF("grp", "value").groupBy("grp", "value").agg(F.count(F.lit(1)).alias("n"))
    wanted = F.explode(F.array(*[F.struct(F.lit(s).alias("share"), (F.lit(s) * (F.col("total") - 1)).alias("position")) for s in shares]))
    placed = (
        running_counts(spark, counts, ["grp"])
        .select("grp", "value", (F.col("upto") - F.col("n")).alias("first"), (F.col("upto") - 1).alias("last"), wanted.alias("w"))
        .select("grp", "value", "first", "last", "w.share", "w.position")
    )

    def at(position):
        return F.max(F.when(position.between(F.col("first"), F.col("last")), F.col("value")))

    low, high = F.floor("position"), F.ceil("position")
    near = placed.where((low <= F.col("last")) & (high >= F.col("first")))
    found = near.groupBy("grp", "share", "position").agg(at(low).alias("low"), at(high).alias("high"))
    return found.select("grp", "share", (F.col("low") + (F.col("position") - F.floor("position")) * (F.col("high") - F.col("low"))).alias("quantile"))
