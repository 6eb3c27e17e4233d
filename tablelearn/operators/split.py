"""Keyed train/test split: each row's side depends only on its key, never on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import keyed_uniform

DEFAULT_SEED = 11
KEY = ("file", "line_no")


def assign_split(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, key: tuple[str, ...] = KEY) -> DataFrame:
    """Add ``u`` (the keyed draw) and ``side`` ('train' when u < fraction, else 'test')."""
    u = keyed_uniform(seed, *key)
    return df.withColumn("u", u).withColumn("side", F.when(F.col("u") < F.lit(fraction), "train").otherwise("test"))


def train_test_split(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, key: tuple[str, ...] = KEY) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows; together they are exactly the input rows."""
    u = keyed_uniform(seed, *key)
    return df.where(u < F.lit(fraction)), df.where(~(u < F.lit(fraction)))
