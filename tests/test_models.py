"""Model operators on small hand-checkable inputs built here."""

import math

import pytest
from pyspark.sql import functions as F

from tablelearn.operators.als import fit_als
from tablelearn.operators.split import assign_split, train_test_split


def labeled(spark, rows):
    return spark.createDataFrame(rows, "label double, features array<double>")


def test_als_small_case(spark):
    rows = [(1, 10, 5.0), (1, 20, 1.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 3.0), (3, 30, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    model = fit_als(ratings, rank=10, iterations=10, reg=0.01)
    scored = model.score(ratings)
    assert scored.agg(F.avg((F.col("rating") - F.col("prediction")) ** 2)).first()[0] < 1e-3
    recs = model.recommend(10)
    assert recs.where("user_id = 1").count() == 3
    unknown = spark.createDataFrame([(99, 10, 1.0)], "user_id int, item_id int, rating double")
    assert model.score(unknown).count() == 0


def test_keyed_split_is_partition_independent(spark):
    rows = [("f", i) for i in range(500)]
    a = assign_split(spark.createDataFrame(rows, "file string, line_no bigint").repartition(1), 0.6)
    b = assign_split(spark.createDataFrame(rows, "file string, line_no bigint").repartition(7), 0.6)
    assert sorted(a.collect()) == sorted(b.collect())
    train, test = train_test_split(spark.createDataFrame(rows, "file string, line_no bigint"), 0.6)
    assert train.count() + test.count() == 500
    assert train.join(test, ["file", "line_no"]).count() == 0


def test_smallest_per_group_handles_hot_groups_and_null_keys(spark):
    from tablelearn.plans.summaries import smallest_per_group

    # one group holds most rows, one key column is null in a whole group, one group has one row
    rows = [("hot", f"f{i % 7}", i, f"v{i}") for i in range(500)]
    rows += [("nulls", None, i, f"n{i}") for i in (9, 3, 5, 1)]
    rows += [("single", "f0", 42, "only")]
    df = spark.createDataFrame(rows, "g string, file string, line_no long, value string").repartition(8)
    got = sorted(tuple(r) for r in smallest_per_group(df, ["g"], ["file", "line_no"], 3).collect())
    want = []
    for g in ("hot", "nulls", "single"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] or "", r[2]))[:3]
        want += [(g, r[1], r[2], r[3], i + 1) for i, r in enumerate(mine)]
    assert got == sorted(want)
