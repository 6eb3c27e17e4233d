"""Learn to name the item that is missing from a basket, however rare it is."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.ingest import ingest_baskets
from tablelearn.operators.sparse_naive_bayes import fit_sparse_naive_bayes
from tablelearn.operators.split import assign_split
from tablelearn.plans.common import write_and_read, write_table
from tablelearn.session import output_dir
from tablelearn.sources.tables import read_table

TRAIN_FRACTION = 0.6
SMOOTHING = 1.0


def hidden_item(items: str | Column = "items", seed: int = 11) -> Column:
    """One item of each basket, drawn by a hash of the basket's place and the item."""
    draw = F.transform(items, lambda i: F.struct(F.md5(F.concat_ws(":", F.lit(str(seed)), "file", "line_no", i)).alias("draw"), i.alias("item")))
    return F.array_min(draw)["item"]


def missing_item_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Whole job: hide one item of every basket of two or more, fit Naive Bayes on 60 % of them with the hidden item as
    label and the others as features, and guess the hidden items of the rest.

    One row per test basket: file, line_no, hidden_item, suggested_item, popular_item (the item hidden most often
    in training). Items that the basket already holds are passed over; a guess is null where none remains. The share
    of right guesses of both is written to ``shares``.
    """
    out = output_dir(spark, "missing_item_job", output)
    baskets = ingest_baskets(read_table(spark, source_dir, "basket_lines")).where("n_items >= 2").withColumn("hidden_item", hidden_item())
    baskets = baskets.withColumn("rest", F.array_remove("items", F.col("hidden_item"))).select("file", "line_no", "hidden_item", "rest")
    baskets = write_and_read(spark, assign_split(baskets, TRAIN_FRACTION), f"{out}/baskets")
    ones = F.transform("rest", lambda _: F.lit(1.0))
    train = baskets.where("side = 'train'").select(F.col("hidden_item").alias("label"), F.col("rest").alias("names"), ones.alias("values"))
    model = fit_sparse_naive_bayes(train, SMOOTHING)
    test = baskets.where("side = 'test'").select("file", "line_no", "hidden_item", F.col("rest").alias("skip"))
    known = train.select(F.explode("names").alias("name")).distinct()
    names = test.select("file", "line_no", F.explode("skip").alias("name")).join(known, "name", "left_semi").groupBy("file", "line_no").agg(F.collect_list("name").alias("names"))
    none = F.array().cast("array<string>")
    key = ["file", "line_no"]
    rows = test.join(names, key, "left").withColumn("names", F.coalesce("names", none)).withColumn("values", F.transform("names", lambda _: F.lit(1.0)))
    rows = write_and_read(spark, rows, f"{out}/test_baskets")
    suggested = model.best_labels(rows, key).withColumnRenamed("prediction", "suggested_item")
    # Without features only the labels' shares count, so the features' gains needn't be sent along.
    popular = replace(model, gains=model.gains.limit(0)).best_labels(rows.withColumn("names", none).withColumn("values", F.array().cast("array<double>")), key)
    guesses = rows.select(*key, "hidden_item").join(suggested, key).join(popular.withColumnRenamed("prediction", "popular_item"), key)
    guesses = write_and_read(spark, guesses, f"{out}/guesses")
    right = [F.avg(F.coalesce(F.col(c) == F.col("hidden_item"), F.lit(False)).cast("double")).alias(f"{c}_right") for c in ("suggested_item", "popular_item")]
    write_table(guesses.agg(F.count(F.lit(1)).alias("n_test"), *right), f"{out}/shares")
    return guesses
