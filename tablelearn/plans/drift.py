"""How far scoring requests have moved away from the data that their models learned from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.ingest import PROBE_MODEL_WIDTHS, ingest_probes
from tablelearn.operators.quantiles import running_counts
from tablelearn.operators.split import train_test_split
from tablelearn.plans import naive_bayes, regression
from tablelearn.plans.common import materialize_parsed, parse_table, write_and_read
from tablelearn.session import output_dir
from tablelearn.sources.tables import read_table

# The line table that each model learns from, and the share of its rows.
LEARNED_FROM = {
    "naive_bayes": ("count_vector_lines", naive_bayes.TRAIN_FRACTION),
    "kmeans": ("point_lines", None),
    **{m: ("regression_lines", regression.TRAIN_FRACTION) for m in ("linear", "ridge", "lasso")},
}


def _training_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """learned_from, feature_idx, value and how often it occurs in the rows that models are fitted on."""
    tables = []
    for table, fraction in dict(LEARNED_FROM.values()).items():
        rows = parse_table(spark, source_dir, table).accepted
        rows = rows if fraction is None else train_test_split(rows, fraction)[0]
        tables.append(rows.select(F.lit(table).alias("learned_from"), F.posexplode("features").alias("feature_idx", "value")))
    return _counted(reduce(DataFrame.unionByName, tables), "learned_from", "feature_idx")


def _counted(values: DataFrame, *group: str) -> DataFrame:
    """Adding 0 makes one value of 0.0 and -0.0."""
    return values.withColumn("value", F.col("value") + F.lit(0.0)).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))


def scoring_drift_report(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """One row for each month with requests, model and feature: month, model, feature_idx, n_requests, training_mean,
    request_mean and distance.

    The distance is the largest difference, over all thresholds, between the shares of training values and of requested
    values up to the threshold: 0 for equal distributions, 1 for separate ones. It is null, as the mean, without training
    rows. Between two requested values only the training share changes, and only upwards, so the difference is largest
    right at or right before a requested value. Rejected requests go to the quarantine.
    """
    out = output_dir(spark, "scoring_drift_report", output)
    requests, _ = materialize_parsed(spark, ingest_probes(read_table(spark, source_dir, "probe_lines")), f"{out}/requests")
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    values = requests.select(F.trunc(day, "month").alias("month"), "model", F.posexplode("features").alias("feature_idx", "value"))
    group = ["month", "model", "feature_idx"]
    asked = write_and_read(spark, running_counts(spark, _counted(values, *group), group), f"{out}/asked")
    source = reduce(lambda e, m: e.when(F.col("model") == m, F.lit(LEARNED_FROM[m][0])), PROBE_MODEL_WIDTHS, F)
    asked = asked.withColumn("learned_from", source)
    own = ["learned_from", "feature_idx"]
    # Requested values that no training row has get a count of 0, and so a place in the running count.
    learned = _training_values(spark, source_dir).unionByName(asked.select(*own, "value").distinct().withColumn("n", F.lit(0).cast("long")))
    learned = write_and_read(spark, running_counts(spark, learned.groupBy(*own, "value").agg(F.sum("n").alias("n")), own), f"{out}/learned")
    means = learned.groupBy(*own).agg(F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias("training_mean"))
    learned = learned.select(*own, "value", *[F.try_divide(c, F.col("total")).alias(a) for c, a in ((F.col("upto"), "at"), (F.col("upto") - F.col("n"), "below"))])
    here, before = F.col("upto") / F.col("total"), (F.col("upto") - F.col("n")) / F.col("total")
    apart = F.when(F.col("at").isNotNull(), F.greatest(F.abs(F.col("at") - here), F.abs(F.col("below") - before)))
    report = asked.join(learned, [*own, "value"]).groupBy(*group, "learned_from").agg(
        F.sum("n").alias("n_requests"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("request_mean"), F.max(apart).alias("distance")
    )
    return report.join(F.broadcast(means), own).select(*group, "n_requests", "training_mean", "request_mean", "distance")
