"""Sparse vectors whose width nobody stated, and what their features look like."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.ingest import ingest_libsvm
from tablelearn.operators.trees import write_sparse_table
from tablelearn.plans.common import materialize_parsed
from tablelearn.session import output_dir
from tablelearn.sources.tables import read_table

LARGEST_INDEX = 2**31 - 1


def ingest_sparse_vectors(spark: SparkSession, lines: DataFrame, out: str, num_features: int | None = None) -> tuple[DataFrame, int]:
    """Write the accepted ``label index:value ...`` lines to ``out/typed`` and the others with their reason to
    ``out/quarantine``; returns the typed rows and their width.

    Without ``num_features`` every 32-bit index is valid and the width is the largest one, which the writing
    pass finds on the way. Without any index the width is 0.
    """
    parsed = ingest_libsvm(lines, num_features or LARGEST_INDEX)
    found = Observation()
    accepted = parsed.accepted.observe(found, F.max(F.array_max("indices")).alias("last"))
    typed, _ = materialize_parsed(spark, replace(parsed, accepted=accepted), out)
    return typed, num_features or (found.get["last"] + 1 if found.get["last"] is not None else 0)


def sparse_feature_profile(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """One row for each feature that differs from 0 somewhere: feature_idx, width, n_nonzero, mean, stddev and
    label_correlation over all accepted lines, where lines that don't name it count as 0.

    The sparse vectors are written with the width found, to ``<output>/vectors``. Only entries that differ from 0
    are added up; the other lines enter by their number and the label's mean.
    """
    out = output_dir(spark, "sparse_feature_profile", output)
    rows, width = ingest_sparse_vectors(spark, read_table(spark, source_dir, "libsvm_lines"), out)
    write_sparse_table(spark, rows, f"{out}/vectors", width=width)
    n, label_mean, label_var = rows.agg(F.count(F.lit(1)), F.avg("label"), F.when(F.min("label") < F.max("label"), F.var_pop("label"))).first()
    entries = rows.select("label", F.explode(F.arrays_zip("indices", "values")).alias("e")).select("label", F.col("e.indices").alias("feature_idx"), F.col("e.values").alias("x"))
    sums = entries.where("x != 0").groupBy("feature_idx").agg(
        F.count(F.lit(1)).alias("n_nonzero"), F.avg("x").alias("own_mean"), F.when(F.min("x") < F.max("x"), F.var_pop("x")).otherwise(0.0).alias("own_var"),
        F.avg("label").alias("own_label"), F.covar_pop("x", "label").alias("own_cov"),
    )
    return _profile(sums, width, n, label_mean, label_var)


def _profile(sums: DataFrame, width: int, n: int, label_mean: float | None, label_var: float | None) -> DataFrame:
    """Moments over all n lines from those over the lines where a feature differs from 0."""
    share: Column = F.col("n_nonzero") / F.lit(max(n, 1))
    # The variance within the lines that name the feature, and that between these and the others.
    variance = share * F.col("own_var") + share * (1 - share) * F.col("own_mean") ** 2
    covariance = share * (F.col("own_cov") + F.col("own_mean") * (F.col("own_label") - F.lit(label_mean)))
    correlation = F.try_divide(covariance, F.sqrt(variance * F.lit(label_var).cast("double")))
    within = F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))
    return sums.select(
        "feature_idx", F.lit(width).alias("width"), "n_nonzero", (share * F.col("own_mean")).alias("mean"), F.sqrt(variance).alias("stddev"),
        F.when((variance > 0) & F.lit(label_var is not None), within).alias("label_correlation"),
    )
