"""Shared steps of the jobs: ingest with quarantine, writing and reading back result tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators import ingest as ing
from tablelearn.sources.tables import read_table


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table, replacing earlier output (a rerun writes the same rows again)."""
    df.write.mode("overwrite").parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table and continue from the written copy, which cuts the lineage: later stages and
    recovery after a lost executor read the table instead of recomputing the parse and shuffle."""
    write_table(df, path)
    return spark.read.parquet(path)


def materialize_parsed(spark: SparkSession, parsed: ing.Parsed, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table to ``out/typed`` and the quarantine to ``out/quarantine``.

    Both come from one de-duplicated parse; it is persisted for the two writes so the scan and the
    de-duplication shuffle run once.
    """
    # accepted and rejected are two filters of the same parsed plan; caching it serves both writes.
    base = parsed.parsed
    if base is not None:
        base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(parsed.accepted, f"{out}/typed")
        write_table(parsed.rejected, f"{out}/quarantine")
    finally:
        if base is not None:
            base.unpersist()
    return spark.read.parquet(f"{out}/typed"), spark.read.parquet(f"{out}/quarantine")


# Reader of each line table by name: table -> operator producing Parsed.
INGESTERS = {
    "rating_lines": ing.ingest_ratings,
    "colon_rating_lines": ing.ingest_colon_ratings,
    "count_vector_lines": ing.ingest_count_vectors,
    "regression_lines": ing.ingest_regression_points,
    "libsvm_lines": ing.ingest_libsvm,
    "qualitative_lines": ing.ingest_qualitative,
    "point_lines": ing.ingest_points,
}


def parse_table(spark: SparkSession, source_dir: str, table: str) -> ing.Parsed:
    """Read a line table with its declared schema and parse it (lazily)."""
    return INGESTERS[table](read_table(spark, source_dir, table))


def valid_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid ratings of the first export (lazily), for jobs that keep no quarantine."""
    return ing.valid_ratings(read_table(spark, source_dir, "rating_lines"))


def ingest_table(spark: SparkSession, source_dir: str, table: str, out: str) -> DataFrame:
    """Parse a line table, write typed rows and quarantine under ``out``, return the typed copy."""
    typed, _ = materialize_parsed(spark, parse_table(spark, source_dir, table), out)
    return typed
