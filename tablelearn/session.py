"""Session helpers: a default session for local runs and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tablelearn") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE with skew joins, UTC, UI off).

    On a cluster the caller builds the session; the library's results do not depend on these
    values. ``hugeMethodLimit`` 8000 makes a stage whose generated code is too large for the JIT
    fall back to expression evaluation instead of running its generated code interpreted.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory already set on the context).
    Only a local-mode session (tests, a laptop) without either gets a fresh local folder; on a
    cluster a machine-local folder would not be visible to the other executors, so the setting is
    required there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor shares")
    local = tempfile.mkdtemp(prefix="tablelearn-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, output: str | None = None) -> str:
    """Lasting location of a job that goes on where it stopped: the caller's folder, else one for the
    job's name in the shared folder."""
    if output:
        return output.rstrip("/")
    return f"{shared_dir(spark)}/tablelearn-output/{job}"


def output_dir(spark: SparkSession, job: str, output: str | None = None) -> str:
    """Output location of one run: the caller's folder, else a fresh one, so that results of earlier
    runs, which are read from their folders, stay as they are."""
    return job_dir(spark, job, output or f"{job_dir(spark, job)}/{uuid.uuid4().hex}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for intermediate tables of one run, inside the shared folder."""
    return f"{shared_dir(spark)}/tablelearn-scratch/{name}-{uuid.uuid4().hex}"


def table_path(source_dir: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet") if "://" not in source_dir else f"{source_dir.rstrip('/')}/{name}.parquet"
