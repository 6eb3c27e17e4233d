"""Scoring probe requests with the models fitted from their tables.

Each model is fitted once, written as its parameter table and loaded back from that table, so
scoring depends only on written model tables (as a serving job would). All models together are a
few dozen numbers; they become literal column expressions and a request is scored by a plain
projection chosen by its model name: no join, no Python.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.ingest import ingest_probes as parse_probes
from tablelearn.operators.kmeans import Centers
from tablelearn.operators.naive_bayes import NaiveBayesModel
from tablelearn.plans import clustering, naive_bayes, regression
from tablelearn.plans.common import materialize_parsed, write_table
from tablelearn.session import output_dir
from tablelearn.sources.tables import read_table

LINEAR_METHODS = ("linear", "ridge", "lasso")


@dataclass
class ProbeModels:
    naive_bayes: NaiveBayesModel
    kmeans: Centers
    linear: dict[str, list[float]]

    def prediction(self, model: str | Column = "model", features: str | Column = "features") -> Column:
        m = F.col(model) if isinstance(model, str) else model
        x = F.col(features) if isinstance(features, str) else features
        expr = F.when(m == "naive_bayes", self.naive_bayes.score_column(x))
        nearest = self.kmeans.assign_column(x)
        expr = expr.when(m == "kmeans", nearest.cast("double"))
        for method, weights in self.linear.items():
            z = F.lit(0.0)
            for j, w in enumerate(weights):
                z = z + F.lit(float(w)) * x[j]
            expr = expr.when(m == method, z + F.lit(0.0))
        return expr

    def score(self, requests: DataFrame) -> DataFrame:
        return requests.select("request_id", "model", self.prediction().alias("prediction"))


def _write_naive_bayes(spark: SparkSession, source_dir: str, out: str) -> None:
    write_table(naive_bayes.naive_bayes_parameters(spark, source_dir), f"{out}/naive_bayes")


def _write_kmeans(spark: SparkSession, source_dir: str, out: str) -> None:
    write_table(clustering.kmeans_centers(spark, source_dir), f"{out}/kmeans")


def _write_linear(spark: SparkSession, source_dir: str, out: str) -> None:
    fits, _, _ = regression.fit_from_source(spark, source_dir)
    for method in LINEAR_METHODS:
        write_table(fits[method].coefficient_table(spark), f"{out}/{method}")


def write_models(spark: SparkSession, source_dir: str, out: str) -> None:
    """Fit every probe model from its table and write its parameter table under ``out``.

    The three fits read different tables and are independent, so they are submitted at once from
    separate threads and share the cluster.
    """
    writers = (_write_naive_bayes, _write_kmeans, _write_linear)
    with ThreadPoolExecutor(max_workers=len(writers)) as pool:
        for done in [pool.submit(w, spark, source_dir, out) for w in writers]:
            done.result()


def load_models(spark: SparkSession, out: str) -> ProbeModels:
    """Load the written model tables (each is model-sized)."""
    nb = NaiveBayesModel.from_parameters(spark.read.parquet(f"{out}/naive_bayes"))
    centers = Centers.from_table(spark.read.parquet(f"{out}/kmeans"))
    linear = {}
    for method in LINEAR_METHODS:
        rows = spark.read.parquet(f"{out}/{method}").orderBy("feature_idx").collect()
        linear[method] = [r["weight"] for r in rows]
    return ProbeModels(nb, centers, linear)


def score_probes(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """request_id, model, prediction for every valid request; rejects go to the quarantine."""
    out = output_dir(spark, "score_probes", output)
    write_models(spark, source_dir, f"{out}/models")
    models = load_models(spark, f"{out}/models")
    requests, _ = materialize_parsed(spark, parse_probes(read_table(spark, source_dir, "probe_lines")), f"{out}/requests")
    return models.score(requests)
