"""Which classifier suits the bankruptcy data best."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import keyed_uniform
from tablelearn.operators.logistic import fit_logistic
from tablelearn.operators.naive_bayes import fit_naive_bayes
from tablelearn.operators.split import DEFAULT_SEED, KEY
from tablelearn.operators.trees import fit_tree
from tablelearn.plans.common import write_and_read
from tablelearn.plans.logistic import WIDTH, encode_strictly
from tablelearn.session import output_dir

FOLDS = 5


def _majority(train: DataFrame, test: DataFrame) -> DataFrame:
    commonest = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    return test.withColumn("prediction", F.lit(commonest))


METHODS = {
    "logistic": lambda train, test: fit_logistic(train, WIDTH).predict(test),
    "naive_bayes": lambda train, test: fit_naive_bayes(train, WIDTH).predict(test),
    "tree": lambda train, test: fit_tree(train, "classification").predict(test),
    "majority": _majority,
}


def classifier_comparison_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Five-fold cross-validation of logistic regression, Naive Bayes, a decision tree and always guessing the commoner
    outcome, on the strictly coded assessments.

    One row for each method and fold with rows: method, fold, n_train, n_test, n_errors, test_error; the last two are null
    where no other fold has rows. A row's fold is drawn by its key, so all methods see the same folds in every run. The
    held-out predictions are written to ``<output>/predictions``.
    """
    out = output_dir(spark, "classifier_comparison_job", output)
    fold = F.floor(keyed_uniform(DEFAULT_SEED, *KEY) * FOLDS).cast("int")
    rows = encode_strictly(spark, source_dir, f"{out}/encoded").withColumn("fold", fold)
    rows = write_and_read(spark, rows, f"{out}/folds").withColumn("features_vec", array_to_vector("features"))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    total = sum(sizes.values())

    def measured(method: str, fold: int) -> tuple:
        n_test, n_train = sizes[fold], total - sizes[fold]
        if not n_train:
            return method, fold, 0, n_test, None, None
        found = METHODS[method](rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold))
        found = found.select("file", "line_no", "label", F.col("prediction").cast("double").alias("prediction"))
        found = write_and_read(spark, found, f"{out}/predictions/method={method}/fold={fold}")
        n_errors = found.where("prediction != label").count()
        return method, fold, n_train, n_test, n_errors, n_errors / n_test

    with ThreadPoolExecutor(max_workers=8) as pool:
        done = [pool.submit(measured, method, fold) for method in METHODS for fold in sorted(sizes)]
        table = [one.result() for one in done]
    return spark.createDataFrame(table, "method string, fold int, n_train bigint, n_test bigint, n_errors bigint, test_error double")
