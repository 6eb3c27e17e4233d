import numpy as np
import pytest

from tablelearn.operators import ingest as ing
from tablelearn.plans.sparse_features import ingest_sparse_vectors, sparse_feature_profile
from tablelearn.sources.tables import read_table


def test_profile_equals_dense_moments(spark, small, tmp_out):
    rows = ing.ingest_libsvm(read_table(spark, small, "libsvm_lines"), 2**31 - 1).accepted.collect()
    width = 1 + max(max(r["indices"], default=-1) for r in rows)
    used = sorted({i for r in rows for i in r["indices"]})
    x, y = np.zeros((len(rows), len(used))), np.array([r["label"] for r in rows])
    for n, r in enumerate(rows):
        x[n, np.searchsorted(used, r["indices"])] = r["values"]
    got = {r["feature_idx"]: r for r in sparse_feature_profile(spark, small, tmp_out).collect()}
    assert got.keys() == {i for n, i in enumerate(used) if x[:, n].any()}
    for n, i in enumerate(used):
        if i in got:
            r = got[i]
            assert (r["width"], r["n_nonzero"]) == (width, np.count_nonzero(x[:, n]))
            assert (r["mean"], r["stddev"]) == pytest.approx((x[:, n].mean(), x[:, n].std()), rel=1e-9)
            assert r["label_correlation"] == pytest.approx(np.corrcoef(x[:, n], y)[0, 1], abs=1e-9)
    vectors = spark.read.parquet(f"{tmp_out}/vectors")
    assert vectors.count() == len(rows) and {r["features_vec"].size for r in vectors.collect()} == {width}


def lines(spark, *values):
    return spark.createDataFrame([(v, "f", n) for n, v in enumerate(values, 1)], "value string, file string, line_no bigint")


def test_width_is_the_largest_index_of_accepted_lines(spark, tmp_path):
    some = lines(spark, "1 3:5 2147483647:0", "0", "1 2147483648:1", "x 7:1", "# note", "")
    typed, width = ingest_sparse_vectors(spark, some, f"{tmp_path}/a")
    assert (typed.count(), width) == (2, 2**31 - 1)
    assert spark.read.parquet(f"{tmp_path}/a/quarantine").count() == 2
    assert ingest_sparse_vectors(spark, some, f"{tmp_path}/b", num_features=5)[1] == 5
    assert ingest_sparse_vectors(spark, lines(spark, "1", "0"), f"{tmp_path}/c")[1] == 0


def test_constant_features_and_labels_have_no_correlation(spark, tmp_path):
    lines(spark, "1 1:0.1 2:1", "1 1:0.1", "1 1:0.1 2:4").write.parquet(f"{tmp_path}/libsvm_lines.parquet")
    got = {r["feature_idx"]: r for r in sparse_feature_profile(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert [(r["stddev"] == 0, r["label_correlation"]) for _, r in sorted(got.items())] == [(True, None), (False, None)]
