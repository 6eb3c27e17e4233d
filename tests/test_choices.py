"""Exact regression, outlying coordinates, split features, current ratings and text files."""

import os
import re

import numpy as np
import pytest
from tablelearn.operators.quantiles import quantiles


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {0: rng.normal(size=501), 1: np.repeat([1.0, 2.0, 7.0], [400, 3, 90]), 2: np.array([5.0]), 3: np.array([-1.0, 4.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    got = quantiles(spark, spark.createDataFrame(rows, "g int, v double").repartition(7), (0.0, 0.25, 0.75, 1.0)).collect()
    assert len(got) == 16
    for r in got:
        assert r["quantile"] == pytest.approx(np.quantile(groups[r["grp"]], r["share"]), abs=1e-12)
