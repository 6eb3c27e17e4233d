"""Rating effects, refreshed recommendations and compared classifiers against plain computations."""

import os
from collections import Counter

import numpy as np
import pytest

from tablelearn.plans.comparison import classifier_comparison_job
from tablelearn.plans.rating_bias import rating_bias_job
from tablelearn.plans.recommendation import colon_ratings, ratings


def test_effects_solve_the_normal_equations(spark, small, tmp_out):
    rows = [(r["user_id"], r["item_id"], r["rating"]) for r in ratings(spark, small).collect()]
    users, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    place = {("user", u): n for n, u in enumerate(users)} | {("item", i): len(users) + n for n, i in enumerate(items)}
    mean = np.mean([r[2] for r in rows])
    a, b = np.eye(len(place)), np.zeros(len(place))
    for u, i, x in rows:
        p, q = place["user", u], place["item", i]
        a[[p, q, p, q], [p, q, q, p]] += 1
        b[[p, q]] += x - mean
    want, n = np.linalg.solve(a, b) + mean, Counter(u for u, _, _ in rows)
    got = {(r["side"], r["id"]): r for r in rating_bias_job(spark, small, tmp_out).collect()}
    assert got.keys() == place.keys()
    assert max(abs(got[k]["adjusted_rating"] - want[p]) for k, p in place.items()) < 1e-4
    assert all(got["user", u]["n_ratings"] == n[u] for u in users)


def test_rounds_of_effects_write_items_only(spark, small, tmp_out):
    items = rating_bias_job(spark, small, tmp_out).where("side = 'item'").count()
    rounds = len(os.listdir(f"{tmp_out}/rounds"))
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_out}/rounds").count() == rounds * items > 0


def test_classifiers_see_the_same_folds(spark, small, tmp_out):
    got = {(r["method"], r["fold"]): r for r in classifier_comparison_job(spark, small, tmp_out).collect()}
    rows = spark.read.parquet(f"{tmp_out}/folds").collect()
    assert len(got) == 20
    for fold in range(5):
        train, test = [r["label"] for r in rows if r["fold"] != fold], [r["label"] for r in rows if r["fold"] == fold]
        assert {(r["n_train"], r["n_test"]) for (_, f), r in got.items() if f == fold} == {(len(train), len(test))}
        commonest = min(set(train), key=lambda c: (-train.count(c), c))
        assert got["majority", fold]["n_errors"] == sum(c != commonest for c in test)
        assert all(got[m, fold]["n_errors"] <= got["majority", fold]["n_errors"] for m in ("logistic", "tree"))
    assert spark.read.parquet(f"{tmp_out}/predictions").count() == 4 * len(rows)
