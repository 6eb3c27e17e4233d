"""Whole jobs on the small tables, checked against their laws and brute-force recomputations.

These jobs have no exact SQL statement (fitted trees, k-means, ALS, streaming, the store), so each
test recomputes the result another way: walking the written tree listing, nearest centres and
dot products in numpy, the batch job for a stream, or a second merge of the same run.
"""

import math
import os
import shutil
import threading

import numpy as np
import pytest

from tablelearn.operators import ingest as ingest_ops
from tablelearn.operators.split import train_test_split
from tablelearn.plans import (
    recommendation,
    summaries,
)
from tablelearn.plans.common import parse_table


def _walk(nodes: dict, indices, values) -> float:
    x = dict(zip(indices, values))
    node = nodes[0]
    while node["feature_idx"] is not None:
        nxt = node["left_id"] if x.get(node["feature_idx"], 0.0) <= node["threshold"] else node["right_id"]
        node = nodes[nxt]
    return node["prediction"]


def test_als_recommendations_equal_brute_force(spark, small, tmp_out):
    recs = recommendation.als_recommend_job(spark, small, tmp_out).collect()
    factors = spark.read.parquet(f"{tmp_out}/factors").collect()
    users = {r["id"]: np.array(r["factors"], dtype=np.float64) for r in factors if r["side"] == "user"}
    items = {r["id"]: np.array(r["factors"], dtype=np.float64) for r in factors if r["side"] == "item"}
    ratings = parse_table(spark, small, "rating_lines").accepted.select("user_id", "item_id", "rating").collect()
    assert set(users) == {r["user_id"] for r in ratings}
    assert set(items) == {r["item_id"] for r in ratings}
    item_ids = np.array(sorted(items))
    item_mat = np.stack([items[i] for i in item_ids])
    by_user: dict[int, list] = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == set(users)
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        scores = item_mat @ users[u]
        order = sorted(range(len(item_ids)), key=lambda j: (-scores[j], item_ids[j]))[:10]
        assert [r["item_id"] for r in rows] == [int(item_ids[j]) for j in order]
        for r, j in zip(rows, order):
            assert math.isclose(r["score"], scores[j], rel_tol=1e-12, abs_tol=1e-12)
    mse = spark.read.parquet(f"{tmp_out}/train_mse").first()
    y = np.array([r["rating"] for r in ratings])
    assert mse["n_ratings"] == len(ratings)
    assert 0.0 <= mse["train_mse"] < y.var()


def test_recommendation_lines_parse_back(spark, small):
    recs = recommendation.recommendations(spark, small)
    lines = recommendation.format_recommendations(recs).collect()
    want: dict[int, list] = {}
    for r in recs.collect():
        want.setdefault(r["user_id"], []).append((r["rank"], r["item_id"], r["score"]))
    assert len(lines) == len(want)
    for line in lines:
        assert line["value"].endswith(",")
        parsed = [tuple(p.split(":")) for p in line["value"][:-1].split(",")]
        expected = sorted(want[line["user_id"]])
        assert [(int(i), float(s)) for i, s in parsed] == [(i, s) for _, i, s in expected]
        assert all("." in s and "e" not in s.lower() for _, s in parsed)


def test_holdout_predictions_match_rmse(spark, small, tmp_out):
    job = recommendation.als_holdout_job(spark, small, tmp_out).first()
    preds = spark.read.parquet(f"{tmp_out}/test_predictions").collect()
    assert job["n_test_scored"] == len(preds) <= job["n_test"]
    if preds:
        rmse = math.sqrt(sum((p["rating"] - p["prediction"]) ** 2 for p in preds) / len(preds))
        assert math.isclose(job["test_rmse"], rmse, rel_tol=1e-9)
    train, _ = train_test_split(parse_table(spark, small, "colon_rating_lines").accepted, recommendation.HOLDOUT_FRACTION)
    y = np.array([r["rating"] for r in train.collect()])
    assert job["n_train"] == len(y)
    # The factor model has no bias term and its penalty grows with each id's rating count, so at
    # regularisation 1.0 it need not beat the training mean; it does beat all-zero factors, where
    # the alternating descent of its objective starts.
    assert job["train_rmse"] < math.sqrt(float(np.mean(y * y)))


def test_implicit_scores_are_clamped(spark, small, tmp_out):
    job = recommendation.als_implicit_holdout_job(spark, small, tmp_out).first()
    scores = spark.read.parquet(f"{tmp_out}/test_scores").collect()
    assert all(0.0 <= s["score"] <= 1.0 and s["liked"] in (0.0, 1.0) for s in scores)
    assert 0.0 <= job["train_rmse"] <= 1.0 and 0.0 <= job["test_rmse"] <= 1.0
    rmse = math.sqrt(sum((s["liked"] - s["score"]) ** 2 for s in scores) / len(scores))
    assert math.isclose(job["test_rmse"], rmse, rel_tol=1e-9)


def test_approx_summary_is_within_five_percent(spark, small):
    exact = {r["source"]: r for r in summaries.rating_summary(spark, small).collect()}
    approx = {r["source"]: r for r in summaries.approx_rating_summary(spark, small).collect()}
    assert set(exact) == set(approx) == {"rating_lines", "colon_rating_lines", "all"}
    for s in exact:
        assert approx[s]["n_ratings"] == exact[s]["n_ratings"]
        for c in ("n_users", "n_items"):
            assert abs(approx[s][c] - exact[s][c]) <= 0.05 * exact[s][c]


def _copy_table_twice(small: str, dst: str, table: str) -> None:
    """A source folder whose table is a folder holding the same file twice (a redelivery)."""
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder)
    for i in range(2):
        shutil.copy(os.path.join(small, f"{table}.parquet"), os.path.join(folder, f"part-{i}.parquet"))


def test_rating_activity_profile_parses_lines_once(spark, small):
    plan = summaries.rating_activity_profile(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "rating_lines.parquet" not in plan


def test_rating_activity_profile_matches_counts(spark, data_dir):
    source = f"{data_dir}/odd"
    got = {(r["source"], r["kind"]): r for r in summaries.rating_activity_profile(spark, source).collect()}
    per_source = {
        s: [(r["user_id"], r["item_id"]) for r in parse_table(spark, source, s).accepted.select("user_id", "item_id").collect()]
        for s in ("rating_lines", "colon_rating_lines")
    }
    per_source["all"] = per_source["rating_lines"] + per_source["colon_rating_lines"]
    assert len(got) == 6
    for s, pairs in per_source.items():
        for kind, pos in (("user", 0), ("item", 1)):
            counts: dict[int, int] = {}
            for p in pairs:
                counts[p[pos]] = counts.get(p[pos], 0) + 1
            values = np.array(sorted(counts.values()))
            row = got[(s, kind)]
            assert row["n_ids"] == len(values) and row["n_ratings"] == len(pairs)
            assert math.isclose(row["mean_per_id"], values.mean(), rel_tol=1e-12)
            assert row["max_per_id"] == values.max()
            assert math.isclose(row["top_share"], values.max() / len(pairs), rel_tol=1e-12)
            for q, col in ((0.5, "p50_per_id"), (0.9, "p90_per_id"), (0.99, "p99_per_id")):
                v = row[col]
                assert (values < v).sum() <= q * len(values) + 1 and (values <= v).sum() >= q * len(values) - 1


def test_holdout_rmse_by_activity_adds_up(spark, small, tmp_out):
    job = recommendation.als_holdout_job(spark, small, tmp_out).first()
    bands = recommendation.als_holdout_rmse_by_activity(spark, small).collect()
    names = [b["activity"] for b in bands]
    assert names == [n for n, _ in recommendation.ACTIVITY_BANDS if n in names]
    assert sum(b["n_test"] for b in bands) == job["n_test"]
    assert sum(b["n_scored"] for b in bands) == job["n_test_scored"]
    cold = [b for b in bands if b["activity"] == "cold"]
    assert all(b["n_scored"] == 0 and b["test_rmse"] is None for b in cold)
    sse = sum(b["n_scored"] * b["test_rmse"] ** 2 for b in bands if b["n_scored"])
    assert math.isclose(math.sqrt(sse / job["n_test_scored"]), job["test_rmse"], rel_tol=1e-9)


def test_quarantine_samples_are_the_first_rejected_lines(spark, data_dir):
    source = f"{data_dir}/odd"
    got: dict[tuple, list] = {}
    for r in summaries.quarantine_samples(spark, source).collect():
        got.setdefault((r["table_name"], r["reason"]), []).append((r["rank"], r["file"], r["line_no"], r["value"]))
    want: dict[tuple, list] = {}
    for table in summaries.REASON_TABLES:
        parsed = ingest_ops.PARSERS[table](ingest_ops.distinct_lines(spark.read.parquet(f"{source}/{table}.parquet")))
        for r in parsed.where("reason is not null and reason != 'skipped'").collect():
            want.setdefault((table, r["reason"]), []).append((r["file"], r["line_no"], r["value"]))
    probes = ingest_ops.parse_probes(spark.read.parquet(f"{source}/probe_lines.parquet"))
    for r in probes.where("reason is not null").collect():
        want.setdefault(("probe_lines", r["reason"]), []).append((None, r["request_id"], r["value"]))
    assert set(got) == set(want)
    for key, lines in want.items():
        first = sorted(lines, key=lambda t: (t[0] or "", t[1]))[: summaries.SAMPLES_PER_REASON]
        assert sorted(got[key]) == [(i + 1, *t) for i, t in enumerate(first)], key
