"""Top products in blocks, and the recommender jobs built on them, against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.ingest import parse_colon_ratings
from tablelearn.operators.split import assign_split
from tablelearn.operators import top_products as products
from tablelearn.operators.als import blocks_for, dot, fit_als
from tablelearn.operators.top_products import top_products
from tablelearn.plans import recommendation
from tablelearn.sources.tables import read_table


def best(left, right, k, skip=()):
    found = set()
    for i, x in left:
        scores = sorted((-float(np.dot(x, y)), j) for j, y in right if (i, j) not in skip)
        found |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_top_products_equal_brute_force(spark, block_rows):
    # whole numbers have exact products, so most scores tie; one vector is zero and ties with everything
    rng = np.random.default_rng(5)
    left = [(i, [float(v) for v in rng.integers(-2, 3, 3)]) for i in range(40)] + [(99, [0.0, 0.0, 0.0])]
    right = [(i, [float(v) for v in rng.integers(-2, 3, 3)]) for i in range(300)]
    skip = {(i, j) for i in (0, 1, 99) for j in range(0, 300, 2)} | {(2, j) for j in range(297)} | {(3, j) for j in range(300)}
    frames = [spark.createDataFrame(rows, "id int, v array<double>") for rows in (left, right)]
    got = top_products(*frames, 10, block_rows=block_rows)
    assert {tuple(r) for r in got.collect()} == best(left, right, 10)
    got = top_products(*frames, 10, skip=spark.createDataFrame(sorted(skip), "a int, b int"), block_rows=block_rows)
    assert {tuple(r) for r in got.collect()} == best(left, right, 10, skip)
    assert top_products(frames[0], frames[1].where("id < 0"), 10).isEmpty()
    assert top_products(frames[0].where("id < 0"), frames[1], 10).isEmpty()


def test_long_vectors_spare_comparisons_with_short_ones(monkeypatch):
    rng = np.random.default_rng(6)
    left, right = rng.normal(size=(200, 10)), rng.normal(size=(20_000, 10)) * rng.lognormal(0, 1, (20_000, 1))
    compared, multiply = [], products._products
    monkeypatch.setattr(products, "_products", lambda a, b: compared.append(len(a) * len(b)) or multiply(a, b))
    found, values = products._best(left, right, np.arange(20_000), 10, [[]] * 200, np.full(200, -np.inf))
    assert (found == np.argsort(-multiply(left, right), axis=1, kind="stable")[:, :10]).all()
    assert sum(compared) < 0.25 * 200 * 20_000


def test_left_vectors_at_similar_angles_rule_out_most_right_vectors_together():
    rng = np.random.default_rng(9)
    left, right = rng.normal(size=(20_000, 10)) * 0.15 + np.eye(10)[0], rng.normal(size=(20_000, 10))
    left, right = left / np.linalg.norm(left, axis=1)[:, None], right / np.linalg.norm(right, axis=1).max()
    needed = np.array([np.partition(right @ x, -10)[-10] for x in left[:2000]])
    left, seen, compared = left[:2000], [], 0
    for rows, near in products._alike(left, right, needed):
        reached = (left[rows] @ right.T >= needed[rows, None]).any(axis=0)
        assert not np.setdiff1d(np.flatnonzero(reached), near).size
        seen, compared = [*seen, *rows], compared + len(rows) * len(near)
    assert sorted(seen) == list(range(2000)) and compared < 0.2 * 2000 * 20_000


def test_few_pairs_are_multiplied_exactly(monkeypatch):
    # Vectors of equal length, so that lengths rule nothing out.
    rng = np.random.default_rng(8)
    left, right = (x / np.linalg.norm(x, axis=1)[:, None] for x in (rng.normal(size=(100, 10)), rng.normal(size=(20_000, 10))))
    compared, multiply = [], products._products
    monkeypatch.setattr(products, "_products", lambda a, b: compared.append(len(a) * len(b)) or multiply(a, b))
    found, values = products._best(left, right, np.arange(20_000), 10, [[]] * 100, np.full(100, -np.inf))
    assert (found == np.argsort(-multiply(left, right), axis=1, kind="stable")[:, :10]).all()
    assert sum(compared) < 0.1 * 100 * 20_000


def test_ratings_are_parsed_once_for_fit_and_scores(spark, small):
    plan = recommendation.als_rating_predictions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "rating_lines.parquet" not in plan


def test_scores_are_compiled_sums_equal_to_the_dot_product(spark, small):
    model, rows = recommendation._explicit(spark, small)
    scored = model.score(rows)
    assert "lambda" not in scored._jdf.queryExecution().executedPlan().toString()
    both = scored.join(model.user_factors, "user_id").join(model.item_factors, "item_id").withColumn("want", dot("user_f", "item_f"))
    assert both.where("prediction = want").count() == rows.count() > 0


def test_short_vectors_are_not_sent_to_far_blocks(spark):
    rng = np.random.default_rng(7)
    left = [(i, rng.normal(size=4).tolist()) for i in range(300)]
    right = [(i, (rng.normal(size=4) * 0.9 ** (i // 20)).tolist()) for i in range(1000)]
    frames = [spark.createDataFrame(rows, "id int, v array<double>") for rows in (left, right)]
    got = {(r["left_id"], r["rank"]): r["right_id"] for r in top_products(*frames, 5, block_rows=100).collect()}
    assert got == {(i, rank): j for i, rank, j, _ in best(left, right, 5)}


def test_factors_follow_the_ratings_and_not_the_cluster(spark, small):
    assert [blocks_for(n) for n in (0, 1000, 40_000_000, 40_000_001, 10**10)] == [8, 8, 8, 9, 2000]
    rows = recommendation.ratings(spark, small).cache()
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for tasks in (3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        factors = fit_als(rows.repartition(tasks), iterations=3, reg=0.1).factors()
        found.append({(r["side"], r["id"]): r["factors"] for r in factors.collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0].keys() == found[1].keys()
    assert max(np.abs(np.subtract(v, found[1][k])).max() for k, v in found[0].items()) < 1e-3


def test_chosen_users_get_their_rows_of_the_whole_job(spark, small):
    rows = [r for r in parse_colon_ratings(read_table(spark, small, "colon_rating_lines")).where("reason is null").collect() if r["received_at"]]
    newest = max(r["received_at"] for r in rows)
    recent = {r["user_id"] for r in rows if (newest - r["received_at"]).total_seconds() <= 30 * 86400}
    assert {r["user_id"] for r in recommendation.recent_users(spark, small).collect()} == recent
    want = {(r["user_id"], r["rank"]): r["score"] for r in recommendation.als_recommend_job(spark, small).collect() if r["user_id"] in recent}
    got = {(r["user_id"], r["rank"]): r["score"] for r in recommendation.recommend_chosen_users(spark, small).collect()}
    assert got.keys() == want.keys() and got
    assert all(math.isclose(got[k], want[k], abs_tol=1e-3) for k in got)
    twice = spark.createDataFrame([(1,), (1,), (-5,)], "user_id int")
    assert {r["user_id"] for r in recommendation.recommend_chosen_users(spark, small, twice).collect()} <= {1}
    assert recommendation.recommend_chosen_users(spark, small, twice.limit(0)).isEmpty()


def test_similar_items_are_the_closest_by_cosine(spark, small):
    model, _ = recommendation._explicit(spark, small)
    items = {r["item_id"]: np.array(r["item_f"], dtype=float) for r in model.item_factors.collect()}
    unit = {i: v / np.linalg.norm(v) for i, v in items.items() if v.any()}
    got = defaultdict(list)
    for r in model.similar_items(10).orderBy("item_id", "rank").collect():
        got[r["item_id"]].append(r)
    assert got.keys() == unit.keys()
    for i, rows in got.items():
        want = sorted((float(unit[i] @ unit[j]) for j in unit if j != i), reverse=True)[:10]
        assert [r["rank"] for r in rows] == list(range(1, len(want) + 1))
        assert [r["similarity"] for r in rows] == pytest.approx(want, abs=1e-9)
        assert i not in {r["similar_item_id"] for r in rows}


def test_tuning_chooses_by_validation_error(spark, small, tmp_out):
    rows = recommendation.als_tuning_job(spark, small, tmp_out).collect()
    assert [r["regularisation"] for r in rows] == [0.01, 0.1, 1.0]
    assert len({(r["n_train"], r["n_validation"], r["n_test"], r["baseline_rmse"]) for r in rows}) == 1
    (chosen,) = (r for r in rows if r["chosen"])
    assert chosen["validation_rmse"] == min(r["validation_rmse"] for r in rows)
    sides = assign_split(recommendation.ratings(spark, small), 0.6).collect()
    train = [r for r in sides if r["u"] < 0.6]
    users, items = {r["user_id"] for r in train}, {r["item_id"] for r in train}
    test = [r["rating"] for r in sides if r["u"] >= 0.8 and r["user_id"] in users and r["item_id"] in items]
    mean = np.mean([r["rating"] for r in train])
    assert (chosen["n_train"], chosen["n_test"]) == (len(train), len(test))
    assert chosen["baseline_rmse"] == pytest.approx(math.sqrt(np.mean((np.array(test) - mean) ** 2)))
    assert spark.read.parquet(f"{tmp_out}/factors").count() == len(users) + len(items)


def test_ranking_counts_equal_brute_force(spark, small, tmp_out):
    got = {r["method"]: r for r in recommendation.als_ranking_job(spark, small, tmp_out).collect()}
    rated, liked, likes = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in assign_split(recommendation.colon_ratings(spark, small), 0.8).collect():
        if r["side"] == "train":
            rated[r["user_id"]].add(r["item_id"])
            likes[r["item_id"]] += r["rating"] > 2.5
        elif r["rating"] > 2.5:
            liked[r["user_id"]].add(r["item_id"])
    relevant = {u: (liked[u] & likes.keys()) - rated[u] for u in rated if u in liked}
    relevant = {u: s for u, s in relevant.items() if s}
    hits = 0
    for u, wanted in relevant.items():
        top = sorted(likes.keys() - rated[u], key=lambda i: (-likes[i], i))[:10]
        hits += len(wanted & set(top))
    for r in got.values():
        assert (r["n_users"], r["n_relevant"]) == (len(relevant), sum(map(len, relevant.values())))
        assert r["precision"] == pytest.approx(r["n_hits"] / (10 * r["n_users"])) and r["recall"] == pytest.approx(r["n_hits"] / r["n_relevant"])
    assert got["popular"]["n_hits"] == hits
    top = spark.read.parquet(f"{tmp_out}/top_model").groupBy("user_id").agg(F.collect_set("item_id").alias("items")).collect()
    assert {r["user_id"] for r in top} == relevant.keys() and all(not set(r["items"]) & rated[r["user_id"]] for r in top)
