"""Lexical search and hard negatives against plain versions over all rows, on rows made up for the tests."""

import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import lexical, negatives


def plain_ranking(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = [(i, terms(t)) for i, t in docs]
    found = [(i, t, Counter(t)) for i, t in found if t]
    held = Counter(w for _, _, c in found for w in c)
    total = sum(len(t) for _, t, _ in found)
    out = []
    for item, text in set(items):
        scores = []
        for i, t, c in found:
            m = 50 + 50 * len(t) * len(found) // total
            score = sum(floor(1000 * log((2 * len(found) + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if c[w])
            scores += [(-score, i is None, i or 0, i)] if score > 0 else []
        out += [(item, rank + 1, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda x: x[:3])[:k])]
    return out


@pytest.fixture(params=[16_000_000, 3_000], ids=["one range", "many ranges"])
def ranges(request, monkeypatch):
    monkeypatch.setattr(lexical, "RANGE_BYTES", request.param)


def test_ranking_equals_a_plain_one(spark, ranges):
    draw = np.random.default_rng(5)
    common = [f"w{n}" for n in range(300)] + ["Über", "日本", "É9"]
    chance = 1 / np.arange(1, len(common) + 1)

    def text(n):
        return " ".join(draw.choice(common, n, p=chance / chance.sum())).replace("w1 ", "W1-")

    docs = [(i, text(draw.integers(0, 60))) for i in range(700)]
    docs += [(1000 + i, "w5 w250 copy") for i in range(150)] + [(None, "w250 w251"), (None, None), (7, ""), (7, "w250 " * 3000), (8, "... !")]
    items = [(i, text(25)) for i in range(12)] + [(50, "w250 copy"), (51, None), (52, "nothing else"), (None, "w7"), (50, "w250 copy"), (53, "")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in lexical.ranked(*frames, k=20).collect()]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(got, key=key) == sorted(plain_ranking(docs, items, 20), key=key)


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert lexical.ranked(docs, items).collect() == []
    assert lexical.ranked(docs, spark.createDataFrame([(1, "a")], items.schema)).collect() == []
    assert lexical.ranked(spark.createDataFrame([(1, "a")], docs.schema), items).collect() == []


def plain_negatives(rows):
    fine = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, of, x in fine:
        if a % 10:
            continue
        scored = sorted((-int(x @ y), i, label) for i, label, y in fine if i != a)
        for p, positive, _ in [s for s in scored if s[2] == of][:5]:
            window = [(s, i) for s, i, label in scored if label != of and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(window)]
    return sorted(out)


@pytest.mark.parametrize("anchors, rows", [(1000, 4000), (7, 50)])
def test_negatives_equal_plain_ones(spark, monkeypatch, anchors, rows):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    monkeypatch.setattr(negatives, "ROWS", rows)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + draw.normal(size=8) * (0.05 + i % 3)).tolist(), int(draw.integers(0, 4))) for i in range(400)]
    vectors += [(1000 + i, centres[0].tolist(), i % 3) for i in range(80)]  # equal vectors
    vectors += [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [None] + [1.0] * 7, 1), (2030, [float("nan")] * 8, 1), (2040, [0.0] * 8, 2), (2050, [], 1)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("x")).repartition(3)
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    assert got == plain_negatives(vectors)


def test_the_tree_saves_scores(monkeypatch):
    """In tight groups, rows of other groups are scored once for each group, not for each anchor."""
    import pyarrow as pa

    draw = np.random.default_rng(4)
    x = (np.repeat(draw.normal(size=(10, 16)) * 1000, 50, 0) + draw.normal(size=(500, 16))).astype(int)
    tree = negatives._tree(pa.table({"vector": pa.array(x[::10].tolist(), pa.list_(pa.int64()))}))
    scored = defaultdict(int)
    for i, rows, scores in negatives._walk(tree, x, lambda i, low, high: high >= np.sort(low)[-5]):
        assert (scores == x[rows] @ np.array(tree["vector"][i].as_py())).all()
        scored[i] += len(rows)
    assert sum(scored.values()) <= 10 * 500 + 50 * 50


def test_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []
