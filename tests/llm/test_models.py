"""Quality, benchmark passages, nearest vectors and the whole pipeline."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tablelearn.llm import benchmark, corpus, neighbours, quality
from tests.llm import brute


def test_quality_agrees_with_held_out_labels(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    found = corpus.document_quality(spark, source).where("held_out").join(corpus.read(spark, source, "labels"), "doc_id").toPandas()
    assert len(found) > 500
    right = found.predicted == found.quality
    assert right[found.quality == 1].mean() > 0.99 and right[found.quality == 0].mean() > 0.95


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1.5), (1, "", 2.0), (1, "w " * 100_000, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    found = quality.scored(docs, quality.quality_model(docs, labels)).collect()
    assert len(found) == 3 and all(0 <= r["score"] <= 1 for r in found)
    empty = quality.quality_model(docs.limit(0), labels.limit(0))
    assert quality.scored(docs.limit(0), empty).count() == 0


def test_word_edits_match_the_plain_table():
    draw = random.Random(3)
    for _ in range(500):
        item, text = ([draw.randrange(4) for _ in range(draw.randrange(a, 12))] for a in (1, 0))
        assert benchmark.best_match(item, text)[0] == brute.word_edits(item, text)


def test_edited_benchmark_items_are_found_and_others_are_not(spark, small):
    """Items are planted into documents with a tenth of their words edited."""
    draw = random.Random(4)
    items = [(r["item_id"], r["text"]) for r in corpus.read(spark, small, "benchmark").collect()]
    words = sorted({w for _, t in items for w in re.findall(r"\w+", t)})
    docs, want = [], set()
    for n in range(300):
        text = [draw.choice(words) for _ in range(draw.randrange(400))]
        if n % 3 == 0:
            item, passage = items[n // 3 % len(items)]
            passage = re.findall(r"\w+", passage)
            for _ in range(len(passage) // 10):
                passage[draw.randrange(len(passage))] = draw.choice(words)
            at = draw.randrange(len(text) + 1)
            text[at:at] = passage
            want.add((n, item))
        if "the" in " ".join(text).lower().split():
            want.add((n, 902))
        docs.append((n, " ".join(text)))
    docs = spark.createDataFrame([*docs, (None, None), (-1, ""), (-2, "x " * 100_000)], "doc_id long, text string")
    table = spark.createDataFrame([*items, (900, None), (901, ""), (902, "the")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark.benchmark_passages(docs, table).collect()}
    assert got <= want and len(got) >= 0.97 * len(want)
    assert benchmark.benchmark_passages(docs, table.limit(0)).count() == 0
    assert benchmark.benchmark_passages(docs.limit(0), table).count() == 0


def test_items_are_found_with_as_many_edits_as_allowed(small, spark):
    """A fifth of the words are replaced, removed or joined by another one, wherever they stand."""
    draw = random.Random(8)
    items = [(r["item_id"], r["text"]) for r in corpus.read(spark, small, "benchmark").collect()]
    known = benchmark.Items(*zip(*items), 0.2)
    for n in range(600):
        words = re.findall(r"\w+", items[n % len(items)][1])
        for at in sorted(draw.sample(range(len(words)), len(words) // 5), reverse=True):
            words[at : at + 1] = draw.choice([["new"], [], [words[at], "new"]])
        assert n % len(items) in {i for _, i, *_ in known.found(pa.array([" ".join(["before", *words, "after"])]))}


def _exact(ids, x, query, k):
    score = (x * x[ids == query]).sum(1)
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:k]
    return ids[order].tolist()


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    table = corpus.read(spark, source, "embeddings").orderBy("vec_id").toPandas()
    ids, x = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    found = corpus.nearest_vectors(spark, source).orderBy("query_id", "rank").toPandas().groupby("query_id").vec_id.apply(list)
    assert sorted(found.index) == [i for i in ids if i % 20 == 0]
    hits = [len(set(found[q]) & set(_exact(ids, x, q, 20))) / 20 for q in found.index]
    assert np.mean(hits) >= 0.9


def test_nearest_vectors_of_copies_and_broken_rows(spark):
    draw = np.random.default_rng(2)
    same = [0.5, 0.5, 0.0]
    rows = [(i, same) for i in range(60)] + [(100 + i, draw.normal(size=3).tolist()) for i in range(200)]
    rows += [(400, None), (401, []), (402, [0.0, 0.0, 0.0]), (403, [float("nan"), 1.0, 1.0]), (404, [None, 1.0, 2.0]), (405, [1.0]), (None, same)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id in (0, 7, 100, 400, 402)"), k=5, recall=0.9999).toPandas()
    assert set(found.query_id) == {0, 7, 100}
    ids, x = np.array([r[0] for r in rows[:260]]), np.array([r[1] for r in rows[:260]])
    for q, own in found.groupby("query_id"):
        assert own.sort_values("rank").vec_id.tolist() == _exact(ids, x, q, 5)
    assert neighbours.nearest(vectors.limit(0), vectors, k=5).count() == 0


def _recall(spark, x, queries, k=20):
    """Share of the true k nearest vectors that are found with the default settings."""
    ids = np.arange(len(x))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where(F.col("vec_id").isin(queries)), k=k).toPandas()
    found = {q: own.sort_values("rank").vec_id.tolist() for q, own in found.groupby("query_id")}
    return np.mean([len(set(found.get(q, [])) & set(want)) / len(want) for q in queries for want in [_exact(ids, x, q, k)]])


def test_nearest_vectors_of_mixed_lengths(spark):
    x = np.random.default_rng(5).normal(size=(2000, 16))
    x /= np.sqrt((x**2).sum(1))[:, None]
    x[7] *= 10
    assert _recall(spark, x, list(range(0, 2000, 20))) == 1


def test_members_of_a_large_group_of_copies_find_each_other(spark):
    x = np.random.default_rng(6).normal(size=(1500, 16))
    x /= np.sqrt((x**2).sum(1))[:, None]
    for copy in (1, 2, 4, 5):
        some = x.copy()
        some[::3] = x[copy]
        assert _recall(spark, some, list(range(0, 1500, 30))) == 1


def test_every_query_gets_k_vectors_or_all_there_are(spark):
    draw = np.random.default_rng(7)
    few = draw.normal(size=(15, 16))
    assert _recall(spark, few, list(range(15))) == 1
    # Nineteen in twenty vectors lie in tight groups of forty, the others anywhere.
    grouped = np.repeat(draw.normal(size=(38, 16)), 40, 0) + 1e-4 * draw.normal(size=(1520, 16))
    x = np.concatenate([draw.normal(size=(80, 16)), grouped])
    x /= np.sqrt((x**2).sum(1))[:, None]
    assert _recall(spark, x, list(range(0, 160, 2))) == 1


def test_pipeline_keeps_clean_documents_and_packs_them(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = corpus.read(spark, source, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).cache()
        assert docs.columns == columns, name
        assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    assert 0 < docs.count() < 1000
    left = docs.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, source).select("doc_id").distinct().count() == left


def test_pipeline_stages_keep_the_columns_they_are_given(spark, small):
    """Columns with the names that operators use for their own, and none for the length."""
    docs = corpus.read(spark, small, "documents").select("doc_id", "text", *(F.lit(n).alias(c) for n, c in enumerate(["score", "row_id", "repeats", "row", "part", "bits", "key"])))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small)
        assert found.columns == docs.columns
        assert [tuple(r) for r in found.drop("doc_id", "text").distinct().collect()] == [tuple(range(7))]
    assert corpus_pipeline.packed_sequences(spark, docs, small).count() >= docs.count()


def test_pipeline_judges_rows_with_missing_or_shared_ids_by_their_own_text(spark, small):
    """The documents are made up for this test."""
    one, two, three = (" ".join(f"{w}{n}" for n in range(40)) for w in ("oak", "elm", "fir"))
    docs = spark.createDataFrame([(None, one), (None, one), (1, two), (2, two), (2, three)], "doc_id long, text string")
    left = corpus_pipeline.distinct_documents(spark, docs, small).collect()
    assert sorted((r["text"], r["doc_id"]) for r in left) == [(two, 1), (three, 2), (one, None)]
    item = corpus.read(spark, small, "benchmark").first()["text"]
    docs = spark.createDataFrame([(None, item), (None, one), (1, f"{two} {item}"), (1, three)], "doc_id long, text string")
    left = corpus_pipeline.without_benchmark_items(spark, docs, small).collect()
    assert sorted((r["text"], r["doc_id"]) for r in left) == [(three, 1), (one, None)]


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd):
    for docs in (corpus.read(spark, odd, "documents"), corpus.read(spark, odd, "documents").limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, odd).count() <= 3 * docs.count()


def test_items_of_few_words_are_found():
    known = benchmark.Items([1, 2, 3, 4], ["one two three", "Six", "a b c d e", ""], 0.2)
    found = known.found(pa.array(["zero one two three", "one two four", "five, six", "a b x d e", "", None]))
    assert sorted(found) == [(0, 0, 1, 3, 0), (2, 1, 1, 1, 0), (3, 2, 0, 5, 1)]
