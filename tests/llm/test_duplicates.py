import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import corpus, dealing, repeats, simhash
from tests.llm import brute


def test_repeats_match_brute_force_on_small_alphabets(spark, monkeypatch):
    monkeypatch.setattr(dealing, "PART_BYTES", 200)
    draw = random.Random(5)
    for length in (5, 9, 25, 47):
        base = ["".join(draw.choice("abé") for _ in range(draw.randrange(70))) for _ in range(6)]
        texts = ["".join(draw.choice(base) + draw.choice(["", "x", "yz"]) for _ in range(draw.randrange(4))) for _ in range(30)] + [None, ""]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        cut = repeats.without_repeats(docs, length).select("doc_id", "repeats.n_bytes", "repeats.n_removed", F.size("repeats.spans"), F.sha2("text", 256))
        assert [tuple(r)[1:] for r in sorted(cut.collect())] == brute.cut_repeats(texts, length)


def test_repeats_of_whole_documents_table(spark, small):
    docs = corpus.read(spark, small, "documents").orderBy("doc_id").toPandas()
    want = brute.cut_repeats(docs["text"].tolist(), 200)
    got = sorted(corpus.repeated_passages(spark, small).collect())
    assert [tuple(r)[1:] for r in got] == want


def test_repeats_keep_other_columns_and_empty_tables(spark):
    rows = [(None, "x" * 300, 1, "a"), (None, "x" * 300, 1, "a"), (3, "é" * 90 + "z", 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, repeats string")
    cut = repeats.without_repeats(docs, 200, as_text=True)
    assert cut.columns == ["doc_id", "text", "part", "repeats"]
    assert sorted((r["text"], r["part"], r["repeats"]["n_removed"]) for r in cut.collect()) == [("", 1, 300), ("", 1, 300), ("é" * 90 + "z", 2, 0)]
    assert repeats.without_repeats(docs.limit(0), 200).count() == 0


def test_covers_reach_every_distance():
    for cycle, cover in repeats.COVERS.items():
        assert {(a - b) % cycle for a in cover for b in cover} == set(range(cycle))


@pytest.mark.parametrize("text", ["", None, "One", "one two", "A b\tc  d\x0be ä Ä", "a b c d " * 50])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text) == brute.simhash(text)


def test_near_duplicates_match_brute_force(spark, small):
    docs = corpus.read(spark, small, "documents").select("doc_id", "text").toPandas()
    prints = {int(k): brute.simhash(t) for k, t in zip(docs["doc_id"], docs["text"])}
    want = brute.groups(prints, 3)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in corpus.near_duplicate_documents(spark, small).collect()}
    assert got == {k: (prints[k], want[k]) for k in prints}


def test_links_connect_all_close_fingerprints_of_a_large_group(spark):
    """A chain of fingerprints and a dense cloud, split over several parts of a group."""
    draw = np.random.default_rng(1)
    chain = [0]
    for bit in draw.permutation(63)[:40]:
        chain.append(chain[-1] ^ (1 << int(bit)))
    cloud = {(1 << 62) ^ sum(1 << int(b) for b in draw.choice(24, 2, replace=False)) for _ in range(150)}
    bits = list(dict.fromkeys([*chain, *cloud, *draw.integers(0, 2**62, 100).tolist()]))
    prints = dict(enumerate(bits))
    table = spark.createDataFrame([(b, i) for i, b in prints.items()], "bits long, id long")
    links = simhash.near_links(table, 3, block=16)
    from tablelearn.llm.components import components

    named = {r["node"]: r["component"] for r in components(spark, links).collect()}
    assert {i: named.get(i, i) for i in prints} == brute.groups(prints, 3)


def test_near_duplicates_with_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (5, None), (9, ""), (None, "q r s t")], "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(spark, docs).collect()}
    assert got == {(None, 7), (7, 7), (5, 5), (9, 5), (None, None)}
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0
