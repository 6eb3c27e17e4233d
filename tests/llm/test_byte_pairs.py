"""Token ids against the tiktoken library, on texts made up for the tests."""

import random
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from tablelearn.llm import byte_pairs

SPACES = [" ", "  ", "\n", "\t", "\r\n", " ", "\u0085", " ", " ", " ", " ", " ", "　", "\x1c", "\x00"]
PIECES = ["the", "ing", "a", "é", "ñ", "à", "日本語", "한글", "🙂🏽", "é", "'s", "'LL", "19", "²", "!?", "<|endoftext|>", "—", "Š"]


def test_ids_and_texts(spark):
    path = byte_pairs.vocabulary_path()
    library = tiktoken.Encoding("library", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.ranks(path), special_tokens={})
    draw = random.Random(1)
    rows = [(i, "".join(draw.choice(draw.choice([SPACES, PIECES, PIECES])) for _ in range(draw.randint(0, 40)))) for i in range(2000)]
    rows += [(None, None), (5, ""), (5, "a" * 2000), (7, " " * 500 + "x"), (7, "one two " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x")).repartition(3)
    found = byte_pairs.encoded(docs, path).withColumn("back", byte_pairs.decoded(F.col("ids"), path)).collect()
    assert all(b"".join(i.to_bytes(4, "little") for i in r["ids"]) == bytes(r["packed"]) for r in found)
    got = Counter((r["doc_id"], tuple(r["ids"]), bytes(r["back"])) for r in found)
    assert got == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encoded(docs, byte_pairs.vocabulary_path()).collect() == []
