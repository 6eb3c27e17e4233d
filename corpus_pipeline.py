"""From raw documents to packed training sequences.

Each stage reads all that its predecessor kept and returns a table of documents; the last returns the
documents' pieces with their places in training sequences. Stages are written as Parquet and read
again, so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import benchmark, corpus, quality, repeats, simhash
from tablelearn.plans.common import write_and_read
from tablelearn.session import scratch_dir

#: Benchmark items of fewer words, such as one-word answers, stand in too many documents to remove those.
LEAST_WORDS = 6


def wrapped(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text as one, ``row``, so that none clashes with those that operators add."""
    return docs.select("doc_id", "text", F.struct([F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def unwrapped(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that the table had before it was wrapped, with the text as it is now."""
    return docs.select([F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns])


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, ``row_id``: a doc_id may be null or shared. Written,
    so that a row has the same number whenever it is read."""
    return write_and_read(spark, docs.withColumn("row_id", F.monotonically_increasing_id()), scratch_dir(spark, "numbered"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps. Null and empty texts are judged as texts without words,
    repeated rows each by itself; an empty table stays empty."""
    return unwrapped(corpus.quality_of(spark, wrapped(docs), sf_dir).where(F.col("score") >= quality.KEEP), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, or one
    without doc_id if none has any. All texts without words, null ones too, are one group."""
    rows = numbered(spark, wrapped(docs))
    near = simhash.near_duplicates(spark, rows, shingle=3, most_bits=3, key="row_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    kept = near.join(rows.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_id")
    copies = near.select("row_id").join(kept, "row_id", "left_anti")
    return unwrapped(rows.join(copies, "row_id", "left_anti"), docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that also stand elsewhere. A null text becomes an
    empty one. Where the table has a column n_chars, it tells the new lengths."""
    cut = unwrapped(repeats.without_repeats(wrapped(docs), length=200, as_text=True), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of LEAST_WORDS words or more; null and empty texts hold none."""
    rows = numbered(spark, wrapped(docs))
    held = benchmark.benchmark_passages(rows, corpus.read(spark, sf_dir, "benchmark"), key="row_id")
    leaks = held.where(F.col("n_words") >= LEAST_WORDS).select("row_id").distinct()
    return unwrapped(rows.join(leaks, "row_id", "left_anti"), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in sequences of 2048 tokens. A null or empty text is
    one piece with the end token alone; repeated rows have pieces of their own."""
    return corpus.pack(spark, docs)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    path = scratch_dir(spark, "corpus")
    docs = corpus.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, sf_dir), f"{path}/{number}")
    return docs
