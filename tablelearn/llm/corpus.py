"""Ready-made corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import benchmark, byte_pairs, language_model, lexical, licenses, negatives, neighbours, packing, quality, repeats, shards, simhash
from tablelearn.llm.tokens import vocabulary_path
from tablelearn.plans.common import write_and_read
from tablelearn.session import scratch_dir, table_path


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def held_out(key: str = "doc_id") -> F.Column:
    """True for the quarter of all documents whose labels no model may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def quality_of(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with the quality score of each text, learned from the folder's labels."""
    labels = read(spark, source_dir, "labels").where(~held_out())
    return quality.scored(docs, quality.quality_model(docs, labels))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and the number of edited words."""
    return benchmark.benchmark_passages(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = quality_of(spark, read(spark, source_dir, "documents"), source_dir)
    return docs.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.KEEP).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return pack(spark, read(spark, source_dir, "documents"))


def pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their place in sequences and a checksum of their token ids."""
    pieces = packing.tokenized_pieces(docs, vocabulary_path()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.packed(write_and_read(spark, pieces, scratch_dir(spark, "pieces")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    near = simhash.near_duplicates(spark, read(spark, source_dir, "documents"), shingle=3, most_bits=3)
    return near.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a checksum of what is left of it."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    cut = repeats.without_repeats(docs, length=200)
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", F.size("repeats.spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def domain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the whole corpus."""
    good = read(spark, source_dir, "labels").where("quality = 1").select("doc_id")
    return language_model.loss_difference(read(spark, source_dir, "documents"), good, vocabulary_path())


def token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents' tokens in training order to the shared folder and returns their places."""
    return shards.write_shards(read(spark, source_dir, "documents"), scratch_dir(spark, "token-shards"), vocabulary_path())


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of every document. The score is 1 with a notice that tells the version or the
    terms, one half with the mere name of a license, else 0."""
    found = licenses.license_notices(read(spark, source_dir, "documents"))
    phrases = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(phrases, lambda n: n["start"])

    def labels(of: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n["label"]))), ",")

    score = F.when(F.exists("notices", lambda n: ~n["phrase"]), 1.0).when(F.size("notices") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"), score.alias("score"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def byte_pair_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of byte-level tokens of every document, with checksums of the ids and of the text that they give back."""
    path = byte_pairs.vocabulary_path()
    found = byte_pairs.encoded(read(spark, source_dir, "documents"), path)
    back = byte_pairs.decoded(F.col("ids"), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"), F.sha2(back, 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return lexical.ranked(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"), k=50)


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
