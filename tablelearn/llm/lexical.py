"""Ranked search of documents by the words they share with given items.

The index is cut by document ranges and, within each range, by term owners: the rarest terms belong to the
first owner, the commonest to the last, with about equally many entries. The items visit the owners of every
range one after the other and carry along the sums of the documents found so far. After each visit, documents
that the remaining terms can't lift among the range's k best are dropped, so common terms, which weigh little, are
only added up for documents that still matter. The k best of all ranges are the result, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.texts import LOWER, WORD, blocks, flat_bytes, runs
from tablelearn.plans.common import write_and_read
from tablelearn.session import scratch_dir

OWNERS = 4
#: Text that makes up a document range, and text of items that are searched for in one pass over the documents.
RANGE_BYTES = 16_000_000
ITEM_BYTES = 32_000_000

_INDEX = "ids array<{}>, n array<long>, hits array<int>, terms array<int>, times array<int>"
_SUMS = "range long, found array<int>, documents array<int>, scores array<long>"


def words(column: pa.Array | pa.ChunkedArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All words of all texts (letters, digits and characters beyond ASCII; A-Z in lower case), and words per text."""
    data, offsets = flat_bytes(column)
    inside = WORD[data]
    start, end = runs(inside, offsets)
    bounds = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(LOWER[data[inside]]))
    return found, np.diff(np.searchsorted(start, offsets))


@dataclass
class Queries:
    """Items and their distinct terms, as numbers; terms in ascending order of ``owner``."""

    items: list
    vocabulary: pa.Array
    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray | None = None  # of each term
    owner: np.ndarray | None = None
    most: np.ndarray | None = None  # what each term can add to a document at most

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        found, count = words(table["text"])
        found = found.dictionary_encode()
        size = max(1, len(found.dictionary))
        pairs = np.unique(np.repeat(np.arange(len(count)), count) * size + np.asarray(found.indices, np.int64))
        return cls(table["item"].to_pylist(), found.dictionary, pairs // size, pairs % size)

    def weigh(self, statistics: pa.Table, n_documents: int) -> None:
        """Sets weights and owners from the number of documents with each term and the most times one has it."""
        held, times = np.zeros((2, len(self.vocabulary)), np.int64)
        held[statistics["term"]], times[statistics["term"]] = statistics["held"], statistics["times"]
        self.weight = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
        self.most = self.weight * (1_000_000_000 * times // (1000 * times + 1000))
        order = np.argsort(held, kind="stable")
        before = np.cumsum(held[order]) - held[order]
        self.owner = np.zeros(len(held), np.int64)
        self.owner[order] = before * OWNERS // max(1, held.sum())

    def visit(self, owner: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of this owner's terms: (item, term) in the order of items; and what later owners can add to each item."""
        own, later = self.owner[self.term] == owner, self.owner[self.term] > owner
        return self.item[own], self.term[own], np.bincount(self.item[later], self.most[self.term[later]], len(self.items)).astype(np.int64)


def _index(docs: DataFrame, key: str, text: str, vocabulary: pa.Array) -> DataFrame:
    """One row for each range of documents: their ids in ascending order and numbers of words, and for each term that
    a document shares with the vocabulary how often it has it. Documents without words are left out."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    size = max(1, len(vocabulary))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"], RANGE_BYTES):
                found, n = words(batch["text"].slice(a, b - a))
                term = pc.index_in(found, value_set=vocabulary)
                known = np.asarray(pc.is_valid(term))
                # Documents are numbered in the order of their ids, which is that of equal scores.
                ids = batch["key"].slice(a, b - a)
                order = np.asarray(pc.sort_indices(ids))
                order = order[n[order] > 0]
                number = np.zeros(len(n), np.int64)
                number[order] = np.arange(len(order))
                pairs, times = np.unique(np.repeat(number, n)[known] * size + np.asarray(term.drop_null(), np.int64), return_counts=True)
                columns = ids.take(pa.array(order)), n[order], np.bincount(pairs // size, minlength=len(order)), pairs % size, times
                columns = [c if i < 2 else c.astype(np.int32) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([_one_list(c) for c in columns], ["ids", "n", "hits", "terms", "times"])

    return rows.mapInArrow(read, _INDEX.format(rows.schema["key"].dataType.simpleString()))


def _one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """A column of one row that holds all values."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _of_row(table: pa.Table | pa.RecordBatch, row: int, *columns: str) -> list[np.ndarray]:
    return [np.asarray(table[c][row].values) for c in columns]


def _statistics(index: DataFrame) -> pa.Table:
    """For each term, how many documents have it and how often one has it at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                terms, times = _of_row(batch, row, "terms", "times")
                most = np.zeros(terms.max(initial=-1) + 1, np.int64)
                np.maximum.at(most, terms, times)
                held = np.bincount(terms, minlength=len(most))
                some = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (some, held[some], most[some])], ["term", "held", "times"])

    counted = index.select("terms", "times").mapInArrow(count, "term long, held long, times long")
    return counted.groupBy("term").agg(F.sum("held").alias("held"), F.max("times").alias("times")).toArrow()


def _visited(index: DataFrame, sums: DataFrame | None, queries: Queries, owner: int, documents: int, total: int, k: int) -> DataFrame:
    """The sums that items carry on from an owner of terms, for each document range."""
    owns = queries.owner == owner
    weight = queries.weight
    item, term, later = queries.visit(owner)
    bounds = np.searchsorted(item, np.arange(len(queries.items) + 1))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The owner's part of the index: by term, the documents that have it and what it counts there."""
        for batch in batches:
            for row in range(batch.num_rows):
                n, hits, terms, times = _of_row(batch, row, "n", "hits", "terms", "times")
                own = owns[terms]
                document = np.repeat(np.arange(len(n)), hits)[own]
                terms, times = terms[own], times[own].astype(np.int64)
                length = 50 + 50 * n * documents // total
                gain = weight[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[document]))
                order = np.argsort(terms, kind="stable")
                columns = terms[order], document[order].astype(np.int32), gain[order]
                yield pa.RecordBatch.from_arrays([batch["range"].slice(row, 1), *[_one_list(c) for c in columns]], ["range", "terms", "documents", "gains"])

    def visit(carried: pa.Table, entries: pa.Table) -> pa.Table:
        terms, where, gains = _of_row(entries, 0, "terms", "documents", "gains")
        found, documents, scores = _of_row(carried, 0, "found", "documents", "scores") if carried.num_rows else (np.zeros(0, np.int64),) * 3
        stops = np.searchsorted(found, np.arange(len(bounds)))
        first, last = np.searchsorted(terms, term), np.searchsorted(terms, term, "right")
        sums = np.zeros(max(where.max(initial=-1), documents.max(initial=-1)) + 1, np.int64)
        out = []
        for i in range(len(bounds) - 1):
            sums[:] = 0
            mine = slice(stops[i], stops[i + 1])
            sums[documents[mine]] = scores[mine]
            for j in range(bounds[i], bounds[i + 1]):
                sums[where[first[j] : last[j]]] += gains[first[j] : last[j]]
            kept = np.flatnonzero(sums)
            if len(kept) > k:
                least = np.partition(sums[kept], -k)[-k]
                kept = kept[sums[kept] + later[i] >= least]
            if owner == OWNERS - 1:
                kept = kept[np.argsort(-sums[kept], kind="stable")[:k]]
            out.append((np.full(len(kept), i), kept, sums[kept]))
        columns = [np.concatenate(c).astype(t) for c, t in zip(zip(*out), (np.int32, np.int32, np.int64))]
        return pa.table([entries["range"], *[_one_list(c) for c in columns]], ["range", "found", "documents", "scores"])

    own = index.select("range", "n", "hits", "terms", "times").mapInArrow(entries, "range long, terms array<int>, documents array<int>, gains array<long>")
    if sums is None:
        sums = index.select("range", *[F.array().cast(f"array<{t}>").alias(c) for c, t in (("found", "int"), ("documents", "int"), ("scores", "long"))])
    return sums.groupBy("range").cogroup(own.groupBy("range")).applyInArrow(visit, _SUMS)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item_key: str = "item_id") -> DataFrame:
    """(item_key, rank, key, score) of the k documents with the highest score above 0 for each item.

    A term of an item weighs floor(1000 ln((2N + 2) / (2d + 1))), where d of the N documents with words have it.
    Where a document of n words has it t times, it adds weight * (10^9 t div (1000 t + 20 m)), with m =
    50 + (50 n N div all words). Equal scores rank by ascending ``key``, null last; repeated rows of documents rank
    one after the other. Repeated rows of items count once; items of the same id with other texts are ranked
    on their own. Null and empty texts match nothing. Other columns are ignored; empty tables give an empty one.
    """
    spark = docs.sparkSession
    items = items.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{text}`").alias("text")).where("text != ''").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0) // ITEM_BYTES))
    item_type = items.schema["item"].dataType.simpleString()
    found = None
    for part in range(parts):
        queries = Queries.of(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow())
        index = _index(docs, key, text, queries.vocabulary).withColumn("range", F.monotonically_increasing_id())
        index = write_and_read(spark, index, scratch_dir(spark, "lexical"))
        sizes = index.agg(F.sum(F.size("n")), F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda s, x: s + x))).first()
        documents, total = sizes[0] or 0, max(1, sizes[1] or 0)
        queries.weigh(_statistics(index), documents)
        sums = None
        for owner in range(OWNERS):
            sums = _visited(index, sums, queries, owner, documents, total, k)
        sums = _named(index, sums, queries, k, item_type)
        found = sums if found is None else found.unionByName(sums)
    return found.select(F.col("name").alias(item_key), "rank", F.col("id").alias(key), "score")


def _named(index: DataFrame, sums: DataFrame, queries: Queries, k: int, item_type: str) -> DataFrame:
    """The k best documents of each item, with the ids of both."""
    pairs = F.arrays_zip("found", "documents", "scores")
    rows = sums.join(index.select("range", "ids"), "range").select(F.transform(pairs, lambda p: F.struct(p["found"].alias("item"), F.get("ids", p["documents"]).alias("id"), p["scores"].alias("score"))).alias("rows"))
    best = _best(rows.select(F.inline("rows")), k)
    names = index.sparkSession.createDataFrame(list(enumerate(queries.items)), f"item int, name {item_type}")
    return best.join(F.broadcast(names), "item").drop("item")
