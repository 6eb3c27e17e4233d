"""Near-duplicate documents by SimHash fingerprints.

Two texts that share most of their word shingles get fingerprints that differ in few bits. Any two
fingerprints within ``most_bits`` of each other agree on at least two of ``most_bits + 2`` blocks of
bits, so every pair of blocks is a key under which close fingerprints meet. Those that meet are
compared bit-sliced: bit planes are stored vertically, 64 fingerprints to a machine word, distances
of 64 pairs at a time are counted by carry-save adders, and the comparison is abandoned once every
pair has exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import components
from tablelearn.plans.common import write_and_read
from tablelearn.session import scratch_dir

SEED = 42
#: Fingerprints under one key that are compared in one go; larger groups are split and compared part by part.
BLOCK = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stop = np.cumsum([len(w) + 1 for w in words])
    first = [0, *stop[:-1].tolist()][: max(1, len(words) - shingle + 1)]
    last = (stop - 1).tolist()[min(shingle, len(words)) - 1 :]
    h = xxhash.xxh64_intdigest
    hashes = np.array([h(line[a:b], SEED) for a, b in zip(first, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[a : a + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, bits) of every row; bits holds the fingerprint as a signed 64-bit number. A text without
    words, empty or null, has fingerprint zero."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(bits)], ["key", "bits"])

    return rows.mapInArrow(of, "key long, bits long").withColumnRenamed("key", key)


def planes(bits: np.ndarray) -> np.ndarray:
    """Bit planes of 64-bit values: row b holds bit b of all values, 64 values to a word."""
    padded = np.zeros(-(-len(bits) // 64) * 64 + 64, np.uint64)
    padded[: len(bits)] = bits
    square = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(square.T), axis=1, bitorder="little").view(np.uint64)


def close_at(sliced: np.ndarray, distance: int, most_bits: int) -> np.ndarray:
    """Rows i whose fingerprint differs from that of row i + distance in at most ``most_bits`` bits.

    Counters of ``most_bits + 1`` levels are kept as bit planes of their own: one word operation
    moves 64 pairs up by one level, and the last level means "too far".
    """
    words, shift = divmod(distance, 64)
    n = sliced.shape[1] - words - 1
    if n <= 0:
        return np.zeros(0, np.int64)
    width = (most_bits + 1).bit_length()
    count = [np.zeros(n, np.uint64) for _ in range(width)]
    far = np.zeros(n, np.uint64)
    goal = most_bits + 1
    for b in range(64):
        there = sliced[b, words : words + n] >> np.uint64(shift)
        if shift:
            there |= sliced[b, words + 1 : words + 1 + n] << np.uint64(64 - shift)
        carry = sliced[b, :n] ^ there
        for k in range(width):
            count[k], carry = count[k] ^ carry, count[k] & carry
        reached = ~np.zeros(n, np.uint64)
        for k in range(width):
            reached &= count[k] if goal >> k & 1 else ~count[k]
        far |= reached | carry
        if b % 8 == 7 and (far == ~np.uint64(0)).all():
            return np.zeros(0, np.int64)
    return np.flatnonzero(np.unpackbits((~far).view(np.uint8), bitorder="little"))


def joined(bits: np.ndarray, group: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links between close rows of the same group (rows are sorted by group), no more than needed to
    connect all that are close: fewer than there are rows."""
    links: list[tuple[int, int]] = []
    root = np.arange(len(bits))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    row = np.arange(len(bits))
    size = np.unique(group, return_inverse=True, return_counts=True)
    size = size[2][size[1]]
    distance = 1
    while True:
        keep = size[row] > distance
        if not keep.any():
            return links
        if distance == 1 or not keep.all():
            row = row[keep]
            sliced = planes(bits[row])
        i = close_at(sliced, distance, most_bits)
        i = i[i + distance < len(row)]
        a, b = row[i], row[i + distance]
        same = (group[a] == group[b]) & (root[a] != root[b])
        for x, y in zip(a[same].tolist(), b[same].tolist()):
            p, q = find(x), find(y)
            if p != q:
                root[max(p, q)] = min(p, q)
                links.append((x, y))
        while len(i) and (root[root] != root).any():
            root = root[root]
        distance += 1


def near_links(prints: DataFrame, most_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints within ``most_bits``: enough to connect
    all that are close. ``prints`` has one row (bits, id) for each distinct fingerprint."""
    parts = most_bits + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    piece = [F.shiftrightunsigned("bits", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1)) for k in range(parts)]
    keys = F.array(*[F.xxhash64(F.lit(n), piece[i], piece[j]) for n, (i, j) in enumerate(combinations(range(parts), 2))])
    met = prints.select("bits", "id", F.explode(keys).alias("key"))
    shared = met.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    met = met.join(shared, "key").withColumn("part", F.pmod(F.xxhash64("bits"), "parts").cast("int"))
    # Every two parts of a large group meet once; a group of one part is a single row here.
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("bits", "id", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([left, table]) if left is not None else table
            group = table["group"].to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
            left = table.slice(cut)
            yield from found(table.slice(0, cut))
        if left is not None:
            yield from found(left)

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows > 1:
            bits, ids = table["bits"].to_numpy().view(np.uint64), table["id"].to_numpy()
            links = np.array(joined(bits, table["group"].to_numpy(), most_bits), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])

    return met.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, most_bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, bits, component_id) of every row: component_id is the smallest key that is reachable
    through fingerprints within ``most_bits`` of each other, the row's own included.

    Equal fingerprints, among them those of all texts without words, count as linked and are
    compared only once. A row with a null key joins the component of its own fingerprint if any other
    row has one, else its component_id is null. Repeated rows give repeated results.
    """
    path = scratch_dir(spark, "simhash")
    each = write_and_read(spark, fingerprints(docs, shingle, key, text), f"{path}/prints")
    distinct = each.groupBy("bits").agg(F.min(key).alias("id")).where("id is not null")
    distinct = write_and_read(spark, distinct, f"{path}/distinct")
    linked = components(spark, near_links(distinct, most_bits)).where("node != component")
    named = distinct.join(linked, distinct["id"] == linked["node"], "left")
    named = named.select("bits", F.coalesce("component", "id").alias("component_id"))
    return each.join(named, "bits", "left").select(F.col(key), "bits", "component_id")
