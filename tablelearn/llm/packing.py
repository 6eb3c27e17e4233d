"""Packing of documents into training sequences of a fixed number of tokens.

Documents are cut only where they are longer than a sequence. Pieces are then placed by the
sum-of-squares rule: a piece goes where the squared counts of open sequences per remaining gap add
up to least, so that no gap size piles up and later pieces find gaps that they fill exactly.

Pieces are dealt at random into groups of bounded size that are packed on their own. A group leaves a
few sequences partly filled, whatever the number of groups, and no task ever holds more than its
group's lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import blocks
from tablelearn.llm.tokens import encoder

#: Pieces that are packed together, on average.
GROUP_PIECES = 6000


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of at most ``capacity``.

    Returns key, piece (from 0), start (the document's ids before the piece), length, and ids
    (unsigned 32-bit, little-endian). A null or empty text is one piece holding ``end_id`` alone;
    repeated rows and null keys keep their own pieces.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            for a, b in blocks(batch["text"]):
                ids, bounds = words.encode(batch["text"][a:b])
                size = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                n = -(-size // capacity)
                which = np.repeat(np.arange(b - a), n)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(capacity, size[which] - start)
                stops = np.concatenate([[0], np.cumsum(length)]) * 4
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(which), [None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["key"][a:b].take(pa.array(which)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), held.cast(pa.binary())],
                    ["key", "piece", "start", "length", "ids"],
                )

    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed from the longest to the shortest."""
    count = np.zeros(capacity + 1, np.int64)
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # Change of the sum of squares for each gap that takes the piece; full sequences don't count.
        left = count[: capacity + 1 - n] * 2 + 1
        left[0] = 0
        change = np.where(count[n:] > 0, left - 2 * count[n:] + 1, np.iinfo(np.int64).max)
        best = int(change.argmin())
        if change[best] <= left[-1]:
            gap = best + n
            at = opened[gap].pop()
            count[gap] -= 1
        else:
            gap, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - gap
        opened[gap - n].append(at)
        count[gap - n] += 1
    return sequence, offset


def packed(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset to a table with a ``length`` between 1 and ``capacity``.

    Offsets are gapless from 0 within a sequence. Columns of these two names are replaced, all others
    stay. An empty table stays empty. Rows are dealt by all their small columns, so equal rows may
    meet in one group, but a group is cut again where it grows beyond four times its size.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    rest = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*rest).alias("row"), F.col("length").cast("long").alias("length"))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, sequence_id long, offset long"

    def place(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        group = table["group"][0].as_py()
        sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
        for a in range(0, len(lengths), 4 * group_pieces):
            s, o = sum_of_squares(lengths[a : a + 4 * group_pieces], capacity)
            sequence[a : a + len(s)], offset[a : a + len(s)] = s + used, o
            used += s.max() + 1
        return pa.table({"row": table["row"], "sequence_id": sequence + (group << 32), "offset": offset})

    return rows.groupBy("group").applyInArrow(place, schema).select("row.*", "sequence_id", "offset")
