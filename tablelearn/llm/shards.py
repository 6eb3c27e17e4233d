"""Token sequences on disk in training order.

Every sequence gets a slot in one global order by a keyed permutation of all sequence numbers: a Feistel
network permutes a power of four, and numbers that land beyond the last sequence go through it again
until they don't. Sequences have a fixed size on disk, so the place of any slot is known, a reader can
start or resume anywhere, and reading in slot order is sequential.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import blocks, mixed
from tablelearn.llm.tokens import encoder

ROUNDS = 6


def slots(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Slots of sequence numbers from 0 to total - 1: a permutation that the seed chooses."""
    half = max(1, -(-max(1, (total - 1).bit_length()) // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    x = numbers.astype(np.uint64)
    out = np.arange(len(x))
    result = np.zeros(len(x), np.int64)
    while len(out):
        left, right = x >> shift, x & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (mixed(right, seed * ROUNDS + r + 1) & mask)
        x = left << shift | right
        inside = x < total
        result[out[inside]] = x[inside]
        out, x = out[~inside], x[~inside]
    return result


def write_shards(docs: DataFrame, folder: str, vocabulary: str, length: int = 512, shard_slots: int = 16_384, seed: int = 11, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes every document's tokens as sequences of ``length`` 16-bit ids; returns where each stands.

    A document's ids, ended by ``end_id``, are cut into sequences, the last of them filled up with
    ``end_id``. Slot s is in file ``shard-<s // shard_slots>.bin`` at byte (s % shard_slots) * length * 2.
    Returns key, piece, slot, shard, position (in bytes) and n_tokens of each sequence; the files are
    written when this table is computed, and computing it again writes the same files. ``folder`` must be
    one that all executors share. Null and empty texts make a sequence of ``end_id`` alone, and repeated
    rows and null keys have their own sequences. An empty table writes nothing.

    Sequences are numbered by input partition, so ``docs`` has to give the same partitions when read twice,
    as files and checkpoints do; a partition that changes meanwhile fails the job.
    """
    if max(end_id, encoder(vocabulary).tokenizer.get_vocab_size() - 1) >= 1 << 16:
        raise ValueError(f"{vocabulary} has ids that 16 bits can't hold")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            for a, b in blocks(batch["text"]):
                n += int((np.diff(encoder(vocabulary).encode(batch["text"][a:b])[1]) // length + 1).sum())
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "n": pa.array([n], pa.int64())})

    sizes = dict(rows.mapInArrow(count, "part long, n long").collect())
    total = sum(sizes.values())
    first = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in blocks(batch["text"]):
                ids, bounds = encoder(vocabulary).encode(batch["text"][a:b])
                size = np.diff(bounds) + 1
                n = -(-size // length)
                stops = np.cumsum(n)
                full = np.full((int(stops[-1]), length), end_id, "<u2")
                full.ravel()[np.arange(len(ids)) + np.repeat((stops - n) * length - bounds[:-1], size - 1)] = ids
                which = np.repeat(np.arange(b - a), n)
                piece = np.arange(len(full)) - (stops - n)[which]
                slot = slots(first[part] + done + np.arange(len(full)), total, seed)
                done += len(full)
                held = pa.FixedSizeBinaryArray.from_buffers(pa.binary(length * 2), len(full), [None, pa.py_buffer(full)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["key"][a:b].take(pa.array(which)), pa.array(piece.astype(np.int64)), pa.array(slot), pa.array(slot // shard_slots), pa.array(np.minimum(length, size[which] - piece * length)), held],
                    ["key", "piece", "slot", "shard", "n_tokens", "ids"],
                )
        if done != sizes.get(part, 0):
            raise ValueError(f"partition {part} had {sizes.get(part, 0)} sequences before and has {done} now; write the documents to a table first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        shard, out = None, None
        own = f".{TaskContext.get().taskAttemptId()}.part"

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(f"{path}/shard-{shard}.bin{own}", f"{path}/shard-{shard}.bin")

        for batch in batches:
            shards, sequences = batch["shard"].to_numpy(), batch["ids"].to_pylist()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a < b and shards[a] != shard:
                    finish()
                    shard = int(shards[a])
                    out = store.open_output_stream(f"{path}/shard-{shard}.bin{own}")
                if a < b:
                    out.write(b"".join(sequences[a:b]))
            position = pa.array(batch["slot"].to_numpy() % shard_slots * length * 2)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("key", "piece", "slot", "shard")), position, batch["n_tokens"]], ["key", "piece", "slot", "shard", "position", "n_tokens"])
        finish()

    placed = rows.mapInArrow(number, f"key {kind}, piece long, slot long, shard long, n_tokens long, ids binary")
    ordered = placed.repartition("shard").sortWithinPartitions("slot")
    return ordered.mapInArrow(write, f"key {kind}, piece long, slot long, shard long, position long, n_tokens long").withColumnRenamed("key", key)


def read_slots(folder: str, start: int, count: int, length: int = 512, shard_slots: int = 16_384) -> np.ndarray:
    """Ids of the sequences in slots start to start + count - 1, one to a row, read in order."""
    store, path = fs.FileSystem.from_uri(folder)
    out = []
    while count > 0:
        shard, at = divmod(start, shard_slots)
        n = min(count, shard_slots - at)
        with store.open_input_file(f"{path}/shard-{shard}.bin") as file:
            file.seek(at * length * 2)
            out.append(np.frombuffer(file.read(n * length * 2), "<u2").reshape(-1, length))
        start, count = start + n, count - n
    return np.concatenate(out) if out else np.zeros((0, length), "<u2")
