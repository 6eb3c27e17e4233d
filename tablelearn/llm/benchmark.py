"""Search of a corpus for passages of benchmark items, edited ones included.

An item is cut into one phrase more than it may have edits. Each edit changes one phrase at most, so a
passage that matches holds at least one phrase unchanged, and looking up all phrases misses no match.
Wherever a phrase stands in a document, an exact edit distance over the whole item decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import LOWER, WORD, Names, blocks, flat_bytes, mixed, runs

#: Benchmark bytes that are searched for in one pass over the corpus.
BATCH_BYTES = 16_000_000
#: Words of a phrase that are looked up; longer ones are known by their beginning.
PHRASE_WORDS = 8


def word_names(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of all texts, lower-cased from A-Z, and the offsets between which each text's stand."""
    data, offsets = flat_bytes(column)
    start, end = runs(WORD[data], offsets)
    return Names(LOWER[data]).of(start, end), np.searchsorted(start, offsets)


def phrase_keys(words: np.ndarray, lengths: list[int]) -> Iterator[np.ndarray]:
    """For each of the ascending ``lengths``, keys of the phrases of so many words that start at every word.
    The array is used again for the next length."""
    names = np.concatenate([mixed(words), np.zeros(max(lengths, default=0), np.uint64)])
    key = np.ones(len(words), np.uint64)
    for n in range(1, max(lengths, default=0) + 1):
        key += names[n - 1 : n - 1 + len(words)]
        key *= np.uint64(0xD6E8FEB86659FD93)
        if n in lengths:
            yield key


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least number of word edits that turn the item into some part of the text, and where that part
    ends (bit-parallel: one integer holds a column of the distance table)."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for j, w in enumerate(text):
        same = masks.get(w, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & full, up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(level | rise) & full, rise & level
        if score < best:
            best, end = score, j + 1
    return best, end


class Items:
    """Keys of the items' phrases."""

    def __init__(self, ids: list[int | None], texts: list[str | None], edits: float) -> None:
        words, offsets = word_names(pa.array(texts, pa.string()))
        self.ids, self.edits = ids, edits
        self.words = [words[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        self.kinds = [set(w) for w in self.words]
        phrases: dict[int, list[tuple[int, int]]] = {}  # by length: (item, first word)
        for i, item in enumerate(self.words):
            parts = min(len(item), int(len(item) * edits) + 1)
            cuts = [len(item) * k // parts for k in range(parts + 1)] if parts else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                phrases.setdefault(min(b - a, PHRASE_WORDS), []).append((i, a))
        self.lengths, self.tables = sorted(phrases), []
        for n, key in zip(self.lengths, phrase_keys(words, self.lengths)):
            item, shift = np.array(phrases[n], np.int64).T
            own = key[offsets[item] + shift]
            order = np.argsort(own)
            bits = max(16, min(24, int(len(own) * 64).bit_length()))
            seen = np.zeros(1 << bits, bool)
            seen[own >> np.uint64(64 - bits)] = True
            self.tables.append((own[order], item[order], shift[order], seen, np.uint64(64 - bits)))

    def found(self, column: pa.Array | pa.ChunkedArray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, edits) of every item that a text holds; its best place alone."""
        words, offsets = word_names(column)
        met = []
        for key, (known, item, shift, seen, bits) in zip(phrase_keys(words, self.lengths), self.tables):
            hit = np.flatnonzero(seen[key >> bits])
            low, high = np.searchsorted(known, key[hit], "left"), np.searchsorted(known, key[hit], "right")
            n = high - low
            row = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            met.append(np.stack([item[row], np.repeat(hit, n) - shift[row], np.repeat(hit, n)], 1))
        if not met:
            return []
        met = np.concatenate(met)
        text = np.searchsorted(offsets, met[:, 2], "right") - 1
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, start in np.unique(np.stack([text, met[:, 0], met[:, 1]], 1), axis=0).tolist():
            item = self.words[i]
            most = int(len(item) * self.edits)
            old = best.get((t, i))
            if old and old[0] == 0:
                continue
            a, b = max(offsets[t], start - most), min(offsets[t + 1], start + len(item) + most)
            part = words[a:b].tolist()
            if len(self.kinds[i].intersection(part)) < len(self.kinds[i]) - most:
                continue  # each edit makes up for one missing word at most
            edits, end = best_match(item, part)
            if edits <= most and (old is None or edits < old[0]):
                best[t, i] = (edits, int(a + end))
        return [(t, i, max(0, end - len(self.words[i]) - int(offsets[t])), len(self.words[i]), edits) for (t, i), (edits, end) in best.items()]


def benchmark_passages(docs: DataFrame, items: DataFrame, edits: float = 0.2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds.

    A document holds an item if some part of it is at most ``edits`` times the item's number of words
    away, counted in inserted, removed and replaced words (letters, digits and characters beyond
    ASCII; A-Z lower-cased). Columns: key, item_id, first_word (about where the passage starts),
    n_words (of the item) and edits. Null and empty texts hold nothing, items
    without words are in no text, repeated rows are reported each, and without items the result is
    empty. Items are shipped to all tasks in batches of at most BATCH_BYTES (or one item);
    more batches mean more passes over the corpus.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, item_id long, first_word long, n_words long, edits long"
    found = None
    for batch in _batches(items):
        held = docs.sparkSession.sparkContext.broadcast(batch)

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            known = Items(*held.value, edits)
            for part in batches:
                for a, b in blocks(part["text"], 500_000):
                    hits = known.found(part["text"][a:b])
                    t, i, first, n, distance = zip(*hits) if hits else ([],) * 5
                    yield pa.RecordBatch.from_arrays(
                        [part["key"][a:b].take(pa.array(t, pa.int64())), pa.array([known.ids[x] for x in i], pa.int64())] + [pa.array(x, pa.int64()) for x in (first, n, distance)],
                        ["key", "item_id", "first_word", "n_words", "edits"],
                    )

        hits = rows.mapInArrow(search, schema)
        found = hits if found is None else found.unionAll(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("key", key)


def _batches(items: DataFrame) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of the items, BATCH_BYTES of text at a time."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if ids and size + len(row["text"]) > BATCH_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if ids:
        yield ids, texts
