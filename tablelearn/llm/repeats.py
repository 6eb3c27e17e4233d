"""Removal of passages that occur more than once in a corpus, down to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else. Sorting every
suffix of a corpus would move many times its size, so suffixes are sorted bucket by bucket, and only
those that can matter:

1. Suffixes at the positions of a difference cover are named by their first bytes and sorted. Any two
   equal strings of ``length`` bytes have a pair of cover positions at the same distance from their
   starts, so a string none of whose cover positions shares its name is unique.
2. Around positions that do share it, the whole surroundings are named and sorted: where they occur
   again as a whole, as inside copies, every string in them repeats.
3. Positions whose surroundings are unique stand near the ends of copies. Their names tell which of the
   other positions may hold a match for the strings there.
4. Only the strings around these positions are named and sorted one by one; of copies whose surroundings
   repeat, the first stands for all.

Names are 64-bit hashes in place of ranks, as only equality counts. No bucket grows with the number of
copies of a passage, since each part of the corpus sends a name once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelearn.llm import dealing
from tablelearn.llm.texts import Names, flat_bytes, mixed, runs

#: Perfect difference covers: every distance modulo the key is a difference of two members.
COVERS = {
    3: [0, 1],
    7: [0, 1, 3],
    13: [0, 1, 3, 9],
    31: [0, 1, 3, 8, 12, 18],
    57: [0, 1, 3, 13, 32, 36, 43, 52],
    91: [0, 1, 3, 9, 27, 49, 56, 61, 77, 81],
    133: [0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109],
}


UNIQUE, FIRST, LATER = 0, 1, 2
#: Bytes of a name that travel beside its bucket. The first level only narrows down, so fewer will do.
WIDTH = {1: 4, 2: 8, 4: 7}


class Part:
    """The texts of one part, with what is known so far of the strings in them."""

    def __init__(self, column: pa.ChunkedArray, length: int, buckets: int) -> None:
        self.data, self.offsets = flat_bytes(column)
        self.length, self.buckets = length, buckets
        self.cycle = max(v for v in COVERS if v <= max(3, length * 2 // 3))
        self.names = Names(self.data)
        sizes = np.diff(self.offsets)
        self.begin = np.repeat(self.offsets[:-1], sizes)
        self.end = np.repeat(self.offsets[1:], sizes)

    def question(self, level: int) -> list[bytes]:
        """Names of the current level for each bucket; shared() reads the answers to them."""
        reach = self.length - self.cycle + 1
        if level == 1:
            cover = np.isin(np.arange(self.cycle), COVERS[self.cycle])
            at = np.arange(len(self.data))
            self.at = np.flatnonzero(cover[(at - self.begin) % self.cycle] & (at + reach <= self.end))
            names = self.names.of(self.at, self.at + reach)
        elif level == 2:
            low = np.maximum(self.at - self.cycle + 1, self.begin[self.at])
            high = np.minimum(self.at + self.length, self.end[self.at])
            long = high - low >= self.length
            self.at, self.low, self.high = self.at[long], low[long], high[long]
            names = mixed(self.names.of(self.low, self.high) + (self.at - self.low).astype(np.uint64), 1)
        elif level == 3:
            names = self.names.of(self.at, self.at + reach)
        else:
            self.at = np.flatnonzero(self.open)
            names = self.names.of(self.at, self.at + self.length)
        self.distinct, first, self.which, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        self.twice = count > 1
        raw = self.distinct.view(np.uint8).reshape(-1, 8)
        if level == 2:
            self.first = np.zeros(len(names), bool)
            self.first[first] = True
        if level == 3:
            alone = np.bincount(self.which, ~self.again, len(self.distinct)) > 0
            raw = np.concatenate([raw[:, : WIDTH[1]], alone.astype(np.uint8)[:, None]], 1)
        else:
            raw = np.ascontiguousarray(raw[:, : WIDTH[level]])
        bounds = dealing.slices(self.distinct, self.buckets)
        return [raw[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def shared(self, level: int, answer: bytes) -> None:
        """Takes in the answers to the question of a level."""
        order = np.frombuffer(answer, np.uint8)
        keep = ((order != UNIQUE) | self.twice)[self.which]
        if level == 2:
            last = self.high - self.length + 1
            later = keep & ((order == LATER)[self.which] | ~self.first)
            self.again, self.known = keep, self._marked(self.low[keep], last[keep])
            self.open = ~self._marked(self.low[later], last[later])
        elif level == 3:
            near = (order != UNIQUE)[self.which]
            self.open &= self._marked(self.low[near], np.minimum(self.at, self.high - self.length)[near] + 1)
        else:
            self.at = self.at[keep]

    def _marked(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """True where one of the ranges start:stop lies."""
        n = len(self.data) + 1
        return np.cumsum(np.bincount(start, minlength=n) - np.bincount(stop, minlength=n))[:-1] > 0

    def removed(self) -> np.ndarray:
        """True for each byte to remove, after all four levels."""
        start = np.concatenate([self.at, np.flatnonzero(self.known)])
        return self._marked(start, start + self.length)


def _places(questions: list[bytes], width: int) -> list[bytes]:
    """One byte for each packed name of ``width`` bytes: UNIQUE, or whether this is the FIRST question
    that has the name or a LATER one."""
    raw = np.frombuffer(b"".join(questions), np.uint8).reshape(-1, width)
    names = np.zeros((len(raw), 8), np.uint8)
    names[:, :width] = raw
    names = names.view(np.uint64).ravel()
    order = np.argsort(names, kind="stable")
    equal = names[order][1:] == names[order][:-1]
    flag = np.full(len(names), UNIQUE, np.uint8)
    flag[order[:-1][equal]] = FIRST
    flag[order[1:][equal]] = LATER
    stops = np.cumsum([0, *(len(q) // width for q in questions)])
    return [flag[a:b].tobytes() for a, b in zip(stops[:-1], stops[1:])]


def _alone(questions: list[bytes]) -> list[bytes]:
    """One byte for each packed name of the third level: UNIQUE unless some question has it with
    unique surroundings."""
    width = WIDTH[1] + 1
    raw = np.frombuffer(b"".join(questions), np.uint8).reshape(-1, width)
    names = np.ascontiguousarray(raw[:, : WIDTH[1]]).view(np.uint32).ravel()
    flag = np.where(np.isin(names, names[raw[:, -1] > 0]), FIRST, UNIQUE).astype(np.uint8)
    stops = np.cumsum([0, *(len(q) // width for q in questions)])
    return [flag[a:b].tobytes() for a, b in zip(stops[:-1], stops[1:])]


ANSWERS = {1: lambda q: _places(q, WIDTH[1]), 2: lambda q: _places(q, WIDTH[2]), 3: _alone, 4: lambda q: _places(q, WIDTH[4])}


def without_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", as_text: bool = False) -> DataFrame:
    """The table with repeated passages removed from its texts, and a column ``repeats``.

    The text column holds the bytes that stay (binary, as a removed string may end within a
    character), or with ``as_text`` the text they spell, without cut characters. ``repeats`` tells
    n_bytes, n_removed and the removed spans as (start, stop) in bytes of the original. A null text
    counts as empty; texts shorter than ``length`` stay as they are; matches never run from one text
    into the next. Repeated rows are copies like any other and lose their text. All other columns are
    kept, except one named ``repeats``, which is replaced.
    """
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c != "repeats"])
    parts = dealing.parts_of(docs, text)
    buckets = dealing.buckets_of(parts)
    texts = dealing.dealt(docs, parts, key, text)
    grouped = texts.groupBy("part")

    def known(table: pa.Table, answers: pa.Table | None, levels: int) -> Part:
        # Rows of a part may arrive in any order, but each level has to find them in the same one.
        part = Part(table.sort_by("text")["text"], length, buckets)
        for level in range(1, levels + 1):
            part.question(level)
            part.shared(level, dealing.received(answers, level))
        return part

    def first(table: pa.Table) -> pa.Table:
        return dealing.table(dealing.ask(table["part"][0].as_py(), 1, known(table, None, 0).question(1)))

    def further(level: int):
        def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.num_rows:
                return dealing.table([])
            number = table["part"][0].as_py()
            part = known(table, answers, level - 1)
            return dealing.table(dealing.ask(number, level, part.question(level)) + dealing.keep(number, answers))

        return ask

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("text")
        part = known(table, answers, 4)
        gone = part.removed()
        start, stop = runs(gone, part.offsets)
        bounds = np.searchsorted(start, part.offsets)
        kept, spans = [], []
        for i, (a, b) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())):
            left = part.data[a:b][~gone[a:b]].tobytes()
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
            s, e = start[bounds[i] : bounds[i + 1]] - a, stop[bounds[i] : bounds[i + 1]] - a
            spans.append({"n_bytes": b - a, "n_removed": int((e - s).sum()), "spans": [{"start": x, "stop": y} for x, y in zip(s.tolist(), e.tolist())]})
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
        return pa.table({"row": table["row"], "text": pa.array(kept, pa.string() if as_text else pa.binary()), "repeats": pa.array(spans, kind)})

    answers = dealing.answered(grouped.applyInArrow(first, dealing.QUESTIONS), ANSWERS[1])
    for level in (2, 3, 4):
        asked = grouped.cogroup(answers.groupBy("part")).applyInArrow(further(level), dealing.QUESTIONS)
        answers = dealing.answered(asked, ANSWERS[level])
    found = StructType.fromDDL(f"text {'string' if as_text else 'binary'}, repeats struct<n_bytes: bigint, n_removed: bigint, spans: array<struct<start: bigint, stop: bigint>>>")
    schema = StructType([texts.schema["row"], *found])  # the row's own type, which knows the columns that are never null
    result = grouped.cogroup(answers.groupBy("part")).applyInArrow(cut, schema)
    return result.select([F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns] + ["repeats"])
