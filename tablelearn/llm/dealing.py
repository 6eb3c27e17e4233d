"""Questions that parts of a corpus ask about all of it.

Documents are dealt into parts of a few megabytes. A part asks about its distinct 64-bit names (of
substrings, n-grams, ...); the names are dealt into buckets, and whoever holds a bucket sees what every
part says of a name and answers each part in the order of its names. Names travel packed, once for each
part that has them, so a name that stands everywhere costs no more than one entry a part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BYTES = 2_000_000
#: Parts whose names one bucket holds, on average.
BUCKET_PARTS = 4

QUESTIONS = "bucket long, part long, level int, slice int, data binary"
_SCHEMA = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("level", pa.int32()), ("slice", pa.int32()), ("data", pa.binary())])


def parts_of(docs: DataFrame, text: str, part_bytes: int = PART_BYTES) -> int:
    """Number of parts for all texts of a table."""
    return max(1, -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // part_bytes))


def dealt(docs: DataFrame, parts: int, key: str, text: str) -> DataFrame:
    """Columns part, row (all columns but the text, as one) and text. Rows without a key are spread by their length."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    part = F.coalesce(part_of(F.col(key), parts), part_of(F.octet_length(text), parts), F.lit(0))
    return docs.select(part.alias("part"), F.struct(*rest).alias("row"), F.col(text).alias("text"))


def part_of(key: Column, parts: int) -> Column:
    """The part in which rows with a key are, null for a null key."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key.cast("string")), F.lit(parts)))


def buckets_of(parts: int) -> int:
    return parts // BUCKET_PARTS + 12


def slices(names: np.ndarray, buckets: int) -> np.ndarray:
    """Bounds of each bucket's share of sorted distinct names."""
    of = ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(of, np.arange(buckets + 1).astype(np.uint64))


def ask(part: int, level: int, data: list[bytes]) -> list[tuple]:
    """Question rows of a part: one entry of ``data`` for each bucket."""
    return [(b, part, level, b, x) for b, x in enumerate(data) if x]


def keep(part: int, answers: pa.Table) -> list[tuple]:
    """Answers that a part already has, to come back to it with those to its next question."""
    return [(-1 - part, part, r["level"], r["slice"], r["data"]) for r in answers.to_pylist()]


def table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_SCHEMA), _SCHEMA)], schema=_SCHEMA)


def answered(questions: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """One answer for each question of a bucket, by a function that sees all questions of the bucket,
    in the order of their parts."""

    def each(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            return group
        group = group.sort_by("part")
        return group.set_column(4, "data", pa.array(answer(group["data"].to_pylist()), pa.binary()))

    return questions.groupBy("bucket").applyInArrow(each, QUESTIONS)


def received(answers: pa.Table, level: int) -> bytes:
    """All answers to a part's question, joined in the order of its names."""
    rows = sorted((r["slice"], r["data"]) for r in answers.to_pylist() if r["level"] == level)
    return b"".join(x for _, x in rows)
