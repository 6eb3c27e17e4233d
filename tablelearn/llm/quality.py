"""Document quality learned from preferences between documents.

Every good document of a labelled sample is preferred to some bad ones. The probability of a preference
is the logistic function of the difference of two scores, each a weighted sum of features of the text;
the weights are those under which the preferences are likeliest. A quantile of the sample's scores
then separates what to keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import LOWER, WORD, Names, blocks, flat_bytes, mixed, runs

#: Score from which a document is kept.
KEEP = 0.7
#: Labelled documents that the weights are learned from at most.
SAMPLE = 12_000
PAIRS = 100_000


def _kind(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_KINDS = [
    _kind(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _kind(b"0123456789"),
    _kind(b" \t\r"),
    _kind(b"\n"),
    _kind(b".,;:'\""),
    _kind(b"!?"),
    _kind(b"#$%&*+-/<=>@\\^_`|~(){}[]"),
]


def features(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of features for each text: shares of character kinds, lengths and repetition."""
    data, offsets = flat_bytes(column)
    size = np.diff(offsets)

    def share(x: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(x)])
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(of, 1)

    out = [share(kind[data], offsets, size) for kind in _KINDS]
    for inside in (WORD[data], data != ord("\n")):
        start, end = runs(inside, offsets)
        bounds = np.searchsorted(start, offsets)
        n = np.diff(bounds)
        names = Names(LOWER[data]).of(start, end)
        text = np.repeat(np.arange(len(n)), n)
        seen = np.ones(len(names), bool)
        seen[np.unique(mixed(names + text.astype(np.uint64), 3), return_index=True)[1]] = False
        again = np.concatenate([[False], (names[1:] == names[:-1]) & (text[1:] == text[:-1])]) if len(names) else seen
        out += [share(seen, bounds, n), share(again, bounds, n), np.log1p(share(end - start, bounds, n)), np.log1p(n)]
    x = np.stack(out, 1)
    return np.concatenate([x, np.log(x + 0.01), x**2], 1)


@dataclass
class Preference:
    """Fitted weights, with the score at which documents begin to be kept."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold stands at KEEP."""
        z = (np.clip((x - self.middle) / self.scale, -8, 8) @ self.weights) - self.threshold
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)) * (1 / KEEP - 1))


def fit(x: np.ndarray, good: np.ndarray, penalty: float = 1.0, seed: int = 11) -> Preference:
    """Weights under which good documents are likeliest to win against bad ones, and as threshold the
    score quantile that errs least on the sample, both kinds of error weighing the same. With only
    one kind of document every score is 1 or 0 alike."""
    middle, scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights = np.zeros(x.shape[1])
    if not good.any() or good.all():
        return Preference(middle, scale, weights, -50.0 if good.all() else 50.0)
    z = np.clip((x - middle) / scale, -8, 8)
    draw = np.random.default_rng(seed)
    ones, zeros = np.flatnonzero(good), np.flatnonzero(~good)
    better = z[draw.choice(ones, PAIRS)] - z[draw.choice(zeros, PAIRS)]
    for _ in range(30):
        p = 1 / (1 + np.exp(better @ weights))
        step = np.linalg.solve((better * (p * (1 - p))[:, None]).T @ better + penalty * np.eye(len(weights)), better.T @ p - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    scores = z @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    wrong = [(scores[good] < c).mean() + (scores[~good] >= c).mean() for c in cuts]
    return Preference(middle, scale, weights, float(cuts[int(np.argmin(wrong))]))


def quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "quality") -> Preference:
    """Fits on at most ``sample`` labelled documents, chosen by a hash of their key; rows without key
    or label take no part."""
    rows = labels.select(F.col(key).alias("key"), (F.col(label) == 1).alias("good")).where("key is not null and good is not null")
    rows = rows.orderBy(F.xxhash64("key", F.lit(7)), "key").limit(sample)
    joined = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(rows), "key")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["key"][a:b], batch["good"][a:b], pa.array(list(features(batch["text"][a:b])))], ["key", "good", "x"])

    kind = rows.schema["key"].dataType.simpleString()
    found = joined.mapInArrow(measure, f"key {kind}, good boolean, x array<double>").toArrow().sort_by("key")
    x = np.array(found["x"].to_pylist(), float) if found.num_rows else features(pa.array([""]))[:0]
    return fit(x, found["good"].to_numpy(zero_copy_only=False).astype(bool))


def scored(docs: DataFrame, model: Preference, text: str = "text") -> DataFrame:
    """The table with a column ``score``, from 0 to 1, of every whole text. Null and empty texts have the
    score of a text without words; a column named ``score`` is replaced, all others are kept."""
    rest = [c for c in docs.columns if c != "score"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field(text)
            values = [model.score(features(texts[a:b])) for a, b in blocks(texts)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.concatenate([np.zeros(0), *values]))], ["row", "score"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")
