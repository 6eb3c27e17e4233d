"""Scores how much more a document reads like a chosen domain than like the corpus as a whole.

Two bigram models, one of the domain's documents and one of all documents, share vocabulary, order and
smoothing, and the corpus's counts are scaled to the domain's number of tokens, so that both models have the
same weight of evidence. A document's score is the mean over its tokens of the difference between both
models' losses. Its own counts are taken out of both models first: a score tells how a text reads, not
whether the models have seen it. The models' counts grow with the corpus and never meet in one place: each
part of the corpus asks for the counts of its own bigrams.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm import dealing
from tablelearn.llm.texts import blocks, mixed
from tablelearn.llm.tokens import encoder

#: Ids of the vocabulary file; a 16-bit number holds each.
VOCABULARY_SIZE = 49_408
START = 65_535
#: In place of a token: all tokens after the same predecessor; and, after token 0, all tokens at all.
ANY, TOTAL = 65_535, 65_534
#: Weight of the uniform distribution, in tokens per context.
SMOOTHING = 20.0
_COUNTS = np.dtype([("name", "<u4"), ("all", "<u4"), ("domain", "<u4")])
_SUMS = np.dtype([("all", "<f4"), ("domain", "<f4")])


def spread(names: np.ndarray) -> np.ndarray:
    """64-bit names in whose order buckets are dealt: names of one context are in no way neighbours."""
    names = names.astype(np.uint64)
    return mixed(names, 5) >> np.uint64(32) << np.uint64(32) | names


class Bigrams:
    """The tokens of some texts, each with its predecessor, and all names whose counts they depend on."""

    def __init__(self, column: pa.ChunkedArray, vocabulary: str) -> None:
        pairs, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for a, b in blocks(column):
            ids, bounds = encoder(vocabulary).encode(column[a:b])
            before = np.concatenate([[START], ids[:-1]])[: len(ids)].astype(np.uint32)
            before[bounds[:-1][np.diff(bounds) > 0]] = START
            pairs.append(before << np.uint32(16) | ids.astype(np.uint32))
            sizes.append(np.diff(bounds))
        self.pairs, self.sizes = np.concatenate(pairs), np.concatenate(sizes)
        self.contexts = self.pairs | np.uint32(ANY)
        distinct = np.unique(self.pairs)
        self.names = np.sort(spread(np.concatenate([distinct, np.unique(distinct | np.uint32(ANY)), [TOTAL]])))

    def of(self, names: np.ndarray) -> np.ndarray:
        """Where each name stands among all names."""
        return np.searchsorted(self.names, spread(names))

    def counts(self, inside: np.ndarray) -> np.ndarray:
        """How often each name occurs, and how often in the texts that are ``inside`` the domain."""
        rows = np.zeros(len(self.names), _COUNTS)
        rows["name"] = self.names & np.uint64(0xFFFFFFFF)
        inside = np.repeat(inside, self.sizes)
        total = self.of(np.array([TOTAL]))
        rows["all"][total], rows["domain"][total] = len(inside), inside.sum()
        for at in (self.of(self.pairs), self.of(self.contexts)):
            rows["all"] += np.bincount(at, minlength=len(rows)).astype(np.uint32)
            rows["domain"] += np.bincount(at[inside], minlength=len(rows)).astype(np.uint32)
        return rows

    def own(self, names: np.ndarray) -> np.ndarray:
        """How often the text of each token has the token's name."""
        text = np.repeat(np.arange(len(self.sizes), dtype=np.uint64), self.sizes)
        _, which, count = np.unique(text << np.uint64(32) | names, return_inverse=True, return_counts=True)
        return count[which]


def summed(questions: list[bytes]) -> list[bytes]:
    """The counts of each question's names over all questions."""
    rows = np.frombuffer(b"".join(questions), _COUNTS)
    distinct, which = np.unique(rows["name"], return_inverse=True)
    out = np.zeros(len(rows), _SUMS)
    for model in _SUMS.names:
        out[model] = np.bincount(which, rows[model], len(distinct))[which]
    stops = np.cumsum([0, *(len(q) // _COUNTS.itemsize for q in questions)])
    return [out[a:b].tobytes() for a, b in zip(stops[:-1], stops[1:])]


def loss_difference(docs: DataFrame, domain: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, domain_loss, corpus_loss, score) of every whole text.

    ``domain`` lists the keys of the documents that the domain model learns from, in its first column;
    both models count whole texts. Losses are means per token in nats, and score is corpus_loss -
    domain_loss: the higher, the more like the domain. A text without tokens, empty or null, has losses
    and score 0. Each row is scored by models without its own counts; copies in other rows stay counted.
    Null keys never belong to the domain. Without any other document in the domain both losses are those of a
    uniform guess. A part of a few megabytes, or a single longer text, has to fit into a task's memory.
    """
    parts = dealing.parts_of(docs, text)
    buckets = dealing.buckets_of(parts)
    grouped = dealing.dealt(docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")), parts, key, text).groupBy("part")
    wanted = domain.select(F.col(f"`{domain.columns[0]}`").alias("key")).where("key is not null").distinct()
    wanted = wanted.withColumn("part", dealing.part_of(F.col("key"), parts))

    def members(table: pa.Table, chosen: set) -> np.ndarray:
        return np.array([k.as_py() in chosen for c in table["row"].chunks for k in c.field(key)], bool)

    def count(table: pa.Table, chosen: pa.Table) -> pa.Table:
        if not table.num_rows:
            return dealing.table([])
        part, inside = table["part"][0].as_py(), set(chosen["key"].to_pylist())
        found = Bigrams(table["text"], vocabulary)
        rows = found.counts(members(table, inside))
        bounds = dealing.slices(found.names, buckets).tolist()
        # Level 0 brings the part's own members of the domain back to it.
        own = pa.Table.from_pylist([{"level": 0, "slice": 0, "data": pickle.dumps(inside)}])
        return dealing.table(dealing.ask(part, 1, [rows[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]) + dealing.keep(part, own))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = Bigrams(table["text"], vocabulary)
        sums = np.frombuffer(dealing.received(answers, 1), _SUMS)
        inside = members(table, pickle.loads(dealing.received(answers, 0)))
        of_pair, of_context = found.of(found.pairs), found.of(found.contexts)
        own_pair, own_context = found.own(found.pairs), found.own(found.contexts)
        total = {m: sums[m][found.of(np.array([TOTAL]))].astype(float) - found.sizes * (inside | (m == "all")) for m in _SUMS.names}
        weight = {"domain": np.ones(len(found.sizes)), "all": total["domain"] / np.maximum(total["all"], 1)}
        stops, mean = np.concatenate([[0], np.cumsum(found.sizes)]), {}
        for model in _SUMS.names:
            counted = np.repeat(inside | (model == "all"), found.sizes)
            w = np.repeat(weight[model], found.sizes)
            pair = w * np.maximum(0, sums[model][of_pair] - own_pair * counted)
            context = w * np.maximum(0, sums[model][of_context] - own_context * counted)
            loss = -np.log((pair + SMOOTHING / VOCABULARY_SIZE) / (context + SMOOTHING))
            so_far = np.concatenate([[0.0], np.cumsum(loss)])
            mean[model] = (so_far[stops[1:]] - so_far[stops[:-1]]) / np.maximum(found.sizes, 1)
        return pa.table({"row": table["row"], "n_tokens": found.sizes, "domain_loss": mean["domain"], "corpus_loss": mean["all"], "score": mean["all"] - mean["domain"]})

    kind = docs.select(F.col(f"`{key}`").alias("k")).schema["k"].dataType.simpleString()
    answers = dealing.answered(grouped.cogroup(wanted.groupBy("part")).applyInArrow(count, dealing.QUESTIONS), summed)
    schema = f"row struct<`{key}`: {kind}>, n_tokens long, domain_loss double, corpus_loss double, score double"
    return grouped.cogroup(answers.groupBy("part")).applyInArrow(score, schema).select("row.*", "n_tokens", "domain_loss", "corpus_loss", "score")
