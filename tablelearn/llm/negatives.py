"""Hard negatives for training embeddings: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products with an anchor. Anchors are linked by a tree of short edges, and a row's score at an
anchor differs from that at its parent by at most the edge's length times the row's norm. These bounds tell which
rows can lie in the window of scores that is asked for; only those are scored exactly. The tree's first anchor scores
all rows. Results are exact.

Anchors and rows are compared block by block, so that memory is bounded and every pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.plans.common import write_and_read
from tablelearn.session import scratch_dir

#: Anchors and rows that one task compares.
ANCHORS, ROWS = 1000, 4000

_TREE = "row long, id long, label long, vector array<long>, block int, place int, parent int, edge double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays(column.chunks).flatten() if column.num_chunks else pa.array([], pa.int64())
    return np.asarray(flat).reshape(len(column), -1 if len(column) else 0)


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: in doubles, which is faster, where none can exceed 2^53."""
    most = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[-1]
    return (x.astype(float) @ y.astype(float)).astype(np.int64) if most < 2**53 else x @ y


def _tree(anchors: pa.Table) -> pa.Table:
    """Anchors in an order in which each follows its parent in the minimum spanning tree."""
    x = _matrix(anchors["vector"]).astype(float)
    order, parent, edge = [0], [-1], [0.0]
    near, via = np.sqrt(((x - x[0]) ** 2).sum(1)), np.zeros(len(x), np.int64)
    near[0] = np.inf
    for place in range(1, len(x)):
        new = int(near.argmin())
        order.append(new)
        parent.append(int(via[new]))
        edge.append(float(near[new]))
        distance = np.sqrt(((x - x[new]) ** 2).sum(1))
        closer = (distance < near) & (near < np.inf)
        near[closer], via[closer] = distance[closer], place
        near[new] = np.inf
    columns = pa.array(range(len(x)), pa.int32()), pa.array(parent, pa.int32()), pa.array(edge)
    anchors = anchors.take(pa.array(order))
    for name, column in zip(("place", "parent", "edge"), columns):
        anchors = anchors.append_column(name, column)
    return anchors


def _walk(anchors: pa.Table, x: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows of ``x`` that ``wanted(anchor, lowest, highest)`` picks by the bounds on their scores,
    and their exact scores."""
    a, parent, edge = _matrix(anchors["vector"]), anchors["parent"].to_pylist(), anchors["edge"].to_pylist()
    norm = np.sqrt((x.astype(float) ** 2).sum(1))
    low, high = np.empty((2, len(a), len(x)))
    for i in range(len(a)):
        if parent[i] < 0:
            low[i] = high[i] = _products(x, a[i])
        else:
            reach = edge[i] * norm * (1 + 1e-9) + 1e-6
            low[i], high[i] = low[parent[i]] - reach, high[parent[i]] + reach
        rows = np.flatnonzero(wanted(i, low[i], high[i]))
        scores = _products(x[rows], a[i])
        low[i, rows] = high[i, rows] = scores
        yield i, rows, scores


def _first(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; rows are in the order that ties take."""
    return np.argsort(-scores, kind="stable")[:k]


def _usable(vectors: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    x = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    fine = F.size("vector").__gt__(0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return x.dropna().where(fine).withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale)))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors``, a
    condition on ``key``, picks.

    Components count as floor(scale * x), so that scores are exact integers. An anchor's positives are the
    highest-scoring other rows of its label; for each, the highest-scoring rows of other labels follow whose score
    is between the two percentages ``window`` of the positive's. Ties go to the smaller id. Fewer rows are returned
    where there are no more.

    Rows with a null id, label, vector or component, an empty vector or one that is not finite take no part, nor
    do vectors of another length than most. A row never meets rows of its own id; repeated anchors are answered
    once each. Other columns are ignored; an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, key, label, vector, scale)
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n_rows = width["count"] if width else 0
    rows = rows.where(F.size("vector") == (width["n"] if width else 0))
    chosen = rows.withColumnRenamed("id", key).where(anchors).withColumnRenamed(key, "id").select(F.monotonically_increasing_id().alias("row"), "id", "label", "vector")
    chosen = write_and_read(spark, chosen, scratch_dir(spark, "anchors"))
    blocks, parts = (max(1, -(-n // most)) for n, most in ((chosen.count(), ANCHORS), (n_rows, ROWS)))
    tree = chosen.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(_tree, _TREE)
    tree = write_and_read(spark, tree, scratch_dir(spark, "anchor-tree"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compared(anchors: DataFrame, compare: Callable, schema: str) -> DataFrame:
        sent = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return sent.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInArrow(compare, schema)

    def near(anchors: pa.Table, some: pa.Table) -> pa.Table:
        """The best rows of each anchor's label."""
        out = []
        if anchors.num_rows and some.num_rows:
            anchors, some = anchors.sort_by("place"), some.sort_by("id")
            ids, labels = np.asarray(some["id"]), np.asarray(some["label"])
            own, of = np.asarray(anchors["id"]), np.asarray(anchors["label"])

            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == of[i]) & (ids != own[i])
                return same & (high >= np.partition(low[same], -positives)[-positives]) if same.sum() > positives else same

            for i, found, scores in _walk(anchors, _matrix(some["vector"]), wanted):
                best = _first(found, scores, positives)
                out += [(anchors["row"][i].as_py(), p, s) for p, s in zip(ids[found[best]].tolist(), scores[best].tolist())]
        return _table(out, "row", "positive_id", "positive_score")

    def window_of(scores: list[int]) -> list[tuple[int, int]]:
        return [(-(-window[0] * s // 100), window[1] * s // 100) for s in scores]

    def hard(anchors: pa.Table, some: pa.Table) -> pa.Table:
        """The best rows of other labels in the window of each positive."""
        out = []
        if anchors.num_rows and some.num_rows:
            anchors, some = anchors.sort_by("place"), some.sort_by("id")
            ids, labels, of = np.asarray(some["id"]), np.asarray(some["label"]), np.asarray(anchors["label"])
            own, pairs = np.asarray(anchors["id"]), anchors["positives"].to_pylist()
            windows = [window_of([p["positive_score"] for p in of_one or []]) for of_one in pairs]

            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                open_ = [w for w in windows[i] if w[0] <= w[1]]
                if not open_:
                    return np.zeros(len(ids), bool)
                return (labels != of[i]) & (ids != own[i]) & (high >= min(a for a, _ in open_)) & (low <= max(b for _, b in open_))

            for i, found, scores in _walk(anchors, _matrix(some["vector"]), wanted):
                row = anchors["row"][i].as_py()
                for positive, (least, most) in zip(pairs[i] or [], windows[i]):
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    best = inside[_first(found[inside], scores[inside], negatives)]
                    out += [(row, positive["positive_id"], positive["positive_score"], n, s) for n, s in zip(ids[found[best]].tolist(), scores[best].tolist())]
        return _table(out, "row", "positive_id", "positive_score", "negative_id", "negative_score")

    by_score = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    best = compared(tree, near, "row long, positive_id long, positive_score long").withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= positives)
    found = best.groupBy("row").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = write_and_read(spark, tree.join(found, "row", "left"), scratch_dir(spark, "positives"))
    mined = compared(asking, hard, "row long, positive_id long, positive_score long, negative_id long, negative_score long")
    by_score = Window.partitionBy("row", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = mined.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return mined.join(chosen.select("row", F.col("id").alias("anchor_id")), "row").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], *names: str) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], list(names))
