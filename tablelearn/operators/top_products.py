"""The k largest inner products of every left vector with all right vectors, exactly.

Right vectors stand in blocks by descending length. A product is at most the product of both lengths, so a
left vector is first compared with the longest right ones, and it goes on only to blocks that can still reach its
k-th best product.

Within a block, the right vectors that are best for some left vectors give every left vector a value that its k-th
best product reaches. Left vectors at similar angles to their common direction then rule out, together, all right
vectors whose parts along and across that direction are too short. A matrix product in single precision rules out
most of the rest. Each pair of blocks is one small group that keeps at
most k products per left vector, in one row. Products are summed in double precision in the order of the components:
equal vectors have equal products wherever they stand, and ties go to the smaller right id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablelearn.session import scratch_dir

BLOCK_ROWS = 65_536
# Left blocks are longer, as each of them gets a copy of the right vectors.
LEFT_BLOCKS = 4
FEWEST_ROWS = 4096
PAIRS_PER_TASK = 16
# Left and right vectors that a task multiplies at a time.
SLICE = 1024
STEP = 1024
# Left vectors that are compared with a whole block to find right vectors that are likely the best of others, too.
SAMPLE = 256
# Pairs of a left vector in a step above which all of them are multiplied exactly.
MANY = 64
# Pairs for each left vector of a slice that wait to be multiplied exactly together.
WAITING = 16
# More than single precision can be off for a product of vectors of length 1.
ROUGH = 1e-5
# Lengths and products are rounded; a bound must not rule out an equal product for that.
MARGIN = 1 + 1e-9


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(left), len(right)))
    for j in range(left.shape[1]):
        scores += left[:, j, None] * right[None, :, j]
    return scores


def _largest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and values of the k largest scores of each row. ``ids`` ascend, so the first of equal scores is taken."""
    rows = np.arange(len(scores))
    found, values = np.empty((len(scores), k), dtype=ids.dtype), np.empty((len(scores), k))
    for rank in range(k):
        best = scores.argmax(axis=1)
        found[:, rank], values[:, rank] = ids[best], scores[rows, best]
        scores[rows, best] = -np.inf
    return found, values


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=1))


def _scaled(vectors: np.ndarray, lengths: np.ndarray | float) -> np.ndarray:
    """Vectors divided by lengths, in single precision; those without a usable length become 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nan_to_num(vectors / np.reshape(lengths, (-1, 1)), posinf=0.0, neginf=0.0).astype(np.float32)


def _likely_best(left: np.ndarray, right: np.ndarray, k: int) -> np.ndarray:
    """Places of the right vectors that are among the k best of some left vectors."""
    some = left[:: -(-len(left) // SAMPLE)]
    found = [np.argpartition(some[at : at + 16] @ right.T, -k, axis=1)[:, -k:].ravel() for at in range(0, len(some), 16)]
    return np.unique(np.concatenate(found))


def _alike(left: np.ndarray, right: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of left places, each with the right places whose products with any of them can reach what it needs.

    A product is the product of the parts along the common direction of the left vectors, plus at most the product of
    the lengths across it. So a slice holds left vectors at similar angles to it and, among these, with similar needs.
    """
    common = left.sum(axis=0, dtype=float)
    common /= max(np.sqrt((common**2).sum()), 1e-300)
    (along, across), (right_along, right_across) = ((x @ common, _lengths(x - np.outer(x @ common, common))) for x in (left, right))
    band = np.empty(len(left), dtype=int)
    band[np.argsort(along)] = np.arange(len(left)) // (SLICE * max(1, round(np.sqrt(len(left) / SLICE))))
    order = np.lexsort((needed, band))
    for rows in (order[at : at + SLICE] for at in range(0, len(left), SLICE)):
        most = np.maximum(right_along * along[rows].min(), right_along * along[rows].max()) + right_across * across[rows].max()
        yield rows, np.flatnonzero(most >= needed[rows].min() - ROUGH)


def _best(left: np.ndarray, right: np.ndarray, ids: np.ndarray, k: int, skip: list, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Right ids and values of the k largest products of each left row, ties by id; -inf marks places left over.

    ``ids`` ascend. ``skip`` holds, per left row, the right ids that don't count. Products below ``least`` may be left
    out. A matrix product in single precision shows which pairs can still count; only these are multiplied exactly.
    """
    lengths, own = _lengths(right), _lengths(left)
    longest, reach = lengths.max(), own * MARGIN
    rough_left, rough_right = _scaled(left, own), _scaled(right, longest)
    usable = (own > 0) & np.isfinite(own) & (0 < longest < np.inf)
    found, values = np.zeros((len(left), k), dtype=ids.dtype), np.full((len(left), k), -np.inf)
    skip, scale = _skipped(skip, ids), np.where(usable, own * longest, 1.0)

    likely, least = _likely_best(rough_left, rough_right, k), least.astype(float)
    for at in range(0, len(left), SLICE):
        rows = np.arange(at, min(at + SLICE, len(left)))
        scores = rough_left[rows] @ rough_right[likely].T
        scores[_within(skip, rows, likely, left, right)] = -np.inf
        reached = (np.partition(scores, -k, axis=1)[:, -k].astype(float) - ROUGH) * scale[rows]
        least[rows] = np.where(usable[rows], np.maximum(least[rows], reached), least[rows])

    for rows, near in _alike(rough_left, rough_right, np.where(usable, least / scale, -np.inf)):
        near = near[np.argsort(-lengths[near], kind="stable")]
        hits = []
        for at in range(0, len(near), STEP):
            bar = np.maximum(values[rows, -1], least[rows])
            open_ = rows[reach[rows] * lengths[near[at]] >= bar]
            if not len(open_):
                break
            some = np.sort(near[at : at + STEP])
            limit = np.where(usable[open_], np.maximum(values[open_, -1], least[open_]) / scale[open_], -np.inf) - ROUGH
            close = rough_left[open_] @ rough_right[some].T >= limit.astype(np.float32)[:, None]
            close[_within(skip, open_, some, left, right)] = False
            hit = np.flatnonzero(close)
            many = np.bincount(hit // len(some), minlength=len(open_)) > MANY
            if many.any():
                # Rows with nothing to compare with yet, or with very many equal products.
                dense, hit = open_[many], hit[~many[hit // len(some)]]
                scores = _products(left[dense], right[some])
                scores[_within(skip, dense, some, left, right)] = -np.inf
                more, scores = _largest(scores, ids[some], min(k, len(some)))
                _merge(found, values, np.repeat(dense, more.shape[1]), more.ravel(), scores.ravel())
            hits.append((open_[hit // len(some)], some[hit % len(some)]))
            if sum(len(row) for row, _ in hits) > WAITING * len(rows):
                _multiply(found, values, hits, left, right, ids)
                hits = []
        _multiply(found, values, hits, left, right, ids)
    return found, values


def _merge(found: np.ndarray, values: np.ndarray, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
    """Put products, by left row and right id, among the k largest of their rows."""
    kept = (scores >= values[row, -1]) & (scores > -np.inf)
    row, ids, scores = row[kept], ids[kept], scores[kept]
    if len(row):
        k, (rows, n) = values.shape[1], np.unique(row, return_counts=True)
        row, ids, scores = (np.concatenate(x) for x in ((row, np.repeat(rows, k)), (ids, found[rows].ravel()), (scores, values[rows].ravel())))
        place = np.lexsort((ids, -scores, row))[(np.cumsum(n + k) - n - k)[:, None] + np.arange(k)]
        found[rows], values[rows] = ids[place], scores[place]


def _multiply(found: np.ndarray, values: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> None:
    """Put the exact products of pairs of places among the k largest of their rows."""
    if pairs:
        row, column = (np.concatenate(x) for x in zip(*pairs))
        scores = np.zeros(len(row))
        for j in range(left.shape[1]):
            scores += left[row, j] * right[column, j]
        _merge(found, values, row, ids[column], scores)


def _within(pairs: tuple[np.ndarray, np.ndarray], rows: np.ndarray, columns: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that stand in some rows and columns, by their place there."""
    if not len(pairs[0]):
        return pairs
    row_at, column_at = np.full(len(left), -1), np.full(len(right), -1)
    row_at[rows], column_at[columns] = np.arange(len(rows)), np.arange(len(columns))
    row, column = row_at[pairs[0]], column_at[pairs[1]]
    inside = (row >= 0) & (column >= 0)
    return row[inside], column[inside]


def _skipped(lists: list, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left and right places of the pairs that lists of right ids name."""
    n = np.array([0 if x is None else len(x) for x in lists])
    if not n.any():
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    row, column = np.repeat(np.arange(len(lists)), n), pd.Index(ids).get_indexer(np.concatenate([x for x, m in zip(lists, n) if m]))
    return row[column >= 0], column[column >= 0]


def _vectors(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _block_products(k: int, further: float, schema: pa.Schema):
    """One row for each left vector: its k best right ids and scores, and the vector itself if a right one of length
    ``further`` could be among them."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        right = right.sort_by("right_id")
        vectors, ids, most = _vectors(left, "left_v"), right["right_id"].to_numpy(), min(k, len(right))
        skip = left["skip"].to_pandas().to_list() if left["skip"].null_count < len(left) else []
        found, values = _best(vectors, _vectors(right, "right_v"), ids, most, skip, left["least"].to_numpy())
        kept = values > -np.inf
        starts = pa.array(np.concatenate(([0], kept.sum(axis=1).cumsum())), pa.int32())
        last = values[:, -1] if most == k else np.full(len(left), -np.inf)
        done = _lengths(vectors) * MARGIN * further < last
        best = [pa.ListArray.from_arrays(starts, pa.array(x[kept])) for x in (found, values)]
        goes_on = pc.if_else(pa.array(done), None, left["left_v"].combine_chunks())
        return pa.Table.from_arrays([left["left_id"], goes_on, *best], schema.names).cast(schema)

    return run


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))


def _by_length(right: DataFrame, n_blocks: int) -> tuple[DataFrame, list[float]]:
    """``right`` with a column rb, the block in order of descending length, and the longest length of each block.
    Written, so that every later step sees the same blocks."""
    if n_blocks == 1:
        return right.withColumn("rb", F.lit(0)), [float("inf")]
    ranged = right.withColumn("length", _length("right_v")).repartitionByRange(n_blocks, F.desc("length"), F.xxhash64("right_id"))
    path = scratch_dir(right.sparkSession, "by-length")
    ranged.withColumn("rb", F.spark_partition_id()).write.parquet(path)
    right = right.sparkSession.read.parquet(path)
    longest = {r["rb"]: r["longest"] for r in right.groupBy("rb").agg(F.max("length").alias("longest")).collect()}
    return right.drop("length"), [longest.get(b, -1.0) for b in range(max(longest, default=0) + 1)]


def top_products(left: DataFrame, right: DataFrame, k: int, skip: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """left_id, rank (1 = largest), right_id, score of the k largest products of every left vector.

    ``left`` and ``right`` have an integer id, once each, and an array of finite numbers, in this order.
    ``skip`` lists pairs (left id, right id) that don't count. A vector has fewer rows where fewer right
    vectors count, and none where none does.
    """
    spark = left.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = left.toDF("left_id", "left_v").withColumn("left_v", F.col("left_v").cast("array<double>"))
    right = right.toDF("right_id", "right_v").withColumn("right_v", F.col("right_v").cast("array<double>"))
    right, longest = _by_length(right, max(1, -(-right.count() // block_rows)))
    types, numbers = [side.schema[0].dataType for side in (left, right)], T.ArrayType(T.DoubleType())
    schema = T.StructType().add("left_id", types[0]).add("left_v", numbers).add("right_ids", T.ArrayType(types[1])).add("scores", numbers)

    def compared(left: DataFrame, n_rows: dict[int, int], further: float) -> DataFrame:
        """The k best of each block that ``left``, with columns rb and least, is sent to. ``n_rows`` counts its rows by block."""
        # Small inputs still get two pairs of blocks a task, if these hold enough rows; blocks don't change the result.
        n_left = {b: max(1, -(-n // (LEFT_BLOCKS * block_rows)), min(-(-2 * tasks // len(n_rows)), n // FEWEST_ROWS)) for b, n in n_rows.items()}
        parts = F.array(*[F.lit(n_left.get(b, 0)) for b in range(len(longest))])[F.col("rb")]
        left = left.withColumn("lb", F.pmod(F.xxhash64("left_id"), parts).cast("int"))
        if skip is None:
            left = left.withColumn("skip", F.lit(None).cast("array<int>"))
        else:
            pairs = skip.toDF("left_id", "right_id").join(right.select("right_id", "rb"), "right_id")
            left = left.join(pairs.groupBy("left_id", "rb").agg(F.collect_set("right_id").alias("skip")), ["left_id", "rb"], "left")
        other = right.where(F.col("rb").isin(*n_left)).withColumn("lb", F.explode(F.sequence(F.lit(0), parts - 1)))
        # A stated number of partitions keeps adaptive execution from joining small blocks into one task.
        n_parts = max(tasks, sum(n_left.values()) // PAIRS_PER_TASK)
        left, other = (side.repartition(n_parts, "lb", "rb") for side in (left, other))
        run = _block_products(k, further, to_arrow_schema(schema))
        return left.groupBy("lb", "rb").cogroup(other.groupBy("lb", "rb")).applyInArrow(run, schema)

    def ranked(found: DataFrame) -> DataFrame:
        pairs = found.select("left_id", F.posexplode(F.arrays_zip("right_ids", "scores")).alias("at", "pair"))
        return pairs.select("left_id", (F.col("at") + 1).alias("rank"), F.col("pair.right_ids").alias("right_id"), F.col("pair.scores").alias("score"))

    first = left.withColumn("rb", F.lit(0)).withColumn("least", F.lit(float("-inf")))
    found = compared(first, {0: left.count()}, max(longest[1:], default=-1.0))
    if len(longest) < 2:
        return ranked(found)
    path = scratch_dir(spark, "longest")
    found.write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    some = found.where(F.col("left_v").isNotNull())
    least = F.when(F.size("scores") == k, F.element_at("scores", -1)).otherwise(F.lit(float("-inf")))
    later = F.array(*[F.struct(F.lit(b).alias("rb"), F.lit(x).alias("longest")) for b, x in enumerate(longest) if b])
    sent = some.select("left_id", "left_v", least.alias("least"), (_length("left_v") * MARGIN).alias("length"))
    sent = sent.select("left_id", "left_v", "least", F.explode(F.filter(later, lambda b: F.col("length") * b["longest"] >= F.col("least"))["rb"]).alias("rb"))
    n_rows = {r["rb"]: r["count"] for r in sent.groupBy("rb").count().collect()}
    if not n_rows:
        return ranked(found)
    order = Window.partitionBy("left_id").orderBy(F.col("score").desc(), "right_id")
    both = ranked(some.unionByName(compared(sent, n_rows, -1.0))).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked(found.where(F.col("left_v").isNull())).unionByName(both)
