"""Nearest vectors by largest inner product, through multiprobe p-stable hashing.

Vectors are extended by one component that gives all of them the same length, which makes the largest
inner product the smallest distance. A table cuts the space by a few random projections into cells.
A neighbour's projection is normally distributed around a point that the query's own projection and
the neighbour's usual distance give, so each cell has a chance to hold it; cells are visited from the likeliest on until the
wanted share of neighbours is expected to be found over all tables. These chances are only estimates, so
every cell left out is then held against the worst neighbour found: no inner product with a vector of the
cell exceeds that with the cell's centre by more than the query's length times the cell's radius. Cells that
may still hold a better vector are visited too, which makes the result exact. Candidates of all tables are
merged and ranked by exact inner products.

On vectors without any structure neighbours may lie almost anywhere, and the search then visits nearly all
cells; on clustered ones it visits fewer.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of the sample that sets the cells and the distance of neighbours.
SAMPLE = 4000
TABLES, PROJECTIONS, CELLS = 2, 4, 4
#: Vectors and queries that one task compares.
VECTORS, QUERIES = 4000, 2000


@dataclass
class Index:
    """Projections and the borders of their cells, with the distance at which to look for neighbours."""

    directions: np.ndarray  # table, projection, component
    borders: np.ndarray  # table, projection, border
    distance: float
    longest: float
    recall: float

    def extended(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(1)))
        return np.concatenate([x, rest[:, None]], 1)

    def cells(self, x: np.ndarray) -> np.ndarray:
        """Number of each vector's cell in every table."""
        at = np.einsum("nd,tpd->tpn", self.extended(x), self.directions)
        cell = np.zeros((len(self.directions), len(x)), np.int64)
        for t in range(len(cell)):
            for p in range(at.shape[1]):
                cell[t] = cell[t] * (self.borders.shape[2] + 1) + np.searchsorted(self.borders[t, p], at[t, p])
        return cell

    def probes(self, q: np.ndarray) -> np.ndarray:
        """Which cells each query visits: table, query, cell. The query itself has the longest norm, as
        its own length doesn't change the order of its inner products."""
        norm = np.maximum(np.sqrt((q**2).sum(1)), 1e-300)
        q = np.concatenate([q / norm[:, None] * self.longest, np.zeros((len(q), 1))], 1)
        at = np.einsum("nd,tpd->tpn", q, self.directions)
        cosine = 1 - self.distance**2 / (2 * self.longest**2)
        edge = (self.borders[:, :, :, None] - cosine * at[:, :, None, :]) / (self.longest * sqrt(max(1e-12, 1 - cosine**2)))
        below = np.vectorize(lambda z: 0.5 * (1 + erf(z / sqrt(2))))(edge)
        below = np.concatenate([np.zeros_like(below[:, :, :1]), below, np.ones_like(below[:, :, :1])], 2)
        chance = np.diff(below, axis=2)  # table, projection, cell of the projection, query
        n = chance.shape[2]
        all_cells = np.array(list(product(range(n), repeat=chance.shape[1])))
        success = np.prod([chance[:, p, all_cells[:, p], :] for p in range(chance.shape[1])], axis=0)  # table, cell, query
        order = np.argsort(-success, axis=1)
        so_far = np.cumsum(np.take_along_axis(success, order, 1), 1) - np.take_along_axis(success, order, 1)
        # Tables miss a neighbour independently of each other.
        enough = 1 - (1 - self.recall) ** (1 / len(success))
        visit = np.zeros(success.shape, bool)
        np.put_along_axis(visit, order, so_far < enough, 1)
        return visit.transpose(0, 2, 1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def fitted(vectors: DataFrame, k: int, recall: float = 0.97, seed: int = 11) -> Index | None:
    """An index fitted on at most SAMPLE vectors, chosen by a hash of their ids; only the longest length
    comes from all of them."""
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    sample = _matrix(vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE).select("vector").toArrow()["vector"]) if longest else np.zeros((0, 1))
    if not len(sample):
        return None
    draw = np.random.default_rng(seed)
    directions = draw.normal(size=(TABLES, PROJECTIONS, sample.shape[1] + 1))
    index = Index(directions, np.zeros((TABLES, PROJECTIONS, CELLS - 1)), 1.0, longest * (1 + 1e-12), recall)
    at = np.einsum("nd,tpd->tpn", index.extended(sample), directions)
    index.borders = np.quantile(at, np.arange(1, CELLS) / CELLS, axis=2).transpose(1, 2, 0).copy()
    some = sample[:200]
    unit = some / np.maximum(np.sqrt((some**2).sum(1)), 1e-300)[:, None] * longest
    # The k-th neighbour in the sample is farther than that among all vectors, so it errs to the safe side.
    near = np.sort(2 * longest**2 - 2 * unit @ sample.T, 1)[:, min(k, len(sample) - 1)]
    index.distance = float(np.sqrt(max(0, np.quantile(near, 0.9))))
    return index


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score) of the k vectors with the largest inner product for each query, or of all
    if there are fewer.

    ``recall`` is the share of neighbours at which likely cells are to be left for those that can't be ruled
    out; it changes the work, not the result.
    ``queries`` has the same two columns as ``vectors``; a query never finds the vector of its own id.
    Scores are inner products in double precision; equal ones rank by smaller id. Null ids, null, empty or zero
    vectors and those with null, infinite or undefined components take no part, nor do vectors of another
    length than most. Vectors are dealt evenly whatever their cells, and of equal ones in a task only the
    k + 1 smallest ids go on, as no query can need more.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
        return x.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(fine)

    all_, asked = usable(vectors), usable(queries)
    empty = vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    widths = all_.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if widths is None:
        return empty
    all_, asked = (x.where(F.size("vector") == widths["n"]) for x in (all_, asked))
    index = fitted(all_, k, recall)
    rows, wanted = max(1, -(-widths["count"] // VECTORS)), max(1, -(-asked.count() // QUERIES))

    def split(df: DataFrame, own: int, others: int, first: bool) -> DataFrame:
        mine, other = F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn("block", mine.cast("int") if first else other).withColumn("part", other if first else mine.cast("int"))

    def search(table: pa.Table, ask: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if table.num_rows and ask.num_rows:
            table = table.sort_by("id")
            ids, x = table["id"].to_numpy(), _matrix(table["vector"])
            _, which = np.unique(x, axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            place = np.arange(len(order)) - np.searchsorted(which.ravel()[order], which.ravel()[order])
            kept = np.sort(order[place <= k])
            ids, x = ids[kept], x[kept]
            cell = index.cells(x)
            groups = []  # of each table: (cell, its vectors)
            for of in cell:
                by_cell = np.argsort(of, kind="stable")
                edges = np.flatnonzero(np.diff(of[by_cell], prepend=-1, append=-1))
                groups.append([(of[by_cell[s]], by_cell[s:e]) for s, e in zip(edges[:-1], edges[1:])])
            centres = np.stack([x[what].mean(0) for _, what in groups[0]])
            # The margin keeps equal scores and rounding from ruling out a cell.
            radius = np.array([np.sqrt(((x[what] - c) ** 2).sum(1).max()) for (_, what), c in zip(groups[0], centres)]) + 1e-9 * index.longest
            for a in range(0, ask.num_rows, 250):
                part = ask.slice(a, 250)
                q_ids, q = part["id"].to_numpy(), _matrix(part["vector"])
                visit = index.probes(q)
                score = np.full((len(q), len(x)), -np.inf)
                for t, table_groups in enumerate(groups):
                    for c, what in table_groups:
                        who = np.flatnonzero(visit[t, :, c])
                        if len(who):
                            score[np.ix_(who, what)] = q[who] @ x[what].T
                own = q_ids[:, None] == ids
                score[own] = -np.inf
                worst = np.partition(score, -k, 1)[:, -k] if len(x) >= k else np.full(len(q), -np.inf)
                open_ = q @ centres.T + np.sqrt((q**2).sum(1))[:, None] * radius >= worst[:, None]
                for (c, what), may_hold in zip(groups[0], open_.T):
                    who = np.flatnonzero(may_hold & ~visit[0, :, c])
                    if len(who):
                        score[np.ix_(who, what)] = q[who] @ x[what].T
                score[own] = -np.inf
                for i in range(len(q)):
                    found = np.flatnonzero(score[i] > -np.inf)
                    if len(found) > k:
                        least = np.partition(score[i][found], -k)[-k]
                        found = found[score[i][found] >= least - 1e-9 * (1 + abs(least))]
                    exact = (x[found] * q[i]).sum(1)  # the same sum for equal vectors, unlike a matrix product
                    best = np.lexsort((ids[found], -exact))[:k]
                    out["query_id"] += [q_ids[i]] * len(best)
                    out["id"] += ids[found][best].tolist()
                    out["score"] += exact[best].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "id": pa.array(out["id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    blocks = split(all_, rows, wanted, True).groupBy("block", "part")
    found = blocks.cogroup(split(asked, wanted, rows, False).groupBy("block", "part")).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
