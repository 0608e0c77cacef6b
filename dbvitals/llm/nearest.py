"""Nearest neighbours by cosine with a vantage-point tree per shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD, QUERY_BLOCK, LEAF = 8192, 1024, 256
# Rounding that a distance computed from a cosine can carry, and that of a quick cosine.
SLACK, QUICK_SLACK = 1e-7, 1e-12


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with each row of ``b`` in double precision."""
    dots = np.einsum("id,jd->ij", a, b)
    return dots / (np.sqrt((a * a).sum(1))[:, None] * np.sqrt((b * b).sum(1))[None, :])


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.sqrt((points * points).sum(1))[:, None]


def _distance(cosine: np.ndarray) -> np.ndarray:
    """Distance on the unit sphere's chords, for which the triangle inequality holds."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


class VantagePointTree:
    """Points split again and again into the half nearer to one of them and the rest."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points, self.children = ids, points, None
        if len(ids) > LEAF:
            self.vantage = points[:1]
            far = _distance(cosines(self.vantage, points))[0]
            order = np.argsort(far, kind="stable")
            halves = order[:len(order) // 2], order[len(order) // 2:]
            self.bounds = [(far[h[0]], far[h[-1]]) for h in halves]
            self.children = [VantagePointTree(ids[h], points[h]) for h in halves]
            self.ids = self.points = None

    def search(self, search: Search, rows: np.ndarray) -> None:
        """Offer the points that the queries ``rows`` may need, the nearer half first."""
        if not len(rows):
            return
        if self.children is None:
            search.offer(rows, self.ids, self.points)
            return
        to_vantage = _distance(cosines(search.points[rows], self.vantage))[:, 0]
        inner_first = to_vantage <= (self.bounds[0][1] + self.bounds[1][0]) / 2
        for first, own in ((0, inner_first), (1, ~inner_first)):
            for half in (first, 1 - first):
                low, high = self.bounds[half]
                gap = np.maximum(low - to_vantage[own], to_vantage[own] - high)
                self.children[half].search(search, rows[own][search.factor * gap <= search.reach(rows[own]) + SLACK])


class Search:
    """The best ``k`` of each query so far: highest cosine, then smallest id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int, factor: float) -> None:
        self.ids, self.points, self.units, self.factor = ids, points, _unit(points), factor
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """Distance to the farthest of the best so far; without limit until there are enough."""
        return _distance(self.scores[rows, -1])

    def offer(self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Take in those of ``points`` that are among the best of the queries ``rows``.

        A matrix product finds the few that can be, and only their cosines are exact.
        """
        quick = self.units[rows] @ _unit(points).T
        query, point = np.nonzero(quick >= self.scores[rows, -1:] - QUICK_SLACK)
        other = self.ids[rows[query]] != ids[point]
        query, point = rows[query[other]], point[other]
        if not len(query):
            return
        a, b = self.points[query], points[point]
        new = np.einsum("id,id->i", a, b) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
        changed, k = np.unique(query), self.scores.shape[1]
        owner = np.concatenate([np.repeat(changed, k), query])
        scores = np.concatenate([self.scores[changed].reshape(-1), new])
        found = np.concatenate([self.found[changed].reshape(-1), ids[point]])
        order = np.lexsort((found, -scores, owner))
        best = order[np.searchsorted(owner[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.found[changed] = scores[best], found[best]


def _unpack(members: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.field("id").to_numpy(), members.field("v")
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)


def _searched(batches: Iterator[pa.RecordBatch], k: int, factor: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for points, queries in zip(batch.column("points"), batch.column("queries")):
            search = Search(*_unpack(queries.values), k, factor)
            VantagePointTree(*_unpack(points.values)).search(search, np.arange(len(search.ids)))
            real = np.isfinite(search.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(search.ids, real.sum(1))), pa.array(search.found[real]), pa.array(search.scores[real])],
                ["query_id", "vec_id", "score"])


def _groups(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows dealt evenly into groups of about ``size``, each an array in one row."""
    n = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(n)))
    return dealt.groupBy("d", "group").agg(F.collect_list(F.struct("id", "v")).alias(name)), n


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` vectors of the highest cosine.

    Rows are dealt into shards of bounded size; every block of queries goes through
    the tree of every shard, and the shards' best are merged. ``factor`` scales what
    the triangle inequality rules out: 1 is exact, more is faster and may miss some.
    Ties go to the smaller id; a query never finds its own id. NULL and zero vectors
    and those with NULL or non-finite components take no part, nor do NULL ids;
    vectors meet only those of their own length. Repeated rows count each.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), v.alias("v"), F.size(v).alias("d"), is_query.alias("asks"))
    shards, n = _groups(rows, SHARD, "points")
    blocks, _ = _groups(rows.where("asks"), QUERY_BLOCK, "queries")
    everywhere = blocks.select("d", "queries", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))).alias("group"))
    # A shuffle join: the queries are small before they are repeated for every shard, but too large for a broadcast after it.
    found = (everywhere.hint("merge").join(shards, ["d", "group"]).select("points", "queries")
             .mapInArrow(partial(_searched, k=k, factor=factor), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
