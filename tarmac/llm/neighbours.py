"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Each half of a vector is assigned to the nearest of a few centroids, and a pair of centroids
is a cell. A query visits cells by the sum of its halves' products with the two centroids,
best first, which a heap over the two sorted lists yields without forming all sums. It stops
when the cells visited hold enough rows. Only those rows are scored, and exactly.

How many rows are enough depends on the data: with clear clusters a small part is, with
vectors that point anywhere nearly half. It is therefore measured, by comparing a sample of
queries with all rows and noting how far down each true neighbour's cell comes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.columns import let_workers_import
from tarmac.llm.vectors import matrix, ranked
from tarmac.session import work_root

#: Shares into which the rows are dealt. Each returns k rows for a query, however many it was given.
SHARES = 12
#: Queries that a task holds, rows that it scores for them at a time, and scores that it sums again at a time.
_QUERIES, _ROWS, _SUMS = 8192, 256, 1 << 16
#: Stands for the cell of a query, before all others.
_QUERY = -1


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def _centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means, started from distinct points."""
    points = np.unique(points, axis=0)
    rng = np.random.default_rng(5)
    found = points[rng.permutation(len(points))[:k]]
    for _ in range(rounds):
        own = _nearest(points, found)
        sums, sizes = np.zeros_like(found), np.bincount(own, minlength=len(found))[:, None]
        np.add.at(sums, own, points)
        found = np.where(sizes > 0, sums / np.maximum(sizes, 1), found)
    return found


@dataclass
class MultiIndex:
    """Centroids of the two halves and the number of rows in each of their pairs."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def visit(self, query: np.ndarray, enough: float) -> list[int]:
        """Non-empty cells, best first, until they hold ``enough`` rows."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        by_a, by_b = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        a, b = a[by_a].tolist(), b[by_b].tolist()
        heap, visited, rows = [(-a[0] - b[0], 0, 0)], [], 0
        while heap and rows < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(by_a[i] * len(self.second) + by_b[j])
            if self.sizes[cell]:
                visited.append(cell)
                rows += int(self.sizes[cell])
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
        return visited


class BestSoFar:
    """The k best rows of each query among those seen so far, in the cells that it visits."""

    def __init__(self, queries: pd.DataFrame, k: int):
        self.k, self.ids, self.vectors = k, queries["id"].to_numpy(), matrix(queries["vector"])
        cells = np.concatenate(queries["cells"].to_numpy())
        self.visits = np.zeros((cells.max(initial=0) + 1, len(queries)), bool)
        self.visits[cells, np.repeat(np.arange(len(queries)), queries["cells"].map(len))] = True
        self.least = np.full(len(queries), -np.inf)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def see(self, cell: int, rows: pd.DataFrame) -> None:
        """Score the rows of a cell for the queries that visit it."""
        visitors = np.flatnonzero(self.visits[cell])
        for at in range(0, len(rows), _ROWS):
            ids, vectors = rows["id"].to_numpy()[at : at + _ROWS], matrix(rows["vector"].iloc[at : at + _ROWS])
            scores = self.vectors[visitors] @ vectors.T
            scores[self.ids[visitors][:, None] == ids] = -np.inf
            least = self.least[visitors]
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
            # A product of matrices may round equal sums differently; those that may count are summed alike.
            least = np.where(least > -np.inf, least - 1e-9 * np.abs(least), -np.inf)
            i, j = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            for part in range(0, len(i), _SUMS):
                query, row = visitors[i[part : part + _SUMS]], j[part : part + _SUMS]
                self.found.append((query, ids[row], (vectors[row] * self.vectors[query]).sum(axis=1)))
            if sum(len(x[0]) for x in self.found) > 4 * self.k * len(self.ids):
                self._keep_best()

    def _keep_best(self) -> None:
        query, ids, scores = map(np.concatenate, zip(*self.found))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = scores[rank == self.k - 1]
        kept = rank < self.k
        self.found = [(query[kept], ids[kept], scores[kept])]

    def result(self) -> pd.DataFrame:
        self._keep_best()
        query, ids, scores = self.found[0]
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": ids, "score": scores})


def _search(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k best rows for each query of a share. A share's queries come first, then its rows by cell."""
    share, queries, best = None, [], None
    for frame in frames:
        for (own, cell), rows in frame.groupby(["share", "cell"]):
            if own != share:
                if best:
                    yield best.result()
                share, queries, best = own, [], None
            if cell == _QUERY:
                queries.append(rows)
            else:
                best = best or BestSoFar(pd.concat(queries), k)
                best.see(cell, rows)
    if best:
        yield best.result()


def _found(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, vec_id, score) with the k best for each query (id, vector, cells), from each share of the rows (id, vector, cell).

    Queries are dealt into groups, and a row goes to the groups that visit its cell. There it
    falls to one of a fixed number of shares by its id, so no cell is too large for a task.
    """
    groups = -(-queries.count() // _QUERIES) or 1
    queries = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    visited = queries.select("group", F.explode("cells").alias("cell")).distinct()
    share = F.col("group") * SHARES
    dealt = (
        queries.select(F.explode(F.sequence(share, share + SHARES - 1)).alias("share"), F.lit(_QUERY).alias("cell"), "id", "vector", "cells")
        .unionByName(rows.join(F.broadcast(visited), "cell").select(
            (share + F.pmod(F.xxhash64("id", F.lit(2)), F.lit(SHARES))).alias("share"), "cell", "id", "vector", F.lit(None).cast("array<int>").alias("cells")
        ))
    )
    dealt = dealt.repartition(groups * SHARES, "share").sortWithinPartitions("share", "cell")
    return dealt.mapInPandas(lambda frames: _search(frames, k), "query_id long, vec_id long, score double")


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 20, recall: float = 0.95, centroids: int = 32, sample_rows: int = 8192, sample_queries: int = 128
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k nearest found for each query, nearest first.

    Both inputs have columns id (long) and vector (array of numbers, all of one length and
    with no missing components). Rows with a query's id are not its candidates. Ties go to
    the smaller id. Scores are exact. ``sample_rows`` rows fit the centroids and
    ``sample_queries`` queries the number of rows to visit, so that ``recall`` of the true
    neighbours are reached on average; every row is indexed.
    """
    spark = queries.sparkSession
    work_root(spark)
    let_workers_import(spark)
    queries, rows = queries.select("id", "vector").checkpoint(), rows.select("id", "vector")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = matrix(sample["vector"])
    half = points.shape[1] // 2
    index = MultiIndex(_centroids(points[:, :half], centroids), _centroids(points[:, half:], centroids), np.zeros(0))

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(index.cells(matrix(vectors)))

    rows = rows.withColumn("cell", cell("vector")).checkpoint()
    index.sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for where, n in rows.groupBy("cell").count().collect():  # a row per pair of centroids
        index.sizes[where] = n

    probe = queries.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(sample_queries)
    everywhere = F.lit(np.flatnonzero(index.sizes).tolist()).cast("array<int>")
    true = ranked(_found(probe.withColumn("cells", everywhere), rows, k), k)
    true = true.join(rows.select(F.col("id").alias("vec_id"), "cell"), "vec_id").select("query_id", "cell").toPandas()
    depth = []
    for query, vector in probe.toPandas().itertuples(index=False):
        order = index.visit(np.asarray(vector, float), np.inf)
        reached = dict(zip(order, np.cumsum(index.sizes[order])))
        depth += [reached[c] for c in true["cell"][true["query_id"] == query]]
    enough = float(np.quantile(depth, recall, method="higher")) if depth else np.inf

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        return pd.Series([index.visit(v, enough) for v in matrix(vectors)])

    return ranked(_found(queries.withColumn("cells", visited("vector")).checkpoint(), rows, k), k)
