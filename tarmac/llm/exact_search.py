"""Exact top-k search by integer inner product.

Everything is scored, block by block, but scores are never gathered. Instead each query's
scores are counted in a histogram over their range, summed over all blocks. The bin that
holds the k-th best score becomes the next, finer range, until few scores are left above its
lower edge. Only those are then returned by the blocks and ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.columns import let_workers_import
from tarmac.llm.vectors import matrix, meet, ranked
from tarmac.session import work_root

BINS = 1024


def integer_scores(queries: pd.DataFrame, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inner products (query, row), and which of them count: a query's own row does not."""
    a, b = matrix(queries["vector"], np.int64), matrix(rows["vector"], np.int64)
    # Sums of products below 2**53 are whole in doubles, for which there is a fast product.
    exact = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53
    scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T
    return scores, queries["id"].to_numpy()[:, None] != rows["id"].to_numpy()[None]


def _score_ranges(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    scores, counts = integer_scores(queries, rows)
    some = counts.any(axis=1)
    top = np.iinfo(np.int64).max
    return pd.DataFrame({
        "id": queries["id"], "low": np.where(counts, scores, top).min(axis=1), "high": np.where(counts, scores, -top).max(axis=1),
    })[some]


def _histograms(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Counts in the bins of each query's range, down to where this block alone has k."""
    scores, counts = integer_scores(queries, rows)
    out = []
    for query, low, high, above, own, valid in zip(queries["id"], queries["low"], queries["high"], queries["above"], scores, counts):
        own = own[valid & (own >= low) & (own <= high)]
        step = (high - low) // BINS + 1
        bins, n = np.unique((own - low) // step, return_counts=True)
        needed = np.cumsum(n[::-1])[::-1] - n < k - above
        out.append(pd.DataFrame({"id": query, "bin": bins[needed], "n": n[needed]}))
    return pd.concat(out)


def top_scores(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k highest scores of each query, all if fewer.

    Both inputs have columns id (long) and vector (array of long, no missing components).
    Rows with a query's id are not its candidates. Ties go to the smaller id. Scores must
    fit 64 bits. A query without candidates has no rows.
    """
    work_root(queries.sparkSession)
    let_workers_import(queries.sparkSession)
    queries, rows = queries.select("id", "vector").checkpoint(), rows.select("id", "vector").checkpoint()
    ranges = (
        meet(queries, rows, _score_ranges, "id long, low long, high long")
        .groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("above", F.lit(0).cast("long")).checkpoint()
    )
    while True:
        step = F.floor((F.col("high") - F.col("low")) / BINS) + 1
        bins = (
            meet(queries.join(ranges, "id"), rows, lambda q, r: _histograms(q, r, k), "id long, bin long, n long")
            .groupBy("id", "bin").agg(F.sum("n").alias("n"))
        )
        downward = Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        reached = F.col("above") + F.col("reached")
        # The first bin from the top in which k scores are reached; the lowest if there are fewer.
        chosen = (
            bins.withColumn("reached", F.sum("n").over(downward)).join(ranges, "id")
            .groupBy("id", "low", "high", "above")
            .agg(F.coalesce(F.max(F.when(reached >= k, F.struct("bin", "n", "reached"))), F.min(F.struct("bin", "n", "reached"))).alias("b"))
        )
        ranges = chosen.select(
            "id",
            (F.col("low") + F.col("b.bin") * step).alias("low"),
            F.least("high", F.col("low") + (F.col("b.bin") + 1) * step - 1).alias("high"),
            (F.col("above") + F.col("b.reached") - F.col("b.n")).alias("above"),
            F.col("b.n").alias("n"),
        ).checkpoint()
        wide = ranges.where((F.col("above") + F.col("n") > 4 * k) & (F.col("low") < F.col("high")))
        if wide.isEmpty():
            break
        ranges = ranges.drop("n")

    def select(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        scores, counts = integer_scores(queries, rows)
        ids, out = rows["id"].to_numpy(), []
        for query, low, own, valid in zip(queries["id"], queries["low"], scores, counts):
            at = np.flatnonzero(valid & (own >= low))
            at = at[np.lexsort((ids[at], -own[at]))[:k]]  # many may tie with the k-th
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": own[at]}))
        return pd.concat(out)

    return ranked(meet(queries.join(ranges.select("id", "low"), "id"), rows, select, "query_id long, vec_id long, score long"), k)
