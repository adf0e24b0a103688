"""Shared parts of the two vector searches: valid vectors, and blocks of queries and rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows, and queries, that meet in one task at a time.
BLOCK_ROWS = 1024


def is_valid(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def matrix(vectors: pd.Series, kind: type = np.float64) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=kind).reshape(len(vectors), -1)


def meet(queries: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare(queries, rows)`` for every block of queries with every block of rows.

    Both have columns id and vector. Blocks are dealt by a hash of the id, so none is much
    larger than another, whatever the vectors are like. Vectors of different lengths do
    not meet.
    """
    row_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    query_blocks = -(-queries.count() // BLOCK_ROWS) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Both may stem from one table; new names for the columns keep them apart.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns], F.size("vector").alias("length"), block(query_blocks).alias("q"), every(row_blocks).alias("r"))
    rows = rows.select("*", F.size("vector").alias("length"), block(row_blocks).alias("r"), every(query_blocks).alias("q"))
    keys = ("q", "r", "length")

    def both(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame()
        return compare(some, others)

    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(both, schema)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
