"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (columns a, b); component is its smallest id.

    Each round points every id's larger neighbours, and then its smaller ones, at the smallest
    id it sees, until nothing changes. That takes about log n rounds on any shape of graph.
    A round only takes minima and joins them back, so an id with very many links is no group
    that one task must hold. Rounds are cut from their lineage with checkpoint().
    """
    work_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v > u").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
        edges = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = edges.groupBy("v").agg(F.min("u").alias("m"))
        edges = edges.join(least, "v")
        edges = (
            edges.select("v", F.col("m").alias("u"))
            .unionByName(edges.select(F.col("u").alias("v"), F.col("m").alias("u")))
            .where("v > u")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("u").alias("id")).distinct()
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
