"""Interleaving of sources so that every stretch of the corpus has its target weights.

Documents of a source form blocks. As in Pfair scheduling, the i-th block of a source with
share w of the blocks may come no earlier than slot i/w and must come before slot (i+1)/w;
among the blocks that may come, the one with the earliest deadline does. No source is then
ever a whole block ahead of or behind its share.

With whole numbers of blocks per period this order repeats, so one period is worked out from
the weights alone and every document finds its place by arithmetic. Whole numbers only come
near the weights. What is missing or too much is made up by the size of a source's blocks,
which is a fraction: a period then has each source's exact weight in documents, and nothing
adds up over many periods. When a source runs out, the others go on in their mutual
proportions. No document is left out or repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.columns import free_name

#: Slots in a period, at least.
PERIOD = 1000


def blocks_per_period(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """``period`` blocks shared out by weight, at least one for each source."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    while (over := sum(shares.values()) - period) != 0:
        step = -1 if over > 0 else 1
        pool = [s for s in shares if shares[s] > 1 or step > 0]
        nearest = sorted(pool, key=lambda s: ((shares[s] - exact[s]) * step, s))[: abs(over)]
        for s in nearest:
            shares[s] += step
    return shares


def period_slots(shares: Mapping[str, int]) -> dict[str, list[int]]:
    """For each source the slots of its blocks in a period: earliest deadline first."""
    period = sum(shares.values())
    releases: list[list[tuple[int, str, int]]] = [[] for _ in range(period)]
    for source, n in shares.items():
        for i in range(n):
            releases[i * period // n].append((-(-(i + 1) * period // n), source, i))
    slots: dict[str, list[int]] = {s: [] for s in shares}
    ready: list[tuple[int, str, int]] = []
    for slot in range(period):
        for block in releases[slot]:
            heapq.heappush(ready, block)
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


def schedule(documents: Mapping[str, int], weights: Mapping[str, float], block_rows: int) -> list[tuple]:
    """Rows (source, first, last, size, per_period, start, period, slots) of documents [first, last).

    ``size`` is the mean number of documents in the source's blocks, ``block_rows`` at most.
    Each stage of the schedule runs whole periods until a source has too few documents for
    another; that source then ends within a last period and the rest share its part.
    """
    left, done, start, rows = {s: n for s, n in documents.items() if n > 0}, dict.fromkeys(documents, 0), 0, []
    while left:
        total = sum(weights[s] for s in left)
        shares = blocks_per_period({s: weights[s] for s in left}, max(PERIOD, 4 * len(left)))
        period, slots = sum(shares.values()), period_slots(shares)
        sizes = {s: weights[s] / total * period / shares[s] for s in left}
        largest = max(sizes.values())
        sizes = {s: x / largest * block_rows for s, x in sizes.items()}
        periods = max(1, min(int(left[s] / (sizes[s] * shares[s])) for s in left))
        for s in list(left):
            n = min(left[s], round(periods * sizes[s] * shares[s]))
            if n:
                rows.append((s, done[s], done[s] + n, sizes[s], shares[s], start, period, slots[s]))
            done[s] += n
            left[s] -= n
            if not left[s]:
                del left[s]
        start += (periods + 1) * period  # rounding may put a last document into the next period
    return rows


_SCHEDULE = "source string, first long, last long, size double, per_period long, start long, period long, slots array<int>"


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    block_rows: int = 16,
    source: str = "source",
    key: str = "doc_id",
    position: str = "mix_position",
) -> DataFrame:
    """``documents`` with a column ``position``: sorted by it, sources come in their weights.

    ``weights`` gives each source's weight. A source without one, or every source if there
    are none, weighs its number of documents to the power ``exponent``, which brings small
    sources forward. Positions are distinct, with gaps. Within a source the order is that of
    a hash of ``key``. A missing source counts as the source ''. Only one row per source
    comes to the driver.
    """
    spark = documents.sparkSession
    name, bucket, order, index = (free_name(documents, x) for x in ("mix_source", "mix_bucket", "mix_order", "mix_index"))
    rows = documents.withColumn(name, F.coalesce(F.col(source).cast("string"), F.lit("")))
    counts = {r[0]: r[1] for r in rows.groupBy(name).count().collect()}
    weights = {s: float((weights or {}).get(s) or n**exponent) for s, n in counts.items()}
    plan = spark.createDataFrame(schedule(counts, weights, block_rows), _SCHEDULE)
    plan = plan.groupBy(F.col("source").alias(name)).agg(F.collect_list(F.struct("first", "last", "size", "per_period", "start", "period", "slots")).alias("stages"))

    # A document's index in its source: its rank in a bucket, after all earlier buckets.
    buckets = max(256, sum(counts.values()) // 50_000)
    rows = rows.withColumn(order, F.xxhash64(F.col(key))).withColumn(bucket, F.pmod(order, F.lit(buckets)))
    sizes = rows.groupBy(name, bucket).agg(F.count("*").alias("n"))
    before = sizes.select(
        name, bucket,
        (F.sum("n").over(Window.partitionBy(name).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("earlier"),
    )
    rows = rows.withColumn(index, F.row_number().over(Window.partitionBy(name, bucket).orderBy(order, key)) - 1)
    rows = rows.join(before.hint("merge"), [name, bucket]).withColumn(index, F.col(index) + F.col("earlier")).drop("earlier")

    # The plan has one row for each source and a size that follows from their number.
    rows = rows.join(F.broadcast(plan), name)
    stage = F.filter("stages", lambda x: (x["first"] <= F.col(index)) & (F.col(index) < x["last"]))[0]
    at = free_name(rows, "mix_stage")
    rows = rows.withColumn(at, stage)
    done = F.col(index) - F.col(at)["first"]
    block = F.floor(done / F.col(at)["size"])
    in_block = done - F.floor(block * F.col(at)["size"])
    per = F.col(at)["per_period"]
    slot = F.col(at)["start"] + F.floor(block / per) * F.col(at)["period"] + F.get(F.col(at)["slots"], (block % per).cast("int"))
    # A block has one document more than its mean size at most; the margin also covers rounding.
    return rows.select(*[rows[c] for c in documents.columns], (slot * (block_rows + 3) + in_block + 1).cast("long").alias(position))
