"""Periods in which the feed delivered nothing new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

c = F.col


def _before_each(rows: DataFrame, order: list[str], maxima: dict[str, Column], sums: dict[str, Column]) -> DataFrame:
    """Add the maxima and sums over all rows before each one in the order of ``day``, ``order``.

    Rows are ordered within a day only. What earlier days come to is worked out on one row a
    day and merged in, so no task has to order all rows.
    """
    totals = {name: F.max(value) for name, value in maxima.items()} | {name: F.sum(value) for name, value in sums.items()}
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(*[total.alias(name) for name, total in totals.items()])
    all_days = before(Window.orderBy("day"))
    earlier = days.select("day", *[
        (F.max(name) if name in maxima else F.sum(name)).over(all_days).alias(f"_{name}") for name in totals
    ])
    in_day = before(Window.partitionBy("day").orderBy(*order))
    merged = rows.withColumns({name: total.over(in_day) for name, total in totals.items()}).join(earlier, "day")
    return merged.withColumns({name: F.greatest(name, f"_{name}") for name in maxima} | {
        name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0)) for name in sums
    }).drop(*[f"_{name}" for name in totals])


def feed_outages(polls: DataFrame) -> DataFrame:
    """One row per period without fresh data, in time order.

    ``polls`` are :func:`tarmac.sources.pages.poll_outcomes`. A poll that fails delivers nothing, and
    a step between polls of more than twice the median step is a silence. An outage lasts from one successful poll
    to the next with either in between; before the first and after the last it is open.
    """
    timed = polls.select("poll_id", "failed", "error_code", c("first_fetched_at").alias("at")).withColumn("day", F.to_date("at"))
    succeeded = ~c("failed")
    order = ["at", "poll_id"]
    placed = _before_each(
        timed, order, {"previous": c("at"), "last_success_at": F.when(succeeded, c("at"))}, {"successes": succeeded.cast("int")}
    ).withColumn("step", F.expr("timestampdiff(MICROSECOND, previous, at)"))
    usual = placed.agg(F.median("step").alias("usual"))  # one row
    gaps = placed.join(F.broadcast(usual)).groupBy("successes").agg(
        F.max("last_success_at").alias("last_success_at"),
        F.max(F.when(succeeded, c("at"))).alias("next_success_at"),
        F.count_if("failed").alias("failed_polls"),
        F.coalesce(F.max(c("step") > 2 * c("usual")), F.lit(False)).alias("silent"),
        F.min(F.when(c("failed"), F.struct(*order, "error_code")))["error_code"].alias("error_code"),
        F.min("at").alias("first_at"),
    )
    # The polls up to the first success are an outage only if some of them failed.
    found = gaps.where((c("failed_polls") > 0) | (c("silent") & c("last_success_at").isNotNull()))
    numbered = _before_each(found.withColumn("day", F.to_date("first_at")), ["successes"], {}, {"outages": F.lit(1)})
    return numbered.select(
        (c("outages") + 1).cast("long").alias("outage"), "last_success_at", "next_success_at",
        (F.expr("timestampdiff(MICROSECOND, last_success_at, next_success_at)") / 1e6).alias("duration_sec"),
        "failed_polls", "silent", "error_code",
    )
