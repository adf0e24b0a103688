"""Approximate per-carrier statistics over trailing windows, from mergeable sketches.

As in the KPI engine, rows are sketched once per (carrier, window bucket) and the bucket
sketches are merged into each nested window, so the fact rows are aggregated once no
matter how many windows are asked for.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.literals import to_datetime
from tarmac.operators.facts import since_any
from tarmac.operators.kpis import bucket_index
from tarmac.schemas import DEFAULT_WINDOWS

c = F.col


def _windows(as_of: str | datetime, windows):
    as_of = to_datetime(as_of)
    starts = sorted(as_of - length for _, length in windows)
    pairs = F.array(*[
        F.struct(F.lit(name).alias("window_type"), F.lit(starts.index(as_of - length)).alias("idx"))
        for name, length in windows
    ])
    return starts, pairs


def delay_quantiles(
    facts: DataFrame, as_of: str | datetime, windows=DEFAULT_WINDOWS, k: int = 1000,
) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier and window.

    KLL sketches with ``k`` = 1000 keep the rank error well under 1% of the count; ``n`` is
    exact.
    """
    starts, pairs = _windows(as_of, windows)
    rows = facts.filter(since_any(starts[0]) & c("arrival_delay_min").isNotNull()).select(
        "airline_iata", bucket_index(c("arr_event_ts"), starts).alias("b"), "arrival_delay_min",
    ).filter(c("b") > 0)
    per_bucket = rows.groupBy("airline_iata", "b").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("arrival_delay_min", F.lit(k)).alias("sk"),
    )
    per_window = per_bucket.select(
        "airline_iata", "n", "sk", F.explode(F.filter(pairs, lambda p: p["idx"] < c("b"))).alias("p")
    ).groupBy("p.window_type", "airline_iata").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sk", F.lit(k)).alias("sk"),
    )
    return per_window.select(
        "window_type", "airline_iata", "n",
        F.kll_sketch_get_quantile_double("sk", F.lit(0.5)).alias("p50_delay_min"),
        F.kll_sketch_get_quantile_double("sk", F.lit(0.9)).alias("p90_delay_min"),
    )


def distinct_flight_codes(
    facts: DataFrame, as_of: str | datetime, windows=DEFAULT_WINDOWS, lg_k: int = 14,
) -> DataFrame:
    """Exact flights and approximate distinct flight codes per carrier and window.

    HyperLogLog sketches with 2**14 buckets (about 0.8% standard error); the estimate is
    capped at the exact row count.
    """
    starts, pairs = _windows(as_of, windows)
    rows = facts.filter(since_any(starts[0])).select(
        "airline_iata", "flight_iata", bucket_index(c("dep_event_ts"), starts).alias("b"),
    ).filter(c("b") > 0)
    per_bucket = rows.groupBy("airline_iata", "b").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("flight_iata", lg_k).alias("sk"),
    )
    per_window = per_bucket.select(
        "airline_iata", "n", "sk", F.explode(F.filter(pairs, lambda p: p["idx"] < c("b"))).alias("p")
    ).groupBy("p.window_type", "airline_iata").agg(
        F.sum("n").alias("flights"), F.hll_union_agg("sk", True).alias("sk"),
    )
    return per_window.select(
        "window_type", "airline_iata", "flights",
        F.least(F.hll_sketch_estimate("sk"), c("flights")).alias("codes_approx"),
    )
