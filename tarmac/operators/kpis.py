"""Airline KPIs over nested trailing windows, for one or many snapshot times and hubs.

The engine aggregates in two stages so the work on the fact rows is a single
partial/final hash aggregation:

1. Each fact row is tagged, per anchor, with a *bucket*: how many window starts (over all
   requested snapshot times and window lengths) lie at or before its anchor time. Rows are
   then summed per (hub, airline, level, key, bucket), where the levels are
   route x departure anchor, route x arrival anchor, and scheduled hour x departure anchor.
   This is additive (counts, exact microsecond sums) or a max, so map-side partial
   aggregation collapses hot carriers and hubs before the shuffle. Its size is bounded by the
   number of distinct carriers, routes and hours, not by the number of flights.
2. A window of one snapshot time contains exactly the buckets above its start's index, so
   its counters are suffix sums over a group's buckets (a window function over at most
   one row per bucket), emitted once per (snapshot, window) pair. Airline totals are the
   sums over routes. Everything after stage 1 is small.

Rates, means and scores are computed from the exact sums of stage 2.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.kpi import composite_score
from tarmac.functions.literals import ntz, to_datetime, utc_instant
from tarmac.functions.numeric import (
    MICROS_PER_MINUTE,
    join_split,
    mean_minutes_rounded,
    round_ratio,
    split_high,
    split_low,
)
from tarmac.operators.facts import since_any
from tarmac.schemas import (
    AVG_ARR,
    AVG_DEP,
    DEFAULT_WINDOWS,
    HOUR_SUFFIX,
    MIN_SCORED_FLIGHTS,
    OTA,
    OTD,
    RANK,
    ROUTE_SUFFIX,
    SCORE,
)

ROUTE_DEP, ROUTE_ARR, HOUR_DEP, AIRLINE_ARR = "route_dep", "route_arr", "hour_dep", "airline_arr"
# Arrival counters per airline only; use ROUTE_ARR instead when arrival rates by route
# are wanted (the two are never combined, or airline totals would count twice).
ALL_LEVELS = (ROUTE_DEP, AIRLINE_ARR, HOUR_DEP)
ARRIVAL_LEVELS = (ROUTE_ARR, AIRLINE_ARR)
METRIC_COLUMNS = ["airline_iata", "metric_name", "metric_value", "window_type", "calculated_at"]
_SLICE = ["hub", "calculated_at", "window_type"]
_KEYS = _SLICE + ["airline_iata"]
_SUMS = ["rows", "elig", "ontime", "n", "hi", "lo"]


def bucket_index(ts: Column, starts: Sequence[datetime]) -> Column:
    """Number of ``starts`` (sorted ascending) at or before ``ts``; 0 for NULL.

    Built as a balanced comparison tree, so a row costs log2(len(starts)) comparisons.
    """
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(ts >= ntz(starts[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(starts))


def _plan_windows(as_ofs: Iterable[str | datetime], windows):
    as_ofs = [to_datetime(a) for a in as_ofs]
    starts = sorted({a - length for a in as_ofs for _, length in windows})
    pairs = [(a, name, starts.index(a - length)) for a in as_ofs for name, length in windows]
    return starts, pairs


def window_plan(as_ofs: Iterable[str | datetime], windows=DEFAULT_WINDOWS):
    """Sorted window starts and the (snapshot time, window name, start index) pairs."""
    return _plan_windows(as_ofs, windows)


def bucket_counts(
    facts: DataFrame, starts: Sequence[datetime], levels: Sequence[str] = ALL_LEVELS,
) -> DataFrame:
    """Stage 1: KPI counters per (hub, airline_iata, level, key, bucket ``b``).

    ``facts`` carries the columns of :func:`tarmac.operators.facts.with_derived` plus ``hub``.
    Counters are additive (rows, elig, ontime, n, hi, lo) or a max (mx), so the counts of
    two sets of flights merge with :func:`merge_bucket_counts`.
    """
    if ROUTE_ARR in levels and AIRLINE_ARR in levels:
        raise ValueError("use ROUTE_ARR or AIRLINE_ARR, not both")
    c = F.col
    # Buckets get their own projection: each is read by several levels below, and inlining
    # the comparison tree into every use would bloat the generated code.
    f = facts.filter(since_any(starts[0])).withColumns({
        "_dep_b": bucket_index(c("dep_event_ts"), starts),
        "_arr_b": bucket_index(c("arr_event_ts"), starts),
    })
    dep_b, arr_b = c("_dep_b"), c("_arr_b")

    def side(level: str, key: Column, b: Column, prefix: str, with_max: bool) -> Column:
        us = c(f"{prefix}_delay_us")
        return F.struct(
            F.lit(level).alias("level"),
            key.cast("string").alias("key"),
            b.alias("b"),
            F.lit(1).cast("long").alias("rows"),
            c(f"{prefix}_eligible").cast("long").alias("elig"),
            c(f"{prefix}_on_time").cast("long").alias("ontime"),
            us.isNotNull().cast("long").alias("n"),
            split_high(us).alias("hi"),
            split_low(us).alias("lo"),
            (us if with_max else F.lit(None).cast("long")).alias("mx"),
        )

    f = f.withColumns({"dep_delay_us": c("departure_delay_us"), "arr_delay_us": c("arrival_delay_us")})
    sides = {
        ROUTE_DEP: side(ROUTE_DEP, c("route"), dep_b, "dep", False),
        ROUTE_ARR: side(ROUTE_ARR, c("route"), arr_b, "arr", True),
        HOUR_DEP: side(HOUR_DEP, c("dep_hour"), dep_b, "dep", False),
        AIRLINE_ARR: side(AIRLINE_ARR, F.lit(None).cast("string"), arr_b, "arr", True),
    }
    aggs = [F.sum(x).alias(x) for x in _SUMS] + [F.max("mx").alias("mx")]
    return (
        f.select("hub", "airline_iata", F.inline(F.array(*[sides[lv] for lv in levels])))
        .filter(c("b") > 0)
        .groupBy("hub", "airline_iata", "level", "key", "b")
        .agg(*aggs)
    )


def merge_bucket_counts(counts: DataFrame) -> DataFrame:
    """Combine bucket counts of several sets of flights (stacked rows) into one."""
    return counts.groupBy("hub", "airline_iata", "level", "key", "b").agg(
        *[F.sum(x).alias(x) for x in _SUMS], F.max("mx").alias("mx")
    )


def window_counts(stage1: DataFrame, pairs) -> DataFrame:
    """Stage 2: counters per (hub, calculated_at, window_type, airline_iata, level, key).

    A window of threshold index j holds the buckets above j, so its counters are suffix
    sums over the group's buckets. Each bucket row carries the suffix sums from itself
    upward and is emitted for the pairs whose index lies between the next lower present
    bucket and itself: one row per group and pair, no re-aggregation.
    """
    c = F.col
    by_bucket = Window.partitionBy("hub", "airline_iata", "level", "key").orderBy(c("b").desc())
    upward = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = stage1.select(
        "hub", "airline_iata", "level", "key", "b",
        *[F.sum(x).over(upward).alias(x) for x in _SUMS],
        F.max("mx").over(upward).alias("mx"),
        F.coalesce(F.lead("b").over(by_bucket), F.lit(0)).alias("b_below"),
    )
    # Pairs sorted by start index, so those with index in [b_below, b) are one slice;
    # before[j] is the number of pairs with index below j.
    ordered = sorted(pairs, key=lambda p: p[2])
    n_starts = max(p[2] for p in pairs) + 1
    before = [sum(1 for p in ordered if p[2] < j) for j in range(n_starts + 1)]
    pair_specs = F.array(*[
        F.struct(utc_instant(a).alias("calculated_at"), F.lit(name).alias("window_type"))
        for a, name, _ in ordered
    ])
    before_arr = F.array(*[F.lit(x) for x in before])
    lo = F.element_at(before_arr, F.least(c("b_below"), F.lit(n_starts)) + 1)
    hi = F.element_at(before_arr, F.least(c("b"), F.lit(n_starts)) + 1)
    return suffix.select(
        "hub", "airline_iata", "level", "key", *_SUMS, "mx",
        F.explode(F.slice(pair_specs, lo + 1, hi - lo)).alias("p"),
    ).select("hub", "p.calculated_at", "p.window_type", "airline_iata", "level", "key", *_SUMS, "mx")


def kpi_cube(
    facts: DataFrame,
    as_ofs: Iterable[str | datetime],
    windows=DEFAULT_WINDOWS,
    levels: Sequence[str] = ALL_LEVELS,
) -> DataFrame:
    """Per (hub, calculated_at, window_type, airline_iata, level, key): KPI counters.

    ``facts`` carries the columns of :func:`tarmac.operators.facts.with_derived` plus ``hub``.
    Counters: rows, elig (eligible), ontime, n (non-NULL delays), hi/lo (split exact
    microsecond delay sums), mx (largest delay, arrival levels only).
    """
    starts, pairs = _plan_windows(as_ofs, windows)
    return window_counts(bucket_counts(facts, starts, levels), pairs)


def slice_totals(cube: DataFrame) -> DataFrame:
    """Per (hub, calculated_at, window_type, airline_iata): departure-side counters (``d_*``,
    summed over routes) and arrival-side counters (``a_*``), plus ``worst``, the slice's
    largest arrival delay over all carriers.

    One conditional aggregation, so every airline-level metric reads the cube once.
    """
    dep = F.col("level") == ROUTE_DEP
    arr = F.col("level").isin(*ARRIVAL_LEVELS)
    aggs = [F.coalesce(F.sum(F.when(dep, F.col(x))), F.lit(0)).alias(f"d_{x}") for x in _SUMS]
    aggs += [F.coalesce(F.sum(F.when(arr, F.col(x))), F.lit(0)).alias(f"a_{x}") for x in _SUMS]
    aggs.append(F.max(F.when(arr, F.col("mx"))).alias("a_mx"))
    totals = cube.groupBy(*_KEYS).agg(*aggs)
    return totals.withColumn("worst", F.max("a_mx").over(Window.partitionBy(*_SLICE)))


def _metric(name: Column | str, value: Column) -> Column:
    name_col = F.lit(name) if isinstance(name, str) else name
    return F.struct(name_col.alias("metric_name"), value.alias("metric_value"))


def _rate_value(on: str, elig: str) -> Column:
    return round_ratio(F.col(on) * 100, F.col(elig), 2)


def _mean_value(prefix: str) -> Column:
    return mean_minutes_rounded(join_split(F.col(f"{prefix}_hi"), F.col(f"{prefix}_lo")), F.col(f"{prefix}_n"), 2)


def _metric_rows(df: DataFrame, metrics: list[Column]) -> DataFrame:
    return df.select(
        "hub", "airline_iata", "window_type", "calculated_at", F.inline(F.array(*metrics))
    ).filter(F.col("metric_value").isNotNull()).select(
        "hub", "airline_iata", "metric_name", "metric_value", "window_type", "calculated_at"
    )


def _airline_metric(kind: str) -> Column:
    return {
        OTD: _metric(OTD, _rate_value("d_ontime", "d_elig")),
        OTA: _metric(OTA, _rate_value("a_ontime", "a_elig")),
        AVG_DEP: _metric(AVG_DEP, _mean_value("d")),
        AVG_ARR: _metric(AVG_ARR, _mean_value("a")),
    }[kind]


def _detail_rows(cube: DataFrame, levels: dict[str, str]) -> DataFrame:
    """Rate rows of route or hour groups: ``levels`` maps a cube level to a metric prefix.

    A NULL route keeps its row with a NULL metric name.
    """
    name = None
    for level, prefix in levels.items():
        cond = F.col("level") == level
        expr = F.concat(F.lit(prefix), F.col("key"))
        name = F.when(cond, expr) if name is None else name.when(cond, expr)
    value = F.when(F.col("level").isin(list(levels)), _rate_value("ontime", "elig"))
    return cube.select(
        "hub", "airline_iata", name.alias("metric_name"), value.alias("metric_value"), "window_type", "calculated_at"
    ).filter(F.col("metric_value").isNotNull())


def otd_airline_rows(cube: DataFrame) -> DataFrame:
    return _metric_rows(slice_totals(cube), [_airline_metric(OTD)])


def otd_route_rows(cube: DataFrame) -> DataFrame:
    return _detail_rows(cube, {ROUTE_DEP: OTD + ROUTE_SUFFIX})


def otd_hour_rows(cube: DataFrame) -> DataFrame:
    return _detail_rows(cube, {HOUR_DEP: OTD + HOUR_SUFFIX})


def ota_airline_rows(cube: DataFrame) -> DataFrame:
    return _metric_rows(slice_totals(cube), [_airline_metric(OTA)])


def ota_route_rows(cube: DataFrame) -> DataFrame:
    return _detail_rows(cube, {ROUTE_ARR: OTA + ROUTE_SUFFIX})


def avg_departure_rows(cube: DataFrame) -> DataFrame:
    return _metric_rows(slice_totals(cube), [_airline_metric(AVG_DEP)])


def avg_arrival_rows(cube: DataFrame) -> DataFrame:
    return _metric_rows(slice_totals(cube), [_airline_metric(AVG_ARR)])


def max_arrival_delay(cube: DataFrame) -> DataFrame:
    """Per (hub, calculated_at, window_type) with an arrival delay: max_delay, at least 1."""
    totals = slice_totals(cube)
    return (
        totals.groupBy(*_SLICE).agg(F.max("a_mx").alias("mx"))
        .filter(F.col("mx").isNotNull())
        .select(*_SLICE, F.greatest(F.col("mx") / float(MICROS_PER_MINUTE), F.lit(1.0)).alias("max_delay"))
    )


def _scored(totals: DataFrame, min_flights: int) -> DataFrame:
    """Totals with score columns; ``scored`` marks airlines that get a score and rank."""
    s = F.col
    arr_sum = join_split(s("a_hi"), s("a_lo"))
    is_scored = (s("a_rows") >= min_flights) & (s("d_rows") > 0) & s("worst").isNotNull()
    scored = totals.withColumns({
        "scored": is_scored,
        "flight_count": s("a_rows"),
        "on_time_arr_pct": _rate_value("a_ontime", "a_elig"),
        "on_time_dep_pct": _rate_value("d_ontime", "d_elig"),
        "avg_arr_delay_min": _mean_value("a"),
        "composite_score": F.when(is_scored, composite_score(
            s("a_ontime"), s("a_elig"), s("d_ontime"), s("d_elig"), arr_sum, s("a_n"), s("worst")
        )),
    })
    # Unscored rows sort last, so they never change the rank of a scored airline.
    w = Window.partitionBy(*_SLICE).orderBy(s("scored").desc(), s("composite_score").desc_nulls_last())
    return scored.withColumn("airline_rank", F.when(s("scored"), F.rank().over(w).cast("int")))


def composite_scores(cube: DataFrame, min_flights: int = MIN_SCORED_FLIGHTS) -> DataFrame:
    """Scored airlines per slice: flight_count, rounded rates and mean, composite_score.

    An airline is scored when it has rows under both anchors, at least ``min_flights``
    rows under the arrival anchor, and its window has some arrival delay. Airlines below
    the minimum still set the window's worst delay.
    """
    return _scored(slice_totals(cube), min_flights).filter(F.col("scored")).select(
        *_KEYS, "flight_count", "on_time_arr_pct", "on_time_dep_pct", "avg_arr_delay_min", "composite_score",
    )


def rank_airlines(scores: DataFrame) -> DataFrame:
    """Rank within each slice on the rounded score: ties share a rank and leave a gap."""
    w = Window.partitionBy(*_SLICE).orderBy(F.col("composite_score").desc_nulls_last())
    return scores.select(*_KEYS, "composite_score", F.rank().over(w).cast("int").alias("airline_rank"))


def unified_rows(cube: DataFrame, min_flights: int = MIN_SCORED_FLIGHTS) -> DataFrame:
    """Every KPI row (with ``hub``): OTD by airline, route and hour, OTA, both mean delays,
    composite score and rank. Rows with a NULL value are left out.

    Airline-level rows come from one pass over the slice totals and route/hour rows from
    one pass over the cube, so the cube's aggregation is computed once and shared.
    """
    airline = _metric_rows(_scored(slice_totals(cube), min_flights), [
        _airline_metric(OTD), _airline_metric(OTA), _airline_metric(AVG_DEP), _airline_metric(AVG_ARR),
        _metric(SCORE, F.col("composite_score")), _metric(RANK, F.col("airline_rank").cast("double")),
    ])
    detail = _detail_rows(cube, {ROUTE_DEP: OTD + ROUTE_SUFFIX, HOUR_DEP: OTD + HOUR_SUFFIX})
    return airline.unionByName(detail)


def ranking_report_rows(cube: DataFrame, min_flights: int = MIN_SCORED_FLIGHTS) -> DataFrame:
    """Five rows per scored airline: score, rank, OTA and OTD (NULL kept), mean arrival
    delay (left out when NULL)."""
    scored = _scored(slice_totals(cube), min_flights).filter(F.col("scored"))
    rows = scored.select(
        "hub", "airline_iata", "window_type", "calculated_at",
        F.inline(F.array(
            _metric(SCORE, F.col("composite_score")),
            _metric(RANK, F.col("airline_rank").cast("double")),
            _metric(OTA, F.col("on_time_arr_pct")),
            _metric(OTD, F.col("on_time_dep_pct")),
            _metric(AVG_ARR, F.col("avg_arr_delay_min")),
        )),
    )
    return rows.filter((F.col("metric_name") != AVG_ARR) | F.col("metric_value").isNotNull()).select(
        "hub", *METRIC_COLUMNS
    )
