"""Reports over flights and KPIs: airports compared, causes of lateness, daily trends, corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.literals import ntz, to_datetime
from tarmac.functions.numeric import MICROS_PER_MINUTE, join_split, mean_minutes_rounded, round_ratio, split_high, split_low
from tarmac.operators.kpis import bucket_index, window_plan
from tarmac.schemas import DEFAULT_WINDOWS, ON_TIME_THRESHOLD_MIN, OTA, SCORE

c = F.col
_LATE_MICROS = ON_TIME_THRESHOLD_MIN * MICROS_PER_MINUTE


def compare_hubs(facts: DataFrame, as_of: str | datetime, windows=DEFAULT_WINDOWS) -> DataFrame:
    """On-time rates and mean delays of every hub and window, over all carriers.

    ``facts`` holds each flight once per hub (:func:`tarmac.operators.facts.all_hub_facts`).
    Flights are first counted per hub and combination of window starts passed, a few rows
    per hub however busy it is; the windows are sums over those. A hub without flights in a
    window has a row with zero counts and NULL rates.
    """
    starts, pairs = window_plan([as_of], windows)
    sums = {}
    for side, eligible, on_time, delay in (
        ("dep", "dep_eligible", "dep_on_time", "departure_delay_us"),
        ("arr", "arr_eligible", "arr_on_time", "arrival_delay_us"),
    ):
        sums |= {
            f"{side}_elig": F.count_if(c(eligible)), f"{side}_ontime": F.count_if(c(on_time)), f"{side}_n": F.count(delay),
            f"{side}_hi": F.sum(split_high(c(delay))), f"{side}_lo": F.sum(split_low(c(delay))),
        }
    counts = facts.withColumns({
        "dep_b": bucket_index(c("dep_event_ts"), starts), "arr_b": bucket_index(c("arr_event_ts"), starts),
    }).groupBy("hub", "dep_b", "arr_b").agg(*[total.alias(name) for name, total in sums.items()])
    every = F.inline(F.array(*[F.struct(F.lit(name).alias("window_type"), F.lit(i).alias("start")) for _, name, i in pairs]))
    within = lambda name: F.coalesce(F.sum(F.when(c(f"{name[:3]}_b") > c("start"), c(name))), F.lit(0).cast("long"))
    t = counts.select("*", every).groupBy("hub", "window_type").agg(*[within(name).alias(name) for name in sums])
    mean = lambda side: mean_minutes_rounded(join_split(c(f"{side}_hi"), c(f"{side}_lo")), c(f"{side}_n"), 2)
    return t.select(
        "hub", "window_type", c("dep_elig").alias("departures"), c("arr_elig").alias("arrivals"),
        round_ratio(c("dep_ontime") * 100, c("dep_elig"), 2).alias("otd_pct"),
        round_ratio(c("arr_ontime") * 100, c("arr_elig"), 2).alias("ota_pct"),
        mean("dep").alias("avg_departure_delay_min"), mean("arr").alias("avg_arrival_delay_min"),
    )


def delay_causes(facts: DataFrame, as_of: str | datetime, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Late arrivals per window and carrier, by whether the flight had already left late.

    ``facts`` are :func:`tarmac.operators.facts.hub_facts`. Carriers without late arrivals
    in a window have no row there.
    """
    as_of = to_datetime(as_of)
    specs = F.array(*[F.struct(F.lit(name).alias("window_type"), ntz(as_of - length).alias("start")) for name, length in windows])
    # Eligible arrivals have an actual time, which is their event time and can be pushed to the scan.
    late = facts.where(
        (c("actual_arrival") >= ntz(min(as_of - length for _, length in windows)))
        & c("arr_eligible") & (c("arrival_delay_us") > _LATE_MICROS)
    )
    left = c("departure_delay_us")
    counts = (
        late.select("airline_iata", "actual_arrival", left, F.inline(specs)).where("actual_arrival >= start")
        .groupBy("window_type", "airline_iata")
        .agg(
            F.count("*").alias("late_arrivals"),
            F.count_if(left > _LATE_MICROS).alias("late_at_departure"),
            F.count_if(left <= _LATE_MICROS).alias("delayed_en_route"),
            F.count_if(left.isNull()).alias("departure_unknown"),
        )
    )
    share = lambda name: round_ratio(c(name) * 100, c("late_arrivals"), 2).alias(f"{name}_pct")
    return counts.select("*", share("late_at_departure"), share("delayed_en_route"))


def airline_trend(metrics: DataFrame, facts: DataFrame, hour: int) -> DataFrame:
    """A carrier's 24h on-time arrival rate and score day by day, beside the day taken alone.

    ``metrics`` are KPI rows of one snapshot a day, taken at ``hour`` o'clock UTC. Their
    windows have no upper bound; ``day_arrivals`` and ``day_on_time_pct`` count only the 24
    hours before the snapshot.
    """
    value = lambda name: F.max(F.when(c("metric_name") == name, c("metric_value")))
    published = (
        metrics.where((c("window_type") == "24h") & c("metric_name").isin(OTA, SCORE))
        .groupBy("airline_iata", F.to_date("calculated_at").alias("day"))
        .agg(value(OTA).alias(OTA), value(SCORE).alias("composite_score"))
    )
    day = F.to_date(c("arr_event_ts") + F.expr(f"INTERVAL {24 - hour} HOURS"))
    alone = facts.where("arr_eligible").groupBy("airline_iata", day.alias("day")).agg(
        F.count("*").alias("day_arrivals"), F.count_if("arr_on_time").alias("on_time")
    )
    return published.join(alone, ["airline_iata", "day"], "left").select(
        "airline_iata", "day", OTA, "composite_score",
        F.coalesce("day_arrivals", F.lit(0).cast("long")).alias("day_arrivals"),
        round_ratio(c("on_time") * 100, c("day_arrivals"), 2).alias("day_on_time_pct"),
    )


def metric_changes(first: DataFrame, corrected: DataFrame) -> DataFrame:
    """Two sets of KPI rows side by side, with the change; a row that one set lacks is NULL there."""
    keys = ["window_type", "airline_iata", "metric_name"]
    side = lambda metrics, a, b: metrics.select(*keys, a.cast("double").alias("first_value"), b.cast("double").alias("corrected_value"))
    both = side(first, c("metric_value"), F.lit(None)).unionByName(side(corrected, F.lit(None), c("metric_value")))
    return both.groupBy(*keys).agg(
        F.max("first_value").alias("first_value"), F.max("corrected_value").alias("corrected_value")
    ).withColumn("change", F.round(c("corrected_value") - c("first_value"), 2))
