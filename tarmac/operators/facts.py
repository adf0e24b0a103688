"""Flight facts: the hub's flights with derived carrier, route, status, delays and anchors.

Three time anchors drive every KPI: the departure event (actual, else scheduled departure),
the arrival event (actual, else scheduled arrival), and for the dashboard the later of the
two. Windows are trailing look-backs with an inclusive start and no upper bound.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.kpi import (
    airline_code,
    arrival_eligible,
    delay_micros,
    departure_eligible,
    normalized_status,
    on_time,
)
from tarmac.functions.literals import ntz, to_datetime
from tarmac.functions.numeric import MICROS_PER_MINUTE
from tarmac.schemas import ALL_AIRLINES, DEFAULT_WINDOWS

FACT_COLUMNS = [
    "id", "flight_iata", "airline_iata", "airline_name", "dep_iata", "arr_iata", "route",
    "dep_hour", "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
    "flight_status", "ops_status_normalized", "departure_delay_min", "arrival_delay_min",
    "dep_event_ts", "arr_event_ts", "ingestion_time",
]


def touches_hub(hub: str | Column) -> Column:
    hub_col = hub if isinstance(hub, Column) else F.lit(hub)
    return (F.col("dep_iata") == hub_col) | (F.col("arr_iata") == hub_col)


def with_derived(flights: DataFrame) -> DataFrame:
    """Add the derived columns (and internal microsecond delays and eligibility flags)."""
    c = F.col
    ops = normalized_status(c("flight_status"))
    dep_us = delay_micros("scheduled_departure", "actual_departure")
    arr_us = delay_micros("scheduled_arrival", "actual_arrival")
    return flights.withColumns({
        "airline_iata": airline_code(c("flight_iata")),
        "route": F.concat(c("dep_iata"), F.lit("-"), c("arr_iata")),
        "dep_hour": F.hour(c("scheduled_departure")),
        "ops_status_normalized": ops,
        "departure_delay_us": dep_us,
        "arrival_delay_us": arr_us,
        "departure_delay_min": dep_us / float(MICROS_PER_MINUTE),
        "arrival_delay_min": arr_us / float(MICROS_PER_MINUTE),
        "dep_event_ts": F.coalesce(c("actual_departure"), c("scheduled_departure")),
        "arr_event_ts": F.coalesce(c("actual_arrival"), c("scheduled_arrival")),
    }).withColumns({
        "dep_eligible": departure_eligible(c("actual_departure"), c("ops_status_normalized")),
        "arr_eligible": arrival_eligible(c("actual_arrival"), c("ops_status_normalized")),
    }).withColumns({
        "dep_on_time": on_time(c("dep_eligible"), c("departure_delay_us")),
        "arr_on_time": on_time(c("arr_eligible"), c("arrival_delay_us")),
    })


def flight_facts(flights: DataFrame, hub: str) -> DataFrame:
    """Hub flights (either end equals ``hub`` exactly) with the derived columns."""
    return with_derived(flights.filter(touches_hub(hub))).select(*FACT_COLUMNS)


def hub_facts(flights: DataFrame, hub: str) -> DataFrame:
    """Like :func:`flight_facts`, keeping the internal columns the KPI jobs use."""
    return with_derived(flights.filter(touches_hub(hub))).withColumn("hub", F.lit(hub))


def all_hub_facts(flights: DataFrame) -> DataFrame:
    """Every flight once for each distinct airport at its ends, that airport as ``hub``."""
    dep, arr = F.col("dep_iata"), F.col("arr_iata")
    ends = F.when(dep.eqNullSafe(arr), F.array(dep)).otherwise(F.array(dep, arr))
    return with_derived(flights).withColumn("hub", F.explode(ends)).filter(F.col("hub").isNotNull())


def since_any(start: datetime) -> Column:
    """True for rows some anchor of which may be at or after ``start``.

    The anchors are coalesces of raw columns, which Parquet cannot filter on; this
    disjunction over the raw columns is implied by them and is pushed to the scan.
    """
    s = ntz(start)
    return (
        (F.col("actual_departure") >= s) | (F.col("scheduled_departure") >= s)
        | (F.col("actual_arrival") >= s) | (F.col("scheduled_arrival") >= s)
    )


def trailing_windows(
    facts: DataFrame, as_of: str | datetime, windows=DEFAULT_WINDOWS, anchor: str = "dep_event_ts",
) -> DataFrame:
    """One row per flight and window whose start is at or before the anchor (no upper bound)."""
    as_of = to_datetime(as_of)
    specs = F.array(*[
        F.struct(F.lit(name).alias("window_type"), ntz(as_of - length).alias("window_start"))
        for name, length in windows
    ])
    # A departure anchor at or after the earliest start implies one of its raw columns is,
    # and that disjunction is pushed to the scan.
    earliest = ntz(min(as_of - length for _, length in windows))
    if anchor == "dep_event_ts":
        facts = facts.filter((F.col("actual_departure") >= earliest) | (F.col("scheduled_departure") >= earliest))
    return (
        facts.select("id", anchor, F.explode(specs).alias("w"))
        .filter(F.col("w.window_start") <= F.col(anchor))
        .select("id", "w.window_type", "w.window_start", anchor)
    )


def window_length(window: str, windows=DEFAULT_WINDOWS) -> timedelta:
    for name, length in windows:
        if name == window:
            return length
    raise ValueError(f"unknown window {window!r}; expected one of {[n for n, _ in windows]}")


def scope(
    facts: DataFrame, as_of: str | datetime, window: str, airline: str | None = None,
    windows=DEFAULT_WINDOWS,
) -> DataFrame:
    """Dashboard scope: the later of the two event times is in the window; optional carrier.

    NULL, empty or 'All Airlines' means every carrier.
    """
    start = to_datetime(as_of) - window_length(window, windows)
    later = F.greatest(F.col("dep_event_ts"), F.col("arr_event_ts"))
    out = facts.filter(since_any(start) & (later >= ntz(start)))
    if airline not in (None, "", ALL_AIRLINES):
        out = out.filter(F.col("airline_iata") == airline)
    return out
