"""The KPI definitions, written once as column expressions over flight facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.numeric import MICROS_PER_MINUTE, round_double
from tarmac.schemas import ON_TIME_THRESHOLD_MIN

_ON_TIME_MICROS = ON_TIME_THRESHOLD_MIN * MICROS_PER_MINUTE


def airline_code(flight_iata: Column) -> Column:
    """Leading run of two or three ASCII capitals, else the first two characters."""
    return F.coalesce(F.regexp_substr(flight_iata, F.lit("^[A-Z]{2,3}")), F.substring(flight_iata, 1, 2))


def normalized_status(status: Column) -> Column:
    """landed -> ARRIVED; active, diverted -> DEPARTED; NULL -> UNKNOWN; else upper case."""
    return (
        F.when(status == "landed", F.lit("ARRIVED"))
        .when(status.isin("active", "diverted"), F.lit("DEPARTED"))
        .when(status.isNull(), F.lit("UNKNOWN"))
        .otherwise(F.upper(status))
    )


def delay_micros(scheduled: str, actual: str) -> Column:
    """Actual minus scheduled, in signed microseconds; NULL if either is NULL."""
    return F.expr(f"timestampdiff(MICROSECOND, {scheduled}, {actual})")


def departure_eligible(actual_departure: Column, ops_status: Column) -> Column:
    return actual_departure.isNotNull() & ops_status.isin("DEPARTED", "ARRIVED")


def arrival_eligible(actual_arrival: Column, ops_status: Column) -> Column:
    return actual_arrival.isNotNull() & (ops_status == "ARRIVED")


def on_time(eligible: Column, delay_us: Column) -> Column:
    """Eligible and at most 15 minutes late; a NULL delay is never on time."""
    return eligible & F.coalesce(delay_us <= _ON_TIME_MICROS, F.lit(False))


def composite_score(
    arr_on_time: Column, arr_eligible: Column,
    dep_on_time: Column, dep_eligible: Column,
    arr_delay_sum_us: Column, arr_delay_n: Column,
    max_delay_us: Column,
) -> Column:
    """0.4 OTA + 0.3 OTD + 0.3 (100 - 100 m / M), NULL parts as 0, rounded once to 2 places.

    OTA and OTD are percentages, m the mean arrival delay and M the window's worst arrival
    delay (at least one minute; one minute when there is none). The score is not capped.
    """
    ota = F.when(arr_eligible > 0, (arr_on_time.cast("double") * 100.0) / arr_eligible.cast("double"))
    otd = F.when(dep_eligible > 0, (dep_on_time.cast("double") * 100.0) / dep_eligible.cast("double"))
    mean = F.when(
        arr_delay_n > 0,
        arr_delay_sum_us.cast("double") / (arr_delay_n.cast("double") * float(MICROS_PER_MINUTE)),
    )
    worst = F.greatest(
        F.coalesce(max_delay_us.cast("double") / float(MICROS_PER_MINUTE), F.lit(1.0)), F.lit(1.0)
    )
    raw = (
        F.lit(0.4) * F.coalesce(ota, F.lit(0.0))
        + F.lit(0.3) * F.coalesce(otd, F.lit(0.0))
        + F.lit(0.3) * (F.lit(100.0) - F.lit(100.0) * F.coalesce(mean, F.lit(0.0)) / worst)
    )
    return round_double(raw, 2)
