"""Punctuality over a carrier's whole record, and of those who really operate a flight."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.kpi import airline_code
from tarmac.functions.numeric import round_ratio
from tarmac.operators.facts import with_derived
from tarmac.operators.ingest import NATURAL_KEY, ORDER_FIELDS, cleaned, rejection_reason
from tarmac.sources.pages import direction_order

c = F.col
#: What one more period must gain in log-likelihood.
PERIOD_COST = 10.0
#: Totals this close count as equal.
_TIE = 1e-6


def steady_periods(flights: np.ndarray, on_time: np.ndarray) -> list[int]:
    """First positions of the periods into which a series of daily counts falls.

    The cut has the highest total of log-likelihood less PERIOD_COST per period; among equal
    ones the fewest periods, then the earliest first days. ``ahead[i]`` is the best total of the days
    from i on in one period more than before, so periods are added only until the best total is reached.
    """
    n = len(flights)
    all_flights, all_on_time = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (flights, on_time))

    def scores(start: int) -> np.ndarray:
        """Of the periods from ``start`` to each later end."""
        m, k = all_flights[start + 1 :] - all_flights[start], all_on_time[start + 1 :] - all_on_time[start]
        part = lambda x: x * np.log(np.where(x > 0, x, 1) / m)
        return part(k) + part(m - k) - PERIOD_COST

    best = np.zeros(n + 1)
    for start in reversed(range(n)):
        best[start] = (scores(start) + best[start + 1 :]).max()
    layers = [np.append(np.full(n, -np.inf), 0.0)]
    while layers[-1][0] < best[0] - _TIE:
        last = layers[-1]
        layers.append(np.array([(scores(start) + last[start + 1 :]).max() for start in range(n)] + [-np.inf]))
    starts, total = [0], 0.0
    for rest in layers[-2:0:-1]:
        gained = total + scores(starts[-1])
        end = int(np.argmax(gained + rest[starts[-1] + 1 :] >= best[0] - _TIE))
        total = gained[end]
        starts.append(starts[-1] + 1 + end)
    return starts


def punctuality_periods(facts: DataFrame) -> DataFrame:
    """Per carrier, the periods of steady on-time arrival, with their days, arrivals and rate.

    ``facts`` are :func:`tarmac.operators.facts.hub_facts`. They are counted by carrier and day
    first; a carrier's days, a few thousand at most, are then cut in one place.
    """
    daily = facts.where("arr_eligible").groupBy("airline_iata", F.to_date("scheduled_departure").alias("day")).agg(
        F.count("*").alias("arrivals"), F.count_if("arr_on_time").alias("on_time")
    )

    def numbered(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = steady_periods(days["arrivals"].to_numpy(), days["on_time"].to_numpy())
        return days.assign(period=np.searchsorted(starts, np.arange(len(days)), "right"))

    cut = daily.groupBy("airline_iata").applyInPandas(numbered, "airline_iata string, day date, arrivals long, on_time long, period long")
    return cut.groupBy("airline_iata", "period").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("arrivals").alias("arrivals"), F.sum("on_time").alias("on_time"),
    ).select("airline_iata", "period", "first_day", "last_day", "arrivals", round_ratio(c("on_time") * 100, c("arrivals"), 2).alias("on_time_pct"))


def operator_punctuality(records: DataFrame, hub: str) -> DataFrame:
    """Per carrier that operates flights: listings, flights, arrivals and their on-time rate.

    ``records`` are merged feed records. A flight that partners sell under their own codes names its
    operating flight; all listings of one are one flight, which stands as in the latest record.
    """
    own = F.upper(F.coalesce("operating_iata", "flight_iata"))
    kept = cleaned(records).where(rejection_reason(hub).isNull()).withColumns({"operating": own, "dir_order": direction_order(c("direction"))})
    # One row per listing first, so a flight with many records or partners is no large group.
    order = F.struct(*ORDER_FIELDS, "flight_status", "actual_departure", "scheduled_arrival", "actual_arrival")
    listings = kept.groupBy("operating", "scheduled_departure", "flight_iata").agg(F.max(order).alias("latest"))
    flights = listings.groupBy("operating", "scheduled_departure").agg(F.max("latest").alias("latest"))
    derived = with_derived(flights.select(
        c("operating").alias("flight_iata"), "scheduled_departure", F.lit(hub).alias("dep_iata"), F.lit(None).cast("string").alias("arr_iata"),
        *[c("latest")[name].alias(name) for name in ("flight_status", "actual_departure", "scheduled_arrival", "actual_arrival")],
    ))
    operated = derived.groupBy(c("airline_iata").alias("operator")).agg(
        F.count("*").alias("operated_flights"), F.count_if("arr_eligible").alias("arrivals"), F.count_if("arr_on_time").alias("on_time"),
    )
    # A listing whose records disagree on the operating flight still counts once.
    listed = listings.select(airline_code(c("operating")).alias("operator"), *NATURAL_KEY).distinct().groupBy("operator").agg(F.count("*").alias("listed_flights"))
    return operated.join(listed, "operator").select(
        "operator", "listed_flights", "operated_flights", "arrivals", round_ratio(c("on_time") * 100, c("arrivals"), 2).alias("on_time_arrival_pct")
    )
