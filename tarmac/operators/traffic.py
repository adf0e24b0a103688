"""Flights against one another: connections over the hub, and how many are in the air at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import round_ratio

c = F.col
CANCELLED = "cancelled"
#: Minutes between a planned arrival and the departure that passengers can change to.
CONNECTION_MIN, CONNECTION_MAX = 45, 180
_MICROS_PER_HOUR = 3_600_000_000
#: Ranges of departures that are counted together; bounds the memory of a task.
_RANGES_AT_ONCE = 1_000_000


def _micros(time: str):
    return F.unix_micros(c(time).cast("timestamp"))


def _count_less(values: np.ndarray, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """How many of ``values[first:last]`` are less than ``bound``, for many ranges at once.

    ``values`` are ranks from 0. They are split by one binary digit after another, highest first; each
    step follows a range into the half that still has to be compared and counts what is surely less.
    """
    found = np.zeros(len(first), np.int64)
    for digit in reversed(range(len(values).bit_length())):
        high = (values >> digit & 1).astype(bool)
        low_before = np.append(0, np.cumsum(~high))
        low_first, low_last = low_before[first], low_before[last]
        above = (bound >> digit & 1).astype(bool)
        found += np.where(above, low_last - low_first, 0)
        first = np.where(above, first - low_first + low_before[-1], low_first)
        last = np.where(above, last - low_last + low_before[-1], low_last)
        values = np.concatenate([values[~high], values[high]])
    return found


def count_connections(inbound: pd.DataFrame, onward: pd.DataFrame, shortest: int, longest: int) -> pd.DataFrame:
    """Rows (origin, destination, planned, judged, missed) of one carrier's flights, times in microseconds.

    Departures are sorted by destination and time, so those that an arrival connects to are a range for each
    destination. Ranges are counted, never listed: work grows with flights, not with pairs of them.
    """
    origin, origins = pd.factorize(inbound["origin"])
    destination, destinations = pd.factorize(onward["destination"])
    order = np.lexsort((onward["leaves"], destination))
    onward, destination = onward.iloc[order], destination[order]
    leaves = onward["leaves"].to_numpy()
    start, span = leaves.min(), leaves.max() - leaves.min() + 2
    place = destination * span + leaves - start
    runs, known = onward["runs"].to_numpy(), (onward["runs"] & onward["known"]).to_numpy()
    runs_before, known_before = (np.append(0, np.cumsum(x)) for x in (runs, known))
    left = onward["left"].to_numpy()[known]
    rank = np.empty(len(left), np.int64)
    rank[np.argsort(left, kind="stable")] = np.arange(len(left))
    left.sort()

    n = len(destinations)
    totals = np.zeros((3, len(origins) * n), np.int64)
    for at in range(0, len(inbound), max(1, _RANGES_AT_ONCE // n)):
        part = slice(at, at + max(1, _RANGES_AT_ONCE // n))
        due, landed = (inbound[x].to_numpy()[part] for x in ("due", "landed"))
        edge = lambda time: np.searchsorted(place, (np.arange(n) * span + np.clip(time - start, 0, span - 1)[:, None]).ravel())
        first, last = edge(due + shortest), edge(due + longest + 1)
        in_runs, in_known = (np.repeat(x.to_numpy()[part], n) for x in (inbound["runs"], inbound["runs"] & inbound["known"]))
        planned = last - first
        cancelled = planned - np.where(in_runs, runs_before[last] - runs_before[first], 0)
        first, last = (np.where(in_known, known_before[x], 0) for x in (first, last))
        late = _count_less(rank, first, last, np.repeat(np.searchsorted(left, landed + shortest), n))
        pair = (origin[part][:, None] * n + np.arange(n)).ravel()
        for total, x in zip(totals, (planned, cancelled + last - first, cancelled + late)):
            total += np.bincount(pair, x, len(total)).astype(np.int64)
    found = pd.DataFrame({
        "origin": np.repeat(origins, n), "destination": np.tile(destinations, len(origins)),
        **dict(zip(("planned", "judged", "missed"), totals)),
    })
    return found[(found["planned"] > 0) & (found["origin"] != found["destination"])]


def missed_connections(facts: DataFrame, hub: str, shortest: int = CONNECTION_MIN, longest: int = CONNECTION_MAX) -> DataFrame:
    """Planned, judged and missed connections per carrier, origin and destination.

    A connection is an arrival at the hub and a departure of the same carrier ``shortest`` to
    ``longest`` minutes after its scheduled arrival. Their number grows with the square of the flights,
    so they are counted without being formed (:func:`count_connections`), for each carrier and week of
    departure apart. An arrival at the end of a week also counts for the next one.
    """
    minute = 60_000_000
    week = lambda time: F.floor(time / (7 * 24 * _MICROS_PER_HOUR))
    runs = ~F.coalesce(c("flight_status") == CANCELLED, F.lit(False))
    due, leaves = _micros("scheduled_arrival"), _micros("scheduled_departure")
    actual = lambda time, name: (F.coalesce(_micros(time), F.lit(0)).alias(name), c(time).isNotNull().alias("known"))
    flights = facts.where(c("airline_iata").isNotNull())
    inbound = flights.where((c("arr_iata") == hub) & c("dep_iata").isNotNull() & c("scheduled_arrival").isNotNull()).select(
        "airline_iata", c("dep_iata").alias("origin"), due.alias("due"), *actual("actual_arrival", "landed"), runs.alias("runs"),
        F.explode(F.sequence(week(due + shortest * minute), week(due + longest * minute))).alias("week"),
    )
    onward = flights.where((c("dep_iata") == hub) & c("arr_iata").isNotNull()).select(
        "airline_iata", c("arr_iata").alias("destination"), leaves.alias("leaves"), *actual("actual_departure", "left"), runs.alias("runs"),
        week(leaves).alias("week"),
    )

    def count(key: tuple, arrivals: pd.DataFrame, departures: pd.DataFrame) -> pd.DataFrame:
        if arrivals.empty or departures.empty:
            return pd.DataFrame(columns=["airline_iata", "origin", "destination", "planned", "judged", "missed"])
        found = count_connections(arrivals, departures, shortest * minute, longest * minute)
        found.insert(0, "airline_iata", key[0])
        return found

    per_week = inbound.groupBy("airline_iata", "week").cogroup(onward.groupBy("airline_iata", "week")).applyInPandas(
        count, "airline_iata string, origin string, destination string, planned long, judged long, missed long"
    )
    return (
        per_week.groupBy("airline_iata", "origin", "destination")
        .agg(*[F.sum(name).alias(name) for name in ("planned", "judged", "missed")])
        .withColumn("missed_pct", round_ratio(c("missed") * 100, c("judged"), 2))
    )


def airborne_by_hour(facts: DataFrame) -> DataFrame:
    """Per clock hour with a flight in the air: the most at one instant, when, and the mean.

    A flight counts from its departure event until just before its arrival event. Flights are
    cut at midnight, so the running number of flights in the air starts anew each day and
    days are worked on side by side. A day has a few thousand events at a busy airport.
    """
    start, end = c("dep_event_ts"), c("arr_event_ts")
    flying = facts.where((end > start) & ~F.coalesce(c("flight_status") == CANCELLED, F.lit(False)))
    last = F.to_date(end - F.expr("INTERVAL 0.000001 SECOND"))
    days = flying.select(_micros("dep_event_ts").alias("start"), _micros("arr_event_ts").alias("end"), F.explode(F.sequence(F.to_date(start), last)).alias("day"))
    midnight = F.unix_micros(c("day").cast("timestamp"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    # The end of a part at midnight is left out: the next day starts from nothing.
    changes = days.select("day", F.inline(F.array(
        change(F.greatest("start", midnight), 1), change(c("end"), -1),
    ))).where(c("at") < midnight + 24 * _MICROS_PER_HOUR)
    hours = days.select("day").distinct().select("day", F.inline(F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda h: change(midnight + h.cast("long") * _MICROS_PER_HOUR, 0)
    )))
    instants = changes.unionByName(hours).groupBy("day", "at").agg(F.sum("change").alias("change"))
    in_day = Window.partitionBy("day").orderBy("at")
    until = F.coalesce(F.lead("at").over(in_day), midnight + 24 * _MICROS_PER_HOUR)
    flights = instants.withColumns({"flights": F.sum("change").over(in_day), "lasts": until - c("at")})
    most = F.max(F.struct("flights", (-c("at")).alias("earliest")))
    per_hour = flights.groupBy(F.floor(c("at") / _MICROS_PER_HOUR).alias("hour")).agg(
        most.alias("most"), F.sum(c("flights") * c("lasts")).alias("time"),
    )
    moment = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return per_hour.where("most.flights > 0").select(
        moment(c("hour") * _MICROS_PER_HOUR).alias("hour"), c("most.flights").alias("peak_flights"),
        moment(-c("most.earliest")).alias("peak_at"), (c("time") / _MICROS_PER_HOUR).alias("mean_flights"),
    )
