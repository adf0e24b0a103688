"""Dashboard queries over a scoped set of flight facts (see :func:`facts.scope`).

Every function takes the scoped facts (flight facts with the internal delay and
eligibility columns of :func:`facts.with_derived`) and returns a small DataFrame.
Positions break ties by airline code, route or flight key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.kpi import composite_score
from tarmac.functions.numeric import (
    join_split,
    mean_minutes,
    mean_minutes_rounded,
    round_ratio,
    split_high,
    split_low,
)
from tarmac.schemas import ALL_AIRLINES, MIN_SCORED_FLIGHTS

c = F.col


def _delay_sums(prefix: str) -> list[Column]:
    us = c(f"{prefix}_delay_us")
    return [
        F.count(us).alias(f"{prefix}_n"),
        F.sum(split_high(us)).alias(f"{prefix}_hi"),
        F.sum(split_low(us)).alias(f"{prefix}_lo"),
    ]


def overview(scoped: DataFrame) -> DataFrame:
    """One unrounded row: total flights, OTA %, mean arrival delay, cancellation %.

    Empty scope gives 0, NULL, NULL, 0.0.
    """
    agg = scoped.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(c("arr_eligible")).alias("elig"),
        F.count_if(c("arr_on_time")).alias("ontime"),
        F.count_if(c("flight_status") == "cancelled").alias("cancelled"),
        *_delay_sums("arrival"),
    )
    return agg.select(
        "total_flights",
        F.when(c("elig") > 0, c("ontime").cast("double") * 100.0 / c("elig").cast("double")).alias("ota_pct"),
        mean_minutes(join_split(c("arrival_hi"), c("arrival_lo")), c("arrival_n")).alias("avg_arrival_delay_min"),
        F.when(c("total_flights") > 0, c("cancelled").cast("double") * 100.0 / c("total_flights").cast("double"))
        .otherwise(F.lit(0.0)).alias("cancellation_rate_pct"),
    )


def _sort_order(sort_by: str) -> list[Column]:
    leading = {"rank": [], "ota": ["ota_pct"], "flights": ["flights"], "score": ["score"]}
    if sort_by not in leading:
        raise ValueError(f"sort_by must be one of {sorted(leading)}")
    return [c(x).desc_nulls_last() for x in leading[sort_by]] + [c("position").asc()]


def leaderboard(scoped: DataFrame, min_flights: int = MIN_SCORED_FLIGHTS, sort_by: str = "rank") -> DataFrame:
    """Per carrier: name, flights, OTA, OTD, mean arrival delay, score and position.

    The score's worst delay is taken over all scoped rows (at least 1, and 1 when there is
    none), so it reflects the airline filter of the scope. Airlines below ``min_flights``
    still feed it. ``sort_by`` re-sorts by rank, OTA, flights or score; positions stay.
    """
    per_airline = scoped.groupBy("airline_iata").agg(
        F.max("airline_name").alias("airline_name"),
        F.count(F.lit(1)).alias("flights"),
        F.count_if(c("arr_eligible")).alias("a_elig"),
        F.count_if(c("arr_on_time")).alias("a_on"),
        F.count_if(c("dep_eligible")).alias("d_elig"),
        F.count_if(c("dep_on_time")).alias("d_on"),
        F.max("arrival_delay_us").alias("a_max"),
        *_delay_sums("arrival"),
    )
    everyone = Window.partitionBy()
    arr_sum = join_split(c("arrival_hi"), c("arrival_lo"))
    scored = (
        per_airline.withColumn("worst", F.max("a_max").over(everyone))
        .filter(c("flights") >= min_flights)
        .select(
            "airline_iata", "airline_name", "flights",
            round_ratio(c("a_on") * 100, c("a_elig"), 2).alias("ota_pct"),
            round_ratio(c("d_on") * 100, c("d_elig"), 2).alias("otd_pct"),
            mean_minutes_rounded(arr_sum, c("arrival_n"), 2).alias("avg_delay_min"),
            composite_score(c("a_on"), c("a_elig"), c("d_on"), c("d_elig"), arr_sum, c("arrival_n"), c("worst"))
            .alias("score"),
        )
    )
    order = Window.orderBy(c("score").desc_nulls_last(), c("airline_iata").asc())
    out = scored.withColumn("position", F.row_number().over(order).cast("int"))
    return out.select(
        "position", "airline_iata", "airline_name", "flights", "ota_pct", "otd_pct", "avg_delay_min", "score"
    ).orderBy(*_sort_order(sort_by))


def route_performance(scoped: DataFrame, min_flights: int = 3) -> DataFrame:
    """Per route across carriers: flights, OTA % and mean arrival delay (both rounded).

    Keeps routes with at least ``min_flights`` rows (any status) and a non-NULL OTA.
    """
    per_route = scoped.groupBy("route").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(c("arr_eligible")).alias("elig"),
        F.count_if(c("arr_on_time")).alias("ontime"),
        *_delay_sums("arrival"),
    )
    return per_route.select(
        "route", "flights",
        round_ratio(c("ontime") * 100, c("elig"), 2).alias("on_time_pct"),
        mean_minutes_rounded(join_split(c("arrival_hi"), c("arrival_lo")), c("arrival_n"), 2).alias("avg_delay_min"),
    ).filter((c("flights") >= min_flights) & c("on_time_pct").isNotNull())


def route_extremes(routes: DataFrame, top_n: int = 10, worst_n: int = 5) -> DataFrame:
    """The ``top_n`` best and ``worst_n`` worst routes by on-time %, ties by route."""
    best = Window.orderBy(c("on_time_pct").desc_nulls_last(), c("route").asc_nulls_last())
    worst = Window.orderBy(c("on_time_pct").asc_nulls_last(), c("route").asc_nulls_last())
    cols = ["route", "flights", "on_time_pct", "avg_delay_min"]
    b = routes.withColumn("position", F.row_number().over(best).cast("int")).filter(c("position") <= top_n)
    w = routes.withColumn("position", F.row_number().over(worst).cast("int")).filter(c("position") <= worst_n)
    return (
        b.select(F.lit("best").alias("list"), "position", *cols)
        .unionByName(w.select(F.lit("worst").alias("list"), "position", *cols))
    )


def congestion_by_hour(scoped: DataFrame, hub: str) -> DataFrame:
    """Count and mean delay per hour and leg; 'dep' leaves the hub, 'arr' reaches it.

    A leg needs a non-NULL delay; status is ignored. Departures are placed at the scheduled
    departure hour, arrivals at the scheduled arrival hour.
    """
    legs = F.array(
        F.struct(
            F.lit("dep").alias("leg"), c("dep_hour").alias("hour"), c("departure_delay_us").alias("us"),
            (c("dep_iata") == hub).alias("keep"),
        ),
        F.struct(
            F.lit("arr").alias("leg"), F.hour("scheduled_arrival").alias("hour"), c("arrival_delay_us").alias("us"),
            (c("arr_iata") == hub).alias("keep"),
        ),
    )
    rows = scoped.select(F.inline(legs)).filter(c("keep") & c("us").isNotNull())
    agg = rows.groupBy("hour", "leg").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(split_high(c("us"))).alias("hi"), F.sum(split_low(c("us"))).alias("lo"),
    )
    return agg.select(
        c("hour").cast("int").alias("hour"), "leg", "flights",
        mean_minutes_rounded(join_split(c("hi"), c("lo")), c("flights"), 2).alias("avg_delay_min"),
    )


def _legs(spark: SparkSession) -> DataFrame:
    return spark.range(2).select(
        F.when(c("id") == 0, F.lit("dep")).otherwise(F.lit("arr")).alias("leg_code"),
        F.when(c("id") == 0, F.lit("departure")).otherwise(F.lit("arrival")).alias("leg"),
        c("id").alias("leg_order"),
    )


def peak_windows(hourly: DataFrame) -> DataFrame:
    """Per leg, the hour with the highest mean delay (earliest on ties) as a label.

    Label: ``HH:00–HH:59 (X min avg)`` with an en dash; X has one decimal, rounded from the
    exact binary value, ties to even. A leg without rows is ``N/A``.
    """
    w = Window.partitionBy("leg").orderBy(c("avg_delay_min").desc_nulls_last(), c("hour").asc())
    peak = hourly.withColumn("rn", F.row_number().over(w)).filter(c("rn") == 1)
    hh = F.lpad(c("hour").cast("string"), 2, "0")
    one_decimal = F.regexp_replace(F.format_number(c("avg_delay_min"), 1), ",", "")
    label = F.concat(hh, F.lit(":00–"), hh, F.lit(":59 ("), one_decimal, F.lit(" min avg)"))
    peak = peak.select(c("leg").alias("leg_code"), label.alias("label"))
    return (
        _legs(hourly.sparkSession).join(peak, "leg_code", "left")
        .select("leg", F.coalesce(c("label"), F.lit("N/A")).alias("label"), "leg_order")
        .orderBy("leg_order").drop("leg_order")
    )


def congestion_grid(hourly: DataFrame) -> DataFrame:
    """All 24 hours x 2 legs; a missing cell is NULL, not 0."""
    grid = hourly.sparkSession.range(48).select(
        (c("id") % 24).cast("int").alias("hour"),
        F.when(c("id") < 24, F.lit("dep")).otherwise(F.lit("arr")).alias("leg"),
    )
    return grid.join(hourly, ["hour", "leg"], "left").select("hour", "leg", "flights", "avg_delay_min")


def like_pattern(query: str | None) -> str:
    """Containment pattern for a trimmed search query.

    ``%`` and ``_`` keep their wildcard meaning; a backslash only survives where it escapes
    ``%``, ``_`` or another backslash.
    """
    q = (query or "").strip()
    out, i = [], 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            if i + 1 < len(q) and q[i + 1] in "%_\\":
                out.append(q[i:i + 2])
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_flights(scoped: DataFrame, query: str | None, limit: int = 20) -> DataFrame:
    """Case-insensitive containment search on flight, carrier name or code, and route.

    Newest first by the later event time, then flight code and scheduled departure.
    Delays are rounded to one decimal.
    """
    pattern = like_pattern(query)
    match = (
        c("flight_iata").ilike(pattern) | c("airline_name").ilike(pattern)
        | c("airline_iata").ilike(pattern) | c("route").ilike(pattern)
    )
    order = [
        F.greatest(c("dep_event_ts"), c("arr_event_ts")).desc_nulls_last(),
        c("flight_iata").asc(), c("scheduled_departure").asc(),
    ]
    top = scoped.filter(F.coalesce(match, F.lit(False))).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "flight_iata", "airline_name", "route", "flight_status",
        round_ratio(c("departure_delay_us"), F.lit(60_000_000), 1).alias("dep_delay_min"),
        round_ratio(c("arrival_delay_us"), F.lit(60_000_000), 1).alias("arr_delay_min"),
        "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
    )


def list_airlines(scoped: DataFrame) -> DataFrame:
    """'All Airlines' at position 0, then the distinct carrier codes in binary order."""
    codes = scoped.select(c("airline_iata").alias("airline")).distinct()
    numbered = codes.select(
        F.row_number().over(Window.orderBy(c("airline").asc())).cast("int").alias("position"), "airline"
    )
    head = scoped.sparkSession.range(1).select(F.lit(0).alias("position"), F.lit(ALL_AIRLINES).alias("airline"))
    return head.unionByName(numbered)


def kpi_bands(overview_row: DataFrame, board: DataFrame) -> DataFrame:
    """Green / amber / red bands for the overview rate and delay and each board rate.

    Overview OTA: > 85 green, < 75 red. Overview delay: <= 15 green, >= 30 red.
    Leaderboard OTA: > 85 green, < 70 red. NULL has no band.
    """
    def band(v: Column, green: Column, red: Column) -> Column:
        return F.when(v.isNull(), F.lit(None).cast("string")).when(green, "green").when(red, "red").otherwise("amber")

    ota = c("ota_pct")
    delay = c("avg_arrival_delay_min")
    ov = overview_row.select(F.inline(F.array(
        F.struct(F.lit("overview_ota").alias("subject"), ota.alias("value"), band(ota, ota > 85, ota < 75).alias("band")),
        F.struct(
            F.lit("overview_delay").alias("subject"), delay.alias("value"),
            band(delay, delay <= 15, delay >= 30).alias("band"),
        ),
    )))
    lb = board.select(
        c("airline_iata").alias("subject"), ota.alias("value"), band(ota, ota > 85, ota < 70).alias("band")
    )
    return ov.unionByName(lb)
