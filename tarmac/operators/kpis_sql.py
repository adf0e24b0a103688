"""Reference SQL (DuckDB dialect) for the KPI jobs, over views named ``flights``.

Written directly from the KPI definitions -- windows joined as a small table, plain
GROUP BY per metric, exact integer rounding -- as an independent statement of what the
Spark jobs compute, for tests. Hub 'BLR', reporting time 2024-01-31 01:00:00 UTC.
"""

# Hub flights with derived columns; delays in microseconds.
FACTS_CTE = """
facts AS (
  SELECT f.*,
    CASE WHEN regexp_matches(flight_iata, '^[A-Z]{2,3}') THEN regexp_extract(flight_iata, '^[A-Z]{2,3}')
         ELSE left(flight_iata, 2) END AS airline_iata,
    dep_iata || '-' || arr_iata AS route,
    CAST(hour(scheduled_departure) AS INTEGER) AS dep_hour,
    CASE WHEN flight_status = 'landed' THEN 'ARRIVED'
         WHEN flight_status IN ('active', 'diverted') THEN 'DEPARTED'
         WHEN flight_status IS NULL THEN 'UNKNOWN'
         ELSE upper(flight_status) END AS ops,
    epoch_us(actual_departure) - epoch_us(scheduled_departure) AS dep_us,
    epoch_us(actual_arrival) - epoch_us(scheduled_arrival) AS arr_us,
    coalesce(actual_departure, scheduled_departure) AS dep_ts,
    coalesce(actual_arrival, scheduled_arrival) AS arr_ts
  FROM flights f
  WHERE dep_iata = 'BLR' OR arr_iata = 'BLR'
),
flags AS (
  SELECT *,
    actual_departure IS NOT NULL AND ops IN ('DEPARTED', 'ARRIVED') AS dep_elig,
    actual_arrival IS NOT NULL AND ops = 'ARRIVED' AS arr_elig
  FROM facts
),
wins AS (
  SELECT * FROM (VALUES
    ('24h', TIMESTAMP '2024-01-30 01:00:00'),
    ('7d',  TIMESTAMP '2024-01-24 01:00:00'),
    ('30d', TIMESTAMP '2024-01-01 01:00:00')) w(window_type, ws)
),
dep_rows AS (SELECT w.window_type, x.* FROM flags x JOIN wins w ON x.dep_ts >= w.ws),
arr_rows AS (SELECT w.window_type, x.* FROM flags x JOIN wins w ON x.arr_ts >= w.ws)
"""


def _rate(on: str, elig: str) -> str:
    """100 * on / elig rounded half away from zero to 2 places, exactly; NULL for elig = 0."""
    return f"(CASE WHEN ({elig}) > 0 THEN CAST((20000 * ({on}) + ({elig})) // (2 * ({elig})) AS DOUBLE) / 100 END)"


def _mean(total: str, n: str) -> str:
    """Mean minutes of n delays summing to ``total`` microseconds, rounded like _rate."""
    q = f"((2 * abs({total}) * 100 + ({n}) * 60000000) // (2 * ({n}) * 60000000))"
    return f"(CASE WHEN ({n}) > 0 THEN CAST(CASE WHEN {total} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / 100 END)"


_OTD_BY_AIRLINE_SELECT = f"""
SELECT airline_iata, 'on_time_departure_pct' AS metric_name,
  {_rate("count_if(dep_elig AND coalesce(dep_us <= 900000000, false))", "count_if(dep_elig)")} AS metric_value, window_type
FROM dep_rows GROUP BY window_type, airline_iata HAVING count_if(dep_elig) > 0
"""
OTD_BY_AIRLINE_SQL = f"WITH {FACTS_CTE} {_OTD_BY_AIRLINE_SELECT}"


_OTD_BY_ROUTE_SELECT = f"""
SELECT airline_iata, 'on_time_departure_pct|route:' || route AS metric_name,
  {_rate("count_if(dep_elig AND coalesce(dep_us <= 900000000, false))", "count_if(dep_elig)")} AS metric_value, window_type
FROM dep_rows GROUP BY window_type, airline_iata, route HAVING count_if(dep_elig) > 0
"""
OTD_BY_ROUTE_SQL = f"WITH {FACTS_CTE} {_OTD_BY_ROUTE_SELECT}"


_OTD_BY_HOUR_SELECT = f"""
SELECT airline_iata, 'on_time_departure_pct|hour:' || CAST(dep_hour AS VARCHAR) AS metric_name,
  {_rate("count_if(dep_elig AND coalesce(dep_us <= 900000000, false))", "count_if(dep_elig)")} AS metric_value, window_type
FROM dep_rows GROUP BY window_type, airline_iata, dep_hour HAVING count_if(dep_elig) > 0
"""
OTD_BY_HOUR_SQL = f"WITH {FACTS_CTE} {_OTD_BY_HOUR_SELECT}"


_OTA_BY_AIRLINE_SELECT = f"""
SELECT airline_iata, 'on_time_arrival_pct' AS metric_name,
  {_rate("count_if(arr_elig AND coalesce(arr_us <= 900000000, false))", "count_if(arr_elig)")} AS metric_value, window_type
FROM arr_rows GROUP BY window_type, airline_iata HAVING count_if(arr_elig) > 0
"""
OTA_BY_AIRLINE_SQL = f"WITH {FACTS_CTE} {_OTA_BY_AIRLINE_SELECT}"


_OTA_BY_ROUTE_SELECT = f"""
SELECT airline_iata, 'on_time_arrival_pct|route:' || route AS metric_name,
  {_rate("count_if(arr_elig AND coalesce(arr_us <= 900000000, false))", "count_if(arr_elig)")} AS metric_value, window_type
FROM arr_rows GROUP BY window_type, airline_iata, route HAVING count_if(arr_elig) > 0
"""
OTA_BY_ROUTE_SQL = f"WITH {FACTS_CTE} {_OTA_BY_ROUTE_SELECT}"


_AVG_DEPARTURE_DELAY_SELECT = f"""
SELECT airline_iata, 'avg_departure_delay_min' AS metric_name,
  {_mean("sum(dep_us)", "count(dep_us)")} AS metric_value, window_type
FROM dep_rows GROUP BY window_type, airline_iata HAVING count(dep_us) > 0
"""
AVG_DEPARTURE_DELAY_SQL = f"WITH {FACTS_CTE} {_AVG_DEPARTURE_DELAY_SELECT}"


_AVG_ARRIVAL_DELAY_SELECT = f"""
SELECT airline_iata, 'avg_arrival_delay_min' AS metric_name,
  {_mean("sum(arr_us)", "count(arr_us)")} AS metric_value, window_type
FROM arr_rows GROUP BY window_type, airline_iata HAVING count(arr_us) > 0
"""
AVG_ARRIVAL_DELAY_SQL = f"WITH {FACTS_CTE} {_AVG_ARRIVAL_DELAY_SELECT}"


MAX_ARRIVAL_DELAY_SQL = f"""
WITH {FACTS_CTE}
SELECT window_type, greatest(max(arr_us) / 60000000.0, 1.0)::DOUBLE AS max_delay
FROM arr_rows WHERE arr_us IS NOT NULL GROUP BY window_type
"""

# Per-airline counters and the score, shared by the score, rank, report and unified SQL.
SCORES_CTE = f"""
{FACTS_CTE},
arr_stats AS (
  SELECT window_type, airline_iata, count(*) AS flight_count,
    count_if(arr_elig) AS a_elig, count_if(arr_elig AND coalesce(arr_us <= 900000000, false)) AS a_on,
    count(arr_us) AS n, sum(arr_us) AS s
  FROM arr_rows GROUP BY window_type, airline_iata
),
dep_stats AS (
  SELECT window_type, airline_iata, count_if(dep_elig) AS d_elig,
    count_if(dep_elig AND coalesce(dep_us <= 900000000, false)) AS d_on
  FROM dep_rows GROUP BY window_type, airline_iata
),
worst AS (
  SELECT window_type, max(arr_us) AS mx FROM arr_rows WHERE arr_us IS NOT NULL GROUP BY window_type
),
scored AS (
  SELECT a.window_type, a.airline_iata, a.flight_count,
    CASE WHEN a.a_elig > 0 THEN {_rate("a.a_on", "a.a_elig")} END AS on_time_arr_pct,
    CASE WHEN d.d_elig > 0 THEN {_rate("d.d_on", "d.d_elig")} END AS on_time_dep_pct,
    CASE WHEN a.n > 0 THEN {_mean("a.s", "a.n")} END AS avg_arr_delay_min,
    CAST(round(CAST(
        CAST(0.4 AS DOUBLE) * coalesce(CASE WHEN a.a_elig > 0 THEN (CAST(a.a_on AS DOUBLE) * 100.0) / CAST(a.a_elig AS DOUBLE) END, 0.0)
      + CAST(0.3 AS DOUBLE) * coalesce(CASE WHEN d.d_elig > 0 THEN (CAST(d.d_on AS DOUBLE) * 100.0) / CAST(d.d_elig AS DOUBLE) END, 0.0)
      + CAST(0.3 AS DOUBLE) * (CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE)
          * coalesce(CASE WHEN a.n > 0 THEN CAST(a.s AS DOUBLE) / (CAST(a.n AS DOUBLE) * CAST(60000000.0 AS DOUBLE)) END, 0.0)
          / greatest(CAST(w.mx AS DOUBLE) / CAST(60000000.0 AS DOUBLE), CAST(1.0 AS DOUBLE)))
      AS DECIMAL(38, 9)), 2) AS DOUBLE) AS composite_score
  FROM arr_stats a
  JOIN dep_stats d USING (window_type, airline_iata)
  JOIN worst w USING (window_type)
  WHERE a.flight_count >= 5
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY window_type ORDER BY composite_score DESC) AS INTEGER) AS airline_rank
  FROM scored
)
"""

COMPOSITE_SCORES_SQL = f"""
WITH {SCORES_CTE}
SELECT window_type, airline_iata, flight_count, on_time_arr_pct, on_time_dep_pct, avg_arr_delay_min, composite_score
FROM scored
"""

RANK_AIRLINES_SQL = f"""
WITH {SCORES_CTE}
SELECT window_type, airline_iata, composite_score, airline_rank FROM ranked
"""

RANKING_REPORT_SQL = f"""
WITH {SCORES_CTE}
SELECT airline_iata, metric_name, metric_value, window_type,
  TIMESTAMPTZ '2024-01-31 01:00:00+00' AS calculated_at
FROM (
  SELECT airline_iata, 'airline_composite_score' AS metric_name, composite_score AS metric_value, window_type FROM ranked
  UNION ALL SELECT airline_iata, 'airline_rank', CAST(airline_rank AS DOUBLE), window_type FROM ranked
  UNION ALL SELECT airline_iata, 'on_time_arrival_pct', on_time_arr_pct, window_type FROM ranked
  UNION ALL SELECT airline_iata, 'on_time_departure_pct', on_time_dep_pct, window_type FROM ranked
  UNION ALL SELECT airline_iata, 'avg_arrival_delay_min', avg_arr_delay_min, window_type FROM ranked
    WHERE avg_arr_delay_min IS NOT NULL
)
"""


UNIFIED_METRICS_SQL = f"""
WITH {SCORES_CTE}
SELECT airline_iata, metric_name, metric_value, window_type,
  TIMESTAMPTZ '2024-01-31 01:00:00+00' AS calculated_at
FROM (
  {_OTD_BY_AIRLINE_SELECT}
  UNION ALL {_OTD_BY_ROUTE_SELECT}
  UNION ALL {_OTD_BY_HOUR_SELECT}
  UNION ALL {_OTA_BY_AIRLINE_SELECT}
  UNION ALL {_AVG_DEPARTURE_DELAY_SELECT}
  UNION ALL {_AVG_ARRIVAL_DELAY_SELECT}
  UNION ALL SELECT airline_iata, 'airline_composite_score', composite_score, window_type FROM ranked
  UNION ALL SELECT airline_iata, 'airline_rank', CAST(airline_rank AS DOUBLE), window_type FROM ranked
)
WHERE metric_value IS NOT NULL
"""

FLIGHT_FACTS_SQL = f"""
WITH {FACTS_CTE}
SELECT id, flight_iata, airline_iata, airline_name, dep_iata, arr_iata, route, dep_hour,
  scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, flight_status,
  ops AS ops_status_normalized, dep_us / 60000000.0 AS departure_delay_min,
  arr_us / 60000000.0 AS arrival_delay_min, dep_ts AS dep_event_ts, arr_ts AS arr_event_ts, ingestion_time
FROM facts
"""

TRAILING_WINDOWS_SQL = f"""
WITH {FACTS_CTE}
SELECT id, window_type, ws AS window_start, dep_ts AS dep_event_ts FROM facts JOIN wins ON dep_ts >= ws
"""

FLIGHT_COUNTS_SQL = f"""
WITH {FACTS_CTE}
SELECT airline_iata, count(*) AS flight_count FROM facts GROUP BY airline_iata
"""

METRICS_SUMMARY_SQL = f"""
WITH u AS ({UNIFIED_METRICS_SQL})
SELECT count(*) AS metric_rows, count(DISTINCT airline_iata) AS airlines FROM u
WHERE metric_name IN ('on_time_arrival_pct', 'on_time_departure_pct', 'avg_arrival_delay_min',
                      'avg_departure_delay_min', 'airline_composite_score', 'airline_rank')
"""

PIVOT_METRICS_SQL = f"""
WITH u AS ({UNIFIED_METRICS_SQL})
SELECT airline_iata, window_type,
  max(metric_value) FILTER (WHERE metric_name = 'on_time_arrival_pct') AS on_time_arrival_pct,
  max(metric_value) FILTER (WHERE metric_name = 'on_time_departure_pct') AS on_time_departure_pct,
  max(metric_value) FILTER (WHERE metric_name = 'avg_arrival_delay_min') AS avg_arrival_delay_min,
  max(metric_value) FILTER (WHERE metric_name = 'avg_departure_delay_min') AS avg_departure_delay_min,
  max(metric_value) FILTER (WHERE metric_name = 'airline_composite_score') AS airline_composite_score,
  max(metric_value) FILTER (WHERE metric_name = 'airline_rank') AS airline_rank
FROM u
WHERE metric_name IN ('on_time_arrival_pct', 'on_time_departure_pct', 'avg_arrival_delay_min',
                      'avg_departure_delay_min', 'airline_composite_score', 'airline_rank')
GROUP BY airline_iata, window_type
"""


def _multi_unified_sql(all_hubs: bool, as_ofs: list[str]) -> str:
    """Unified metrics SQL with a hub column (every airport, or 'BLR') and one snapshot per
    time in ``as_ofs`` (``YYYY-MM-DD HH:MM:SS``, UTC)."""
    if all_hubs:
        hubs = """hubs AS (
  SELECT DISTINCT h FROM (SELECT dep_iata AS h FROM flights UNION ALL SELECT arr_iata FROM flights) WHERE h IS NOT NULL
),
base AS (SELECT hubs.h AS hub, f.* FROM flights f JOIN hubs ON f.dep_iata = hubs.h OR f.arr_iata = hubs.h)"""
    else:
        hubs = "base AS (SELECT 'BLR' AS hub, f.* FROM flights f WHERE dep_iata = 'BLR' OR arr_iata = 'BLR')"
    lengths = {"24h": 1, "7d": 7, "30d": 30}
    values = ",\n    ".join(
        f"(TIMESTAMPTZ '{a}+00', '{w}', TIMESTAMP '{a}' - INTERVAL {d} DAY)" for a in as_ofs for w, d in lengths.items()
    )
    return f"""
WITH {hubs},
facts AS (
  SELECT b.*,
    CASE WHEN regexp_matches(flight_iata, '^[A-Z]{{2,3}}') THEN regexp_extract(flight_iata, '^[A-Z]{{2,3}}')
         ELSE left(flight_iata, 2) END AS airline_iata,
    dep_iata || '-' || arr_iata AS route,
    CAST(hour(scheduled_departure) AS INTEGER) AS dep_hour,
    CASE WHEN flight_status = 'landed' THEN 'ARRIVED'
         WHEN flight_status IN ('active', 'diverted') THEN 'DEPARTED'
         WHEN flight_status IS NULL THEN 'UNKNOWN' ELSE upper(flight_status) END AS ops,
    epoch_us(actual_departure) - epoch_us(scheduled_departure) AS dep_us,
    epoch_us(actual_arrival) - epoch_us(scheduled_arrival) AS arr_us,
    coalesce(actual_departure, scheduled_departure) AS dep_ts,
    coalesce(actual_arrival, scheduled_arrival) AS arr_ts
  FROM base b
),
flags AS (
  SELECT *,
    actual_departure IS NOT NULL AND ops IN ('DEPARTED', 'ARRIVED') AS dep_elig,
    actual_arrival IS NOT NULL AND ops = 'ARRIVED' AS arr_elig
  FROM facts
),
wins AS (SELECT * FROM (VALUES
    {values}) w(calculated_at, window_type, ws)),
dep_rows AS (SELECT w.calculated_at, w.window_type, x.* FROM flags x JOIN wins w ON x.dep_ts >= w.ws),
arr_rows AS (SELECT w.calculated_at, w.window_type, x.* FROM flags x JOIN wins w ON x.arr_ts >= w.ws),
dep_stats AS (
  SELECT hub, calculated_at, window_type, airline_iata, count_if(dep_elig) AS d_elig,
    count_if(dep_elig AND coalesce(dep_us <= 900000000, false)) AS d_on, count(dep_us) AS d_n, sum(dep_us) AS d_s
  FROM dep_rows GROUP BY ALL
),
arr_stats AS (
  SELECT hub, calculated_at, window_type, airline_iata, count(*) AS flight_count, count_if(arr_elig) AS a_elig,
    count_if(arr_elig AND coalesce(arr_us <= 900000000, false)) AS a_on, count(arr_us) AS a_n, sum(arr_us) AS a_s
  FROM arr_rows GROUP BY ALL
),
worst AS (SELECT hub, calculated_at, window_type, max(arr_us) AS mx FROM arr_rows GROUP BY ALL),
scored AS (
  SELECT a.hub, a.calculated_at, a.window_type, a.airline_iata,
    CAST(round(CAST(
        CAST(0.4 AS DOUBLE) * coalesce(CASE WHEN a.a_elig > 0 THEN (CAST(a.a_on AS DOUBLE) * 100.0) / CAST(a.a_elig AS DOUBLE) END, 0.0)
      + CAST(0.3 AS DOUBLE) * coalesce(CASE WHEN d.d_elig > 0 THEN (CAST(d.d_on AS DOUBLE) * 100.0) / CAST(d.d_elig AS DOUBLE) END, 0.0)
      + CAST(0.3 AS DOUBLE) * (CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE)
          * coalesce(CASE WHEN a.a_n > 0 THEN CAST(a.a_s AS DOUBLE) / (CAST(a.a_n AS DOUBLE) * CAST(60000000.0 AS DOUBLE)) END, 0.0)
          / greatest(CAST(w.mx AS DOUBLE) / CAST(60000000.0 AS DOUBLE), CAST(1.0 AS DOUBLE)))
      AS DECIMAL(38, 9)), 2) AS DOUBLE) AS composite_score
  FROM arr_stats a JOIN dep_stats d USING (hub, calculated_at, window_type, airline_iata)
  JOIN worst w USING (hub, calculated_at, window_type)
  WHERE a.flight_count >= 5 AND w.mx IS NOT NULL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY hub, calculated_at, window_type ORDER BY composite_score DESC) AS airline_rank
  FROM scored
),
rows AS (
  SELECT hub, airline_iata, 'on_time_departure_pct' AS metric_name, {_rate("d_on", "d_elig")} AS metric_value,
    window_type, calculated_at FROM dep_stats
  UNION ALL SELECT hub, airline_iata, 'avg_departure_delay_min', {_mean("d_s", "d_n")}, window_type, calculated_at FROM dep_stats
  UNION ALL SELECT hub, airline_iata, 'on_time_arrival_pct', {_rate("a_on", "a_elig")}, window_type, calculated_at FROM arr_stats
  UNION ALL SELECT hub, airline_iata, 'avg_arrival_delay_min', {_mean("a_s", "a_n")}, window_type, calculated_at FROM arr_stats
  UNION ALL
  SELECT hub, airline_iata, 'on_time_departure_pct|route:' || route,
    {_rate("count_if(dep_elig AND coalesce(dep_us <= 900000000, false))", "count_if(dep_elig)")},
    window_type, calculated_at
  FROM dep_rows GROUP BY hub, calculated_at, window_type, airline_iata, route
  UNION ALL
  SELECT hub, airline_iata, 'on_time_departure_pct|hour:' || CAST(dep_hour AS VARCHAR),
    {_rate("count_if(dep_elig AND coalesce(dep_us <= 900000000, false))", "count_if(dep_elig)")},
    window_type, calculated_at
  FROM dep_rows GROUP BY hub, calculated_at, window_type, airline_iata, dep_hour
  UNION ALL SELECT hub, airline_iata, 'airline_composite_score', composite_score, window_type, calculated_at FROM ranked
  UNION ALL SELECT hub, airline_iata, 'airline_rank', CAST(airline_rank AS DOUBLE), window_type, calculated_at FROM ranked
)
SELECT * FROM rows WHERE metric_value IS NOT NULL
"""


ALL_HUBS_UNIFIED_METRICS_SQL = _multi_unified_sql(True, ["2024-01-31 01:00:00"])

DAILY_KPI_BACKFILL_SQL = (
    "SELECT airline_iata, metric_name, metric_value, window_type, calculated_at FROM ("
    + _multi_unified_sql(False, [f"2024-01-{d:02d} 01:00:00" for d in range(1, 32)])
    + ")"
)
