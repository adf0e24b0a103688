"""Reference SQL (DuckDB dialect) for the dashboard jobs, over a view named ``flights``.

Scopes: later event time at or after the window start (30d: 2024-01-01 01:00, 7d:
2024-01-24 01:00, 24h: 2024-01-30 01:00), hub 'BLR'.
"""

from tarmac.operators.kpis_sql import FACTS_CTE, _mean, _rate


def _scoped(start: str, extra: str = "") -> str:
    return f"""
{FACTS_CTE},
scoped AS (
  SELECT * FROM flags WHERE greatest(dep_ts, arr_ts) >= TIMESTAMP '{start}' {extra}
)
"""


_D30 = _scoped("2024-01-01 01:00:00")
_D7 = _scoped("2024-01-24 01:00:00")
_D1 = _scoped("2024-01-30 01:00:00")

SCOPE_FLIGHTS_SQL = f"""
WITH {_scoped("2024-01-24 01:00:00", "AND airline_iata = 'QK'")}
SELECT id, flight_iata, airline_iata, route, flight_status, dep_ts AS dep_event_ts, arr_ts AS arr_event_ts
FROM scoped
"""

DASHBOARD_OVERVIEW_SQL = f"""
WITH {_D30}
SELECT count(*) AS total_flights,
  CASE WHEN count_if(arr_elig) > 0
       THEN CAST(count_if(arr_elig AND coalesce(arr_us <= 900000000, false)) AS DOUBLE) * 100.0 / CAST(count_if(arr_elig) AS DOUBLE) END
    AS ota_pct,
  CASE WHEN count(arr_us) > 0 THEN CAST(sum(arr_us) AS DOUBLE) / (CAST(count(arr_us) AS DOUBLE) * 60000000.0) END
    AS avg_arrival_delay_min,
  CASE WHEN count(*) > 0 THEN CAST(count_if(flight_status = 'cancelled') AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE)
       ELSE 0.0 END AS cancellation_rate_pct
FROM scoped
"""

_LEADERBOARD = f"""
per_airline AS (
  SELECT airline_iata, max(airline_name) AS airline_name, count(*) AS flights,
    count_if(arr_elig) AS a_elig, count_if(arr_elig AND coalesce(arr_us <= 900000000, false)) AS a_on,
    count_if(dep_elig) AS d_elig, count_if(dep_elig AND coalesce(dep_us <= 900000000, false)) AS d_on,
    count(arr_us) AS n, sum(arr_us) AS s
  FROM scoped GROUP BY airline_iata
),
worst AS (SELECT max(arr_us) AS mx FROM scoped),
board AS (
  SELECT p.airline_iata, p.airline_name, p.flights,
    {_rate("p.a_on", "p.a_elig")} AS ota_pct,
    {_rate("p.d_on", "p.d_elig")} AS otd_pct,
    {_mean("p.s", "p.n")} AS avg_delay_min,
    CAST(round(CAST(
        CAST(0.4 AS DOUBLE) * coalesce(CASE WHEN p.a_elig > 0 THEN (CAST(p.a_on AS DOUBLE) * 100.0) / CAST(p.a_elig AS DOUBLE) END, 0.0)
      + CAST(0.3 AS DOUBLE) * coalesce(CASE WHEN p.d_elig > 0 THEN (CAST(p.d_on AS DOUBLE) * 100.0) / CAST(p.d_elig AS DOUBLE) END, 0.0)
      + CAST(0.3 AS DOUBLE) * (CAST(100.0 AS DOUBLE) - CAST(100.0 AS DOUBLE)
          * coalesce(CASE WHEN p.n > 0 THEN CAST(p.s AS DOUBLE) / (CAST(p.n AS DOUBLE) * CAST(60000000.0 AS DOUBLE)) END, 0.0)
          / greatest(coalesce(CAST(w.mx AS DOUBLE) / CAST(60000000.0 AS DOUBLE), 1.0), CAST(1.0 AS DOUBLE)))
      AS DECIMAL(38, 9)), 2) AS DOUBLE) AS score
  FROM per_airline p, worst w
  WHERE p.flights >= 5
)
"""

DASHBOARD_LEADERBOARD_SQL = f"""
WITH {_D30}, {_LEADERBOARD}
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, airline_iata) AS INTEGER) AS position,
  airline_iata, airline_name, flights, ota_pct, otd_pct, avg_delay_min, score
FROM board
"""

_ROUTES = f"""
routes AS (
  SELECT route, count(*) AS flights,
    {_rate("count_if(arr_elig AND coalesce(arr_us <= 900000000, false))", "count_if(arr_elig)")} AS on_time_pct,
    {_mean("sum(arr_us)", "count(arr_us)")} AS avg_delay_min
  FROM scoped GROUP BY route
),
kept AS (SELECT * FROM routes WHERE flights >= 3 AND on_time_pct IS NOT NULL)
"""

ROUTE_PERFORMANCE_SQL = f"""
WITH {_D30}, {_ROUTES}
SELECT route, flights, on_time_pct, avg_delay_min FROM kept
"""

ROUTE_EXTREMES_SQL = f"""
WITH {_D30}, {_ROUTES},
ranked AS (
  SELECT *,
    row_number() OVER (ORDER BY on_time_pct DESC, route ASC NULLS LAST) AS best_pos,
    row_number() OVER (ORDER BY on_time_pct ASC, route ASC NULLS LAST) AS worst_pos
  FROM kept
)
SELECT 'best' AS list, CAST(best_pos AS INTEGER) AS position, route, flights, on_time_pct, avg_delay_min
FROM ranked WHERE best_pos <= 10
UNION ALL
SELECT 'worst', CAST(worst_pos AS INTEGER), route, flights, on_time_pct, avg_delay_min FROM ranked WHERE worst_pos <= 5
"""

_CONGESTION = f"""
legs AS (
  SELECT dep_hour AS hour, 'dep' AS leg, dep_us AS us FROM scoped WHERE dep_iata = 'BLR' AND dep_us IS NOT NULL
  UNION ALL
  SELECT CAST(hour(scheduled_arrival) AS INTEGER), 'arr', arr_us FROM scoped WHERE arr_iata = 'BLR' AND arr_us IS NOT NULL
),
hourly AS (
  SELECT CAST(hour AS INTEGER) AS hour, leg, count(*) AS flights, {_mean("sum(us)", "count(us)")} AS avg_delay_min
  FROM legs GROUP BY hour, leg
)
"""

CONGESTION_BY_HOUR_SQL = f"""
WITH {_D7}, {_CONGESTION}
SELECT hour, leg, flights, avg_delay_min FROM hourly
"""

CONGESTION_GRID_SQL = f"""
WITH {_D7}, {_CONGESTION},
grid AS (
  SELECT CAST(h AS INTEGER) AS hour, leg FROM range(24) t(h), (VALUES ('dep'), ('arr')) l(leg)
)
SELECT g.hour, g.leg, h.flights, h.avg_delay_min FROM grid g LEFT JOIN hourly h USING (hour, leg)
"""

PEAK_WINDOWS_SQL = f"""
WITH {_D7}, {_CONGESTION},
peak AS (
  SELECT leg, hour, avg_delay_min,
    row_number() OVER (PARTITION BY leg ORDER BY avg_delay_min DESC, hour ASC) AS rn
  FROM hourly
),
names AS (SELECT * FROM (VALUES ('dep', 'departure'), ('arr', 'arrival')) v(code, leg))
SELECT n.leg,
  coalesce(lpad(CAST(p.hour AS VARCHAR), 2, '0') || ':00–' || lpad(CAST(p.hour AS VARCHAR), 2, '0')
           || ':59 (' || printf('%.1f', p.avg_delay_min) || ' min avg)', 'N/A') AS label
FROM names n LEFT JOIN peak p ON p.leg = n.code AND p.rn = 1
"""

def _round1(us: str) -> str:
    """Microseconds as minutes rounded half away from zero to 1 place."""
    q = f"((2 * abs({us}) * 10 + 60000000) // 120000000)"
    return f"(CAST(CASE WHEN {us} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / 10)"


SEARCH_FLIGHTS_SQL = f"""
WITH {_D30},
hits AS (
  SELECT * FROM scoped
  WHERE flight_iata ILIKE '%qk1%' OR airline_name ILIKE '%qk1%' OR airline_iata ILIKE '%qk1%' OR route ILIKE '%qk1%'
)
SELECT CAST(row_number() OVER (ORDER BY greatest(dep_ts, arr_ts) DESC, flight_iata, scheduled_departure) AS INTEGER)
    AS position,
  flight_iata, airline_name, route, flight_status,
  {_round1("dep_us")} AS dep_delay_min, {_round1("arr_us")} AS arr_delay_min,
  scheduled_departure, actual_departure, scheduled_arrival, actual_arrival
FROM hits
ORDER BY position LIMIT 20
"""

LIST_AIRLINES_SQL = f"""
WITH {_D1}
SELECT 0 AS position, 'All Airlines' AS airline
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY airline_iata COLLATE "binary") AS INTEGER), airline_iata
FROM (SELECT DISTINCT airline_iata FROM scoped)
"""

KPI_BANDS_SQL = f"""
WITH {_D30}, {_LEADERBOARD},
ov AS ({DASHBOARD_OVERVIEW_SQL.replace("WITH " + _D30, "")})
SELECT 'overview_ota' AS subject, ota_pct AS value,
  CASE WHEN ota_pct IS NULL THEN NULL WHEN ota_pct > 85 THEN 'green' WHEN ota_pct < 75 THEN 'red' ELSE 'amber' END AS band
FROM ov
UNION ALL
SELECT 'overview_delay', avg_arrival_delay_min,
  CASE WHEN avg_arrival_delay_min IS NULL THEN NULL WHEN avg_arrival_delay_min <= 15 THEN 'green'
       WHEN avg_arrival_delay_min >= 30 THEN 'red' ELSE 'amber' END
FROM ov
UNION ALL
SELECT airline_iata, ota_pct,
  CASE WHEN ota_pct IS NULL THEN NULL WHEN ota_pct > 85 THEN 'green' WHEN ota_pct < 70 THEN 'red' ELSE 'amber' END
FROM board
"""
