"""Reference SQL (DuckDB dialect) for the reshaping and comparison jobs, over ``flights``.

Built on the unified metrics and per-carrier flight counts of ``kpis_sql``.
"""

from tarmac.operators.kpis_sql import FLIGHT_COUNTS_SQL, PIVOT_METRICS_SQL

_VOLUME = f"""
wide AS ({PIVOT_METRICS_SQL}),
counts AS ({FLIGHT_COUNTS_SQL}),
vol AS (
  SELECT w.*, c.flight_count,
    w.airline_iata || ' (' || CAST(coalesce(c.flight_count, 0) AS VARCHAR) || ' flts)' AS airline_label
  FROM wide w LEFT JOIN counts c USING (airline_iata)
),
board AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_type ORDER BY airline_composite_score DESC, airline_iata)
                 AS INTEGER) AS rank
  FROM vol WHERE airline_composite_score IS NOT NULL
),
top AS (SELECT * FROM board WHERE window_type = '30d' AND rank <= 15)
"""

WITH_VOLUME_SQL = f"""
WITH {_VOLUME}
SELECT airline_iata, window_type, flight_count, airline_label, airline_composite_score, on_time_arrival_pct FROM vol
"""

WINDOW_BOARD_SQL = f"""
WITH {_VOLUME}
SELECT window_type, rank, airline_iata, airline_label, flight_count, airline_composite_score, on_time_arrival_pct
FROM board WHERE rank <= 15
"""

KPI_ZSCORES_SQL = f"""
WITH {_VOLUME},
long AS (
  SELECT airline_iata, 'on_time_arrival_pct' AS kpi, on_time_arrival_pct AS value FROM top
  UNION ALL SELECT airline_iata, 'on_time_departure_pct', on_time_departure_pct FROM top
  UNION ALL SELECT airline_iata, 'avg_arrival_delay_min', avg_arrival_delay_min FROM top
  UNION ALL SELECT airline_iata, 'avg_departure_delay_min', avg_departure_delay_min FROM top
  UNION ALL SELECT airline_iata, 'airline_composite_score', airline_composite_score FROM top
),
stats AS (SELECT kpi, avg(value) AS m, stddev_pop(value) AS sd FROM long GROUP BY kpi)
SELECT l.airline_iata, l.kpi,
  CASE WHEN s.sd = 0 THEN 0.0
       ELSE (CASE WHEN l.kpi IN ('avg_arrival_delay_min', 'avg_departure_delay_min') THEN -1 ELSE 1 END)
            * (l.value - s.m) / s.sd END AS z
FROM long l JOIN stats s USING (kpi)
"""

MINMAX_OTA_SQL = f"""
WITH {_VOLUME},
b AS (SELECT min(on_time_arrival_pct) AS lo, max(on_time_arrival_pct) AS hi FROM top)
SELECT t.airline_iata,
  CASE WHEN b.lo IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
       ELSE (coalesce(t.on_time_arrival_pct, 0.0) - b.lo) / (b.hi - b.lo) END AS ota_scaled
FROM top t, b
"""

MELT_KPIS_SQL = f"""
WITH {_VOLUME}
SELECT 'rates' AS kind, airline_iata, airline_label, 'On-time arrival' AS metric, on_time_arrival_pct AS value FROM top
UNION ALL SELECT 'rates', airline_iata, airline_label, 'On-time departure', on_time_departure_pct FROM top
UNION ALL SELECT 'delays', airline_iata, airline_label, 'Arrival delay', avg_arrival_delay_min FROM top
UNION ALL SELECT 'delays', airline_iata, airline_label, 'Departure delay', avg_departure_delay_min FROM top
"""

PERFORMANCE_MAP_SQL = f"""
WITH {_VOLUME},
kept AS (
  SELECT * FROM board
  WHERE window_type = '30d' AND on_time_arrival_pct IS NOT NULL AND avg_arrival_delay_min IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY rank, airline_iata) AS n FROM kept)
SELECT airline_iata, rank, on_time_arrival_pct, avg_arrival_delay_min, flight_count,
  (SELECT median(on_time_arrival_pct) FROM kept) AS median_ota, n <= 12 AS labelled, n <= 25 AS in_summary
FROM numbered
"""

SCORE_TREND_SQL = f"""
WITH {_VOLUME}
SELECT airline_iata, window_type,
  CAST(CASE window_type WHEN '24h' THEN 1 WHEN '7d' THEN 2 WHEN '30d' THEN 3 END AS INTEGER) AS window_order,
  airline_composite_score
FROM vol
WHERE airline_composite_score IS NOT NULL AND airline_iata IN (SELECT airline_iata FROM top)
"""

EXPORT_RANKING_CSV_SQL = f"""
WITH {_VOLUME}
SELECT CAST(row_number() OVER (ORDER BY airline_composite_score DESC, airline_iata) AS INTEGER) AS rank,
  airline_iata, flight_count, airline_composite_score, on_time_arrival_pct, on_time_departure_pct,
  avg_arrival_delay_min, avg_departure_delay_min
FROM vol WHERE window_type = '30d' AND airline_composite_score IS NOT NULL
"""
