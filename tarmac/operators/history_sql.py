"""Reference SQL (DuckDB dialect) for the KPI history jobs, over a view named ``kpi_metrics``."""

LATEST_METRICS_SQL = """
SELECT id, airline_iata, metric_name, metric_value, window_type, calculated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY airline_iata, metric_name, window_type ORDER BY calculated_at DESC, id DESC) AS rn
  FROM kpi_metrics
) WHERE rn = 1
"""

KPI_HISTORY_DAILY_SQL = """
SELECT airline_iata, metric_name, window_type, day,
  arg_max(metric_value, (calculated_at, id)) AS last_value,
  min(metric_value) AS min_value, max(metric_value) AS max_value, count(*) AS snapshots
FROM (SELECT *, CAST(timezone('UTC', calculated_at) AS DATE) AS day FROM kpi_metrics)
GROUP BY airline_iata, metric_name, window_type, day
"""

KPI_SNAPSHOT_DIFF_SQL = """
WITH times AS (
  SELECT calculated_at, row_number() OVER (ORDER BY calculated_at DESC) - 1 AS age
  FROM (SELECT DISTINCT calculated_at FROM kpi_metrics)
),
two AS (
  SELECT k.*, t.age FROM kpi_metrics k JOIN times t USING (calculated_at) WHERE t.age < 2
),
pick AS (
  SELECT airline_iata, metric_name, window_type, age, arg_max(metric_value, id) AS v
  FROM two GROUP BY airline_iata, metric_name, window_type, age
),
wide AS (
  SELECT airline_iata, metric_name, window_type,
    max(v) FILTER (WHERE age = 1) AS old_value, max(v) FILTER (WHERE age = 0) AS new_value,
    count(*) FILTER (WHERE age = 1) AS has_old, count(*) FILTER (WHERE age = 0) AS has_new
  FROM pick GROUP BY airline_iata, metric_name, window_type
)
SELECT airline_iata, metric_name, window_type, old_value, new_value,
  CAST(new_value - old_value AS DECIMAL(13, 2)) AS change,
  CASE WHEN has_old = 0 THEN 'added' WHEN has_new = 0 THEN 'removed'
       WHEN old_value = new_value THEN 'same' ELSE 'changed' END AS status
FROM wide
"""
