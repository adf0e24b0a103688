"""Dashboard and history jobs against independently written reference SQL on DuckDB."""

import os

import pytest

from tarmac import jobs
from tarmac.operators import dashboard_sql, history_sql

from .oracle import assert_same_rows, duck

CASES = {
    "scope_flights": dashboard_sql.SCOPE_FLIGHTS_SQL,
    "dashboard_overview": dashboard_sql.DASHBOARD_OVERVIEW_SQL,
    "dashboard_leaderboard": dashboard_sql.DASHBOARD_LEADERBOARD_SQL,
    "route_performance": dashboard_sql.ROUTE_PERFORMANCE_SQL,
    "route_extremes": dashboard_sql.ROUTE_EXTREMES_SQL,
    "congestion_by_hour": dashboard_sql.CONGESTION_BY_HOUR_SQL,
    "congestion_grid": dashboard_sql.CONGESTION_GRID_SQL,
    "peak_windows": dashboard_sql.PEAK_WINDOWS_SQL,
    "search_flights": dashboard_sql.SEARCH_FLIGHTS_SQL,
    "list_airlines": dashboard_sql.LIST_AIRLINES_SQL,
    "kpi_bands": dashboard_sql.KPI_BANDS_SQL,
    "latest_metrics": history_sql.LATEST_METRICS_SQL,
    "kpi_history_daily": history_sql.KPI_HISTORY_DAILY_SQL,
    "kpi_snapshot_diff": history_sql.KPI_SNAPSHOT_DIFF_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(CASES[name], folder))
