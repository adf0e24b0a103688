"""The KPI jobs against independently written reference SQL on DuckDB."""

import os

import pytest

from tarmac import jobs
from tarmac.operators import kpis_sql

from .oracle import assert_same_rows, duck

CASES = {
    "otd_by_airline": kpis_sql.OTD_BY_AIRLINE_SQL,
    "otd_by_route": kpis_sql.OTD_BY_ROUTE_SQL,
    "otd_by_hour": kpis_sql.OTD_BY_HOUR_SQL,
    "ota_by_airline": kpis_sql.OTA_BY_AIRLINE_SQL,
    "ota_by_route": kpis_sql.OTA_BY_ROUTE_SQL,
    "avg_departure_delay": kpis_sql.AVG_DEPARTURE_DELAY_SQL,
    "avg_arrival_delay": kpis_sql.AVG_ARRIVAL_DELAY_SQL,
    "max_arrival_delay": kpis_sql.MAX_ARRIVAL_DELAY_SQL,
    "composite_scores": kpis_sql.COMPOSITE_SCORES_SQL,
    "rank_airlines": kpis_sql.RANK_AIRLINES_SQL,
    "ranking_report": kpis_sql.RANKING_REPORT_SQL,
    "unified_metrics": kpis_sql.UNIFIED_METRICS_SQL,
    "flight_facts": kpis_sql.FLIGHT_FACTS_SQL,
    "trailing_windows": kpis_sql.TRAILING_WINDOWS_SQL,
    "flight_counts": kpis_sql.FLIGHT_COUNTS_SQL,
    "metrics_summary": kpis_sql.METRICS_SUMMARY_SQL,
    "pivot_metrics": kpis_sql.PIVOT_METRICS_SQL,
    "all_hubs_unified_metrics": kpis_sql.ALL_HUBS_UNIFIED_METRICS_SQL,
    "daily_kpi_backfill": kpis_sql.DAILY_KPI_BACKFILL_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(CASES[name], folder))
