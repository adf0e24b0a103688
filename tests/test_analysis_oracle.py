"""Reshaping and comparison jobs against independently written reference SQL on DuckDB."""

import os

import pytest

from tarmac import jobs
from tarmac.operators import analysis_sql

from .oracle import assert_same_rows, duck

CASES = {
    "with_volume": analysis_sql.WITH_VOLUME_SQL,
    "window_board": analysis_sql.WINDOW_BOARD_SQL,
    "kpi_zscores": analysis_sql.KPI_ZSCORES_SQL,
    "minmax_ota": analysis_sql.MINMAX_OTA_SQL,
    "melt_kpis": analysis_sql.MELT_KPIS_SQL,
    "performance_map": analysis_sql.PERFORMANCE_MAP_SQL,
    "score_trend": analysis_sql.SCORE_TREND_SQL,
    "export_ranking_csv": analysis_sql.EXPORT_RANKING_CSV_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(CASES[name], folder))
