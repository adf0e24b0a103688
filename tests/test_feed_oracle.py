"""Feed-page jobs against reference SQL on DuckDB's JSON functions."""

import os

import pytest

from tarmac import jobs
from tarmac.sources import pages_sql

from .oracle import assert_same_rows, duck

CASES = {
    "read_pages": pages_sql.READ_PAGES_SQL,
    "select_feed": pages_sql.SELECT_FEED_SQL,
    "merge_feeds": pages_sql.MERGE_FEEDS_SQL,
    "failed_polls": pages_sql.FAILED_POLLS_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(CASES[name], folder))
