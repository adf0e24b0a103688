"""Laws that loading obeys on whole tables."""

import os

import pytest

from tarmac import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_counts_per_poll_add_up_to_the_load(spark, tables):
    per_poll = jobs.poll_load_stats(spark, tables).toPandas()
    total = jobs.load_stats(spark, tables).first()
    for column in ("extracted", "valid", "inserted"):
        assert per_poll[column].sum() == total[column]
    assert (per_poll.loc[per_poll["failed"], "extracted"] == 0).all()
    assert set(per_poll.loc[per_poll["failed"], "poll_id"]) == {r.poll_id for r in jobs.failed_polls(spark, tables).collect()}


def test_every_merged_record_is_kept_or_rejected(spark, tables):
    merged = jobs.merge_feeds(spark, tables).count()
    assert jobs.rejected_records(spark, tables).count() + jobs.load_stats(spark, tables).first().valid == merged
