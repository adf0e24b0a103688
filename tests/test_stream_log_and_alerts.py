"""The stream's log and alerts across a restart; status periods; operators of shared flights."""

import json
from datetime import datetime, timedelta

import pyspark.sql.functions as F
import pytest
from tarmac.operators import ingest, punctuality
from tarmac.plans import reconcile
from tarmac.schemas import FEED_PAGES
from tarmac.sources import pages as pages_ops
from tarmac.sources.tables import read_feed_pages, read_flights

HUB = "BLR"


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return read_feed_pages(spark, f"{sf001}/feed_pages.parquet").cache()


@pytest.fixture(scope="module")
def halves(feed):
    middle = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY poll_id)")).first()[0]
    return feed.where(F.col("poll_id") <= middle), feed.where(F.col("poll_id") > middle)


def in_order(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected_alerts(records):
    """First record, in feed order, that raises each alert."""
    found = {}
    for r in sorted(records, key=lambda r: (r.poll_id, r.direction != "dep", r.page_offset, r.position)):
        delays = {"late_departure": (r.scheduled_departure, r.actual_departure), "late_arrival": (r.scheduled_arrival, r.actual_arrival)}
        raised = {name: (b - a).total_seconds() / 60 for name, (a, b) in delays.items() if a and b and b - a > timedelta(minutes=15)}
        if r.flight_status == "cancelled":
            raised["cancelled"] = None
        for name, delay in raised.items():
            found.setdefault((r.flight_iata, r.scheduled_departure, name), (r.poll_id, delay))
    return sorted(((*key, *value) for key, value in found.items()), key=repr)


def test_status_periods_cover_all_observations(spark, sf001, feed):
    flights = read_flights(spark, f"{sf001}/flights.parquet")
    seen = {}
    for r in reconcile.observations(flights, feed, HUB).where("flight_status IS NOT NULL").collect():
        order = (r.seen_at, r.from_feed, r.id, r.poll_id, r.dir_order, r.page_offset, r.position)
        seen.setdefault((r.flight_iata, r.scheduled_departure), []).append((order, r.flight_status))
    want = []
    for key, found in seen.items():
        periods = []
        for order, status in sorted(found):
            if not periods or periods[-1][0] != status:
                periods.append([status, order[0], 0])
            periods[-1][2] += 1
        ends = [start for _, start, _ in periods[1:]] + [None]
        want += [(*key, i, status, start, end, n) for i, ((status, start, n), end) in enumerate(zip(periods, ends), 1)]
    assert max(row[2] for row in want) > 1
    assert in_order(reconcile.status_periods(flights, feed, HUB)) == sorted(want, key=repr)


def listing(code, operating=None, status="landed", late=0, dep="2024-01-03T10:00"):
    """A flight record of the feed, made up for the test."""
    shared = {"flight_iata": operating} if operating else None
    return {
        "flight_status": status, "departure": {"iata": "AAA", "scheduled": dep}, "flight": {"iata": code, "codeshared": shared},
        "arrival": {"iata": HUB, "scheduled": "2024-01-03T12:00", "actual": f"2024-01-03T12:{late:02d}"},
    }


def test_shared_flights_count_once_for_their_operator(spark):
    polls = [
        [listing("ZZ1", status="active"), listing("YY10", " zz1 "), listing("XX5", "ZZ1"), listing("ZZ2"), listing("YY3", "")],
        [listing("YY10", "zz1", late=40), listing("ZZ2", status="cancelled"), listing("ZZ1", dep="2024-01-04T10:00")],
    ]
    pages = [
        {"poll_id": i, "direction": "arr", "page_offset": 0, "fetched_at": datetime(2024, 1, 3, i), "body": json.dumps({"data": data})}
        for i, data in enumerate(polls)
    ]
    merged = ingest.merge_feeds(pages_ops.unwrap_pages(spark.createDataFrame(pages, FEED_PAGES)))
    # ZZ1 on the 3rd stands as in its latest record, 40 minutes late; ZZ2 was cancelled.
    assert in_order(punctuality.operator_punctuality(merged, HUB)) == [("YY", 1, 1, 1, 100.0), ("ZZ", 5, 3, 2, 50.0)]
