"""Hand-made feed pages covering the awkward cases, with the rows they must give.

All pages, carriers and airports here are made up for the test.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.operators import ingest
from tarmac.schemas import FEED_PAGES
from tarmac.sources import pages as pages_ops

HUB = "BLR"


def rec(code, sched, dep="BLR", arr="DLX", status="landed", actual=None, arr_sched=None, arr_actual=None,
        name="Made Up Air", drop_arrival=False):
    r = {
        "flight_date": "2024-01-03",
        "flight_status": status,
        "departure": {"iata": dep, "scheduled": sched, "actual": actual},
        "arrival": {"iata": arr, "scheduled": arr_sched, "actual": arr_actual},
        "airline": {"name": name, "iata": None},
        "flight": {"iata": code, "number": "1"},
    }
    if drop_arrival:
        del r["arrival"]
    return r


def page(poll, direction, offset, data=None, error=None, raw=None, fetched=None):
    if raw is None:
        body = {"pagination": {"offset": offset}, "data": data} if error is None else {"error": error}
        raw = json.dumps(body)
    return {
        "poll_id": poll, "direction": direction, "page_offset": offset,
        "fetched_at": fetched or datetime(2024, 1, 3, 0, poll % 60), "body": raw,
    }


PAGES = [
    page(1, "dep", 0, [
        rec("ZZ1", "2024-01-03T10:00:00+05:30", actual="2024-01-03T04:40:00Z", arr_sched="2024-01-03 06:00:00",
            arr_actual="20240103T061500"),
        rec(" ZZ2 ", "2024-01-03T11:00:00", dep=" BLR\t", status="scheduled"),
        rec("zz3", "2024-01-03T12:00:00", dep="blr", arr="DLX"),
        rec("ZZ4", "TBA"),
        rec("   ", "2024-01-03T13:00:00"),
        rec("ZZ5", "2024-01-03T14:00:00", status=True, name="N" * 120),
        rec("ZZ6", "2024-01-03T15:00:00", drop_arrival=True, actual="junk"),
        rec("ZZ1", "2024-01-03T10:00:00+05:30", status="landed"),
        rec("ZZ7", "2024-02-30T10:00:00"),
        rec("ZZ8", "2024-W01-3T09:30"),
    ]),
    page(1, "arr", 0, [rec("ZZ1", "2024-01-03T10:00:00+05:30", dep="DLX", arr="BLR", status="active"),
                       rec("ZZ9", "2024-01-03T16:00:00", dep="DLX", arr="BLR", status="true")]),
    page(1, "arr", 100, []),
    page(2, "dep", 0, [rec("ZZ2", "2024-01-03T11:00:00", status="landed", actual="2024-01-03T11:20:00")]),
    page(2, "arr", 0, error={"code": "usage_limit_reached", "message": "made-up limit"}),
    page(3, "dep", 0, raw='{"data": [{"flight": {"iata": "ZZ10"}'),
    page(4, "dep", 0, [rec("ZZ11", "2024-01-04T08:00:00-02:00")]),
    page(4, "dep", 0, [rec("ZZ11", "2024-01-04T08:00:00-02:00")], fetched=datetime(2024, 1, 4, 1, 0)),
    page(5, "dep", 0, [rec("ZZ12", "2024-01-04T09:00:00")]),
    page(5, "arr", 0, error={}),
    # Elements that are no records cost only their own row.
    page(6, "dep", 0, [1, rec("ZZ13", "2024-01-05T09:00:00"), "x", [], None]),
    # Not exactly one JSON object.
    page(7, "dep", 0, raw='{"data": []} and more'),
    page(8, "dep", 0, raw='{"data": []}{"data": []}'),
    page(9, "dep", 0, raw="{'data': []}"),
    page(10, "dep", 0, raw='[{"data": []}]'),
    # Landed again, later, as an error.
    page(11, "dep", 0, [rec("ZZ14", "2024-01-05T10:00:00")]),
    page(11, "dep", 0, error={"code": "late", "message": "made-up"}, fetched=datetime(2024, 1, 9)),
    page(12, "dep", 0, raw=' {"data": null} '),
]


@pytest.fixture(scope="module")
def pages_df(spark):
    return spark.createDataFrame(PAGES, FEED_PAGES)


def test_failed_polls_and_reasons(pages_df):
    got = {r.poll_id: (r.reason, r.error_code, r.pages) for r in pages_ops.failed_polls(pages_df).collect()}
    assert got == {
        2: ("error", "usage_limit_reached", 2), 3: ("unparsable", None, 1), 7: ("unparsable", None, 1), 8: ("unparsable", None, 1),
        9: ("unparsable", None, 1), 10: ("unparsable", None, 1), 11: ("error", "late", 1),
    }


def test_every_element_gives_a_row(pages_df):
    got = sorted((r.poll_id, r.direction, r.page_offset, r.position, r.flight_iata) for r in pages_ops.read_pages(pages_df).collect())
    codes = ["ZZ1", " ZZ2 ", "zz3", "ZZ4", "   ", "ZZ5", "ZZ6", "ZZ1", "ZZ7", "ZZ8"]
    assert got == [
        (1, "arr", 0, 0, "ZZ1"), (1, "arr", 0, 1, "ZZ9"), *[(1, "dep", 0, i, code) for i, code in enumerate(codes)],
        (4, "dep", 0, 0, "ZZ11"), (5, "dep", 0, 0, "ZZ12"),
        (6, "dep", 0, 0, None), (6, "dep", 0, 1, "ZZ13"), (6, "dep", 0, 2, None), (6, "dep", 0, 3, None), (6, "dep", 0, 4, None),
    ]


def at(day, hour, minute=0):
    return datetime(2024, 1, day, hour, minute)


# flight, scheduled and actual departure, scheduled and actual arrival, origin, destination, status
NORMALIZED = [
    ("ZZ1", at(3, 4, 30), at(3, 4, 40), at(3, 6), at(3, 6, 15), "BLR", "DLX", "landed"),
    ("ZZ1", at(3, 4, 30), None, None, None, "BLR", "DLX", "landed"),
    ("ZZ1", at(3, 4, 30), None, None, None, "DLX", "BLR", "active"),
    ("ZZ11", at(4, 10), None, None, None, "BLR", "DLX", "landed"),
    ("ZZ12", at(4, 9), None, None, None, "BLR", "DLX", "landed"),
    ("ZZ13", at(5, 9), None, None, None, "BLR", "DLX", "landed"),
    ("ZZ2", at(3, 11), None, None, None, "BLR", "DLX", "scheduled"),
    ("ZZ5", at(3, 14), None, None, None, "BLR", "DLX", "True"),
    ("ZZ6", at(3, 15), None, None, None, "BLR", None, "landed"),
    ("ZZ8", at(3, 9, 30), None, None, None, "BLR", "DLX", "landed"),
    ("ZZ9", at(3, 16), None, None, None, "DLX", "BLR", "true"),
]


def test_normalized_rows(pages_df):
    rows = ingest.normalize_flights(pages_ops.unwrap_pages(pages_df), HUB).collect()
    columns = ["flight_iata", "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival", "dep_iata", "arr_iata", "flight_status"]
    assert sorted((tuple(r[c] for c in columns) for r in rows), key=str) == sorted(NORMALIZED, key=str)
    assert {len(r.airline_name) for r in rows} == {11, 100}


def test_select_feed_is_exact(pages_df):
    records = pages_ops.read_pages(pages_df)
    arrivals = pages_ops.select_feed(records, HUB, "arr", "2024-01-03").collect()
    assert {r.flight_iata for r in arrivals} == {"ZZ1", "ZZ9"}
    departures = pages_ops.select_feed(records, HUB, "dep").collect()
    assert " ZZ2 " not in {r.flight_iata for r in departures}


# A body, made up for the test, whose values are numbers and booleans where texts are expected, whose
# numbers have unusual spellings, and which holds JSON text inside strings.
BARE_VALUES = """{"data": [
  {"flight": {"iata": 1.50}, "airline": {"name": 1e5}, "departure": {"iata": "BLR", "scheduled": 20240105, "actual": "20240105"},
   "arrival": {"iata": 1e16, "scheduled": true, "actual": null}, "flight_status": 0.00001, "flight_date": 2024, "x": "a: 5, \\" true"},
  "{\\"flight\\": {\\"iata\\": \\"ZZ1\\"}}", [{"flight": {"iata": "ZZ2"}}], 7,
  {"flight": {"iata": "1.50"}, "airline": {"name": "{\\"a\\": 1.50}"}, "flight_status": -12345678901234567890, "departure": {"iata": 12345678.5, "scheduled": "2024-01-05T10:00"}}
], "error": null}"""


def test_json_numbers_keep_spelling_and_type(spark):
    feed = spark.createDataFrame([page(1, "dep", 0, raw=BARE_VALUES), page(2, "dep", 0, raw='{"error": {"code": 1.50}}')], FEED_PAGES)
    raw = [tuple(r)[4:] for r in pages_ops.read_pages(feed).orderBy("position").collect()]
    nothing = (None,) * 10
    assert raw == [
        ("1.50", "1e5", "BLR", "20240105", "20240105", "1e16", "true", None, "0.00001", "2024"), nothing, nothing, nothing,
        ("1.50", '{"a": 1.50}', "12345678.5", "2024-01-05T10:00", None, None, None, None, "-12345678901234567890", None),
    ]
    assert [r.error_code for r in pages_ops.failed_polls(feed).collect()] == ["1.50"]
    rows = ingest.cleaned(pages_ops.unwrap_pages(feed)).orderBy("position").collect()
    texts = [(r.flight_iata, r.airline_name, r.dep_iata, r.arr_iata, r.flight_status) for r in (rows[0], rows[4])]
    assert texts == [("1.5", "100000.0", "BLR", "1e+16", "1e-05"), ("1.50", '{"a": 1.50}', "12345678.5", None, "-12345678901234567890")]
    assert [(r.scheduled_departure, r.actual_departure, r.scheduled_arrival) for r in (rows[0], rows[4])] == [
        (None, at(5, 0), None), (at(5, 10), None, None),
    ]


def test_tasks_for_parsing_grow_with_the_pages(spark):
    few, many = (spark.range(n).select(F.col("id").alias("poll_id")).coalesce(1) for n in (10, 50_000))
    assert pages_ops.by_poll(many).rdd.getNumPartitions() > 100 > pages_ops.by_poll(few).rdd.getNumPartitions()
