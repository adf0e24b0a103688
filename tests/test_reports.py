"""Reports and KPIs on a few made-up flights whose figures were worked out by hand."""

import datetime as dt

import pyspark.sql.functions as F
import pytest
from tarmac.operators import dashboard, facts, kpis, reports
from tarmac.plans import export, reconcile
from tarmac.schemas import FEED_PAGES, FLIGHTS
from tarmac.sources.tables import read_flights

HUB, AS_OF = "BLR", "2024-01-31 01:00:00"


def _flight(i, code, minutes_late_out, minutes_late_in, status="landed", ends=("BLR", "DLX"), day=30):
    """A flight at noon that takes two hours; None for a time that never became known."""
    out, back = dt.datetime(2024, 1, day, 12), dt.datetime(2024, 1, day, 14)
    late = lambda planned, minutes: None if minutes is None else planned + dt.timedelta(minutes=minutes)
    return (i, code, f"Air {code[:2]}", *ends, out, late(out, minutes_late_out), back, late(back, minutes_late_in), status, dt.datetime(2024, 1, day, 13))


@pytest.fixture(scope="module")
def flights(spark):
    """AA: five flights, one late in and out, one late in only. BB: its mirror image, so
    both tie. CC: four flights, too few for a score, one without a route. EE: cancelled."""
    rows = [_flight(i, f"AA{i}", *late) for i, late in enumerate([(0, 0), (0, 0), (0, 0), (30, 40), (10, 20)])]
    rows += [_flight(10 + i, f"BB{i}", *late) for i, late in enumerate([(10, 20), (0, 0), (30, 40), (0, 0), (0, 0)])]
    rows += [_flight(20 + i, f"CC{i}", None, 60) for i in range(3)] + [_flight(23, "CC3", 0, 0, ends=("BLR", None))]
    rows += [_flight(30, "EE1", 5, 5, "cancelled"), _flight(31, "DD1", 0, 50, ends=("QQA", "DLX"), day=2)]
    return spark.createDataFrame(rows, FLIGHTS)


def test_core_metrics_scores_and_ranks(flights):
    cube = kpis.kpi_cube(facts.hub_facts(flights, HUB), [AS_OF])
    got = {(r.airline_iata, r.metric_name): r.metric_value for r in kpis.unified_rows(cube).where("window_type = '24h'").collect()}
    for carrier in ("AA", "BB"):
        assert got[carrier, "on_time_departure_pct"] == 80  # 4 of 5
        assert got[carrier, "on_time_arrival_pct"] == 60  # 3 of 5
        assert got[carrier, "avg_arrival_delay_min"] == 12
        # 0.4 * 60 + 0.3 * 80 + 0.3 * (100 - 100 * 12 / 60), the worst delay being 60 minutes
        assert got[carrier, "airline_composite_score"] == 72
        assert got[carrier, "airline_rank"] == 1
    assert got["EE", "avg_arrival_delay_min"] == 5  # delays count whatever the status
    assert ("CC", "airline_composite_score") not in got
    assert got["CC", "on_time_arrival_pct"] == 25


def test_hubs_side_by_side(flights):
    got = {(r.hub, r.window_type): tuple(r)[2:] for r in reports.compare_hubs(facts.all_hub_facts(flights), AS_OF).collect()}
    assert set(got) == {(h, w) for h in ("BLR", "DLX", "QQA") for w in ("24h", "7d", "30d")}
    # Departures 5 + 5 + 1, 9 on time; arrivals 14, 7 on time; delays 85 / 12 and 305 / 15.
    assert got["BLR", "24h"] == (11, 14, 81.82, 50.0, 7.08, 20.33)
    assert got["QQA", "24h"] == (0, 0, None, None, None, None)
    assert got["QQA", "30d"] == (1, 1, 100.0, 0.0, 0.0, 50.0)


def test_causes_of_late_arrivals(flights):
    got = {(r.window_type, r.airline_iata): tuple(r)[2:] for r in reports.delay_causes(facts.hub_facts(flights, HUB), AS_OF).collect()}
    assert got["24h", "AA"] == (2, 1, 1, 0, 50.0, 50.0)
    assert got["30d", "CC"] == (3, 0, 0, 3, 0.0, 0.0)
    assert len(got) == 9


def test_trend_counts_the_day_alone(spark, flights):
    late_day = spark.createDataFrame([_flight(40, "AA40", 0, 90, day=31)], FLIGHTS)
    own = facts.hub_facts(flights.union(late_day), HUB)
    metrics = kpis.unified_rows(kpis.kpi_cube(own, ["2024-01-30 01:00:00", AS_OF]))
    got = {(r.airline_iata, str(r.day)): tuple(r)[2:] for r in reports.airline_trend(metrics, own, 1).collect()}
    assert got["AA", "2024-01-31"][0] == 50 and got["AA", "2024-01-31"][2:] == (5, 60.0)
    assert got["AA", "2024-01-30"][2:] == (0, None)


def test_overview(flights):
    row = dashboard.overview(facts.scope(facts.hub_facts(flights, HUB), AS_OF, "24h")).first()
    assert row[0] == 15


def _page(poll, minute, *records):
    body = ",".join(
        f'{{"flight_status":"{status}","flight":{{"iata":"{code}"}},"airline":{{"name":null}},'
        f'"departure":{{"iata":"BLR","scheduled":"2024-01-30T12:00:00+00:00","actual":{actual}}},"arrival":{{"iata":"DLX"}}}}'
        for code, status, actual in records
    )
    return poll, "dep", 0, dt.datetime(2024, 1, 30, 12, minute), f'{{"data":[{body}]}}'


def test_reconciling_takes_latest_known_values(spark, tmp_path):
    planned = dt.datetime(2024, 1, 30, 12)
    stored = spark.createDataFrame([
        (7, "AA1", "Air AA", "BLR", "DLX", planned, None, None, None, "scheduled", dt.datetime(2024, 1, 30, 12, 10)),
        (8, "AA2", "Air AA", "BLR", "DLX", planned, None, None, None, "landed", dt.datetime(2024, 1, 30, 12, 50)),
        (9, "AA3", None, "BLR", None, planned, None, None, None, None, dt.datetime(2024, 1, 30, 12, 50)),
    ], FLIGHTS)
    pages = spark.createDataFrame([
        _page(1, 20, ("AA1", "active", '"2024-01-30T12:05:00Z"'), ("AA2", "active", "null")),
        _page(2, 30, ("AA1", "landed", "null"), ("AA4", "scheduled", "null")),
    ], FEED_PAGES)
    now = dt.datetime(2024, 1, 31)
    first = reconcile.reconcile_flights(spark, stored, pages, str(tmp_path / "a"), HUB, now)
    assert (first.inserted, first.changed, first.unchanged) == (1, 1, 2)
    table = read_flights(spark, str(tmp_path / "a"))
    got = {r.flight_iata: r for r in table.collect()}
    assert got["AA1"].flight_status == "landed" and got["AA1"].airline_name == "Air AA" and got["AA1"].id == 7
    assert got["AA1"].actual_departure == dt.datetime(2024, 1, 30, 12, 5)
    assert got["AA2"].flight_status == "landed"  # the record is older than the stored row
    assert got["AA3"].flight_status is None
    assert got["AA4"].id > 9 and got["AA4"].ingestion_time == now
    again = reconcile.reconcile_flights(spark, table, pages, str(tmp_path / "b"), HUB)
    assert (again.inserted, again.changed, again.unchanged) == (0, 0, 4)


def test_changes_match_rows_without_a_name(spark):
    schema = "window_type string, airline_iata string, metric_name string, metric_value double"
    a = spark.createDataFrame([("24h", "AA", None, 50.0), ("24h", "AA", "x", 1.0)], schema)
    b = spark.createDataFrame([("24h", "AA", None, 52.5), ("24h", "BB", "x", 2.0)], schema)
    got = {tuple(r) for r in reports.metric_changes(a, b).collect()}
    assert got == {("24h", "AA", None, 50.0, 52.5, 2.5), ("24h", "AA", "x", 1.0, None, None), ("24h", "BB", "x", None, 2.0, None)}


def test_views_can_be_registered_again(spark, flights):
    export.register_views(spark, flights.limit(0), HUB, AS_OF)
    names = export.register_views(spark, flights, HUB, AS_OF)
    assert spark.table(names["facts"]).count() == 15
    assert spark.table(names["metrics"]).where(F.col("metric_name") == "airline_rank").count() == 6


def test_a_missing_table_reads_as_empty(spark, tmp_path):
    empty = read_flights(spark, str(tmp_path / "none"))
    assert empty.count() == 0 and empty.columns == FLIGHTS.names
