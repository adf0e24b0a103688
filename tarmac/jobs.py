"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding ``flights.parquet``,
``feed_pages.parquet`` and ``kpi_metrics.parquet``, and returns a DataFrame. Jobs run with
the default parameters below (hub airport and reporting time); the operators they call
take every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import analysis, approx, dashboard, feed_health, history, ingest, kpis, model, network, punctuality, reports, traffic
from tarmac.operators import facts as facts_ops
from tarmac.schemas import DEFAULT_WINDOWS, LOADED_COLUMNS, POSITION_COLUMNS
from tarmac.sources import pages as pages_ops
from tarmac.plans import export, load, pipeline, reconcile, snapshot
from tarmac.session import configure, new_work_dir
from tarmac.streaming import alerts
from tarmac.streaming import ingest as streaming
from tarmac.sources.tables import read_feed_pages, read_flights, read_kpi_history

HUB = "BLR"
AS_OF = "2024-01-31 01:00:00"


def flights_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/flights.parquet"


def pages_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/feed_pages.parquet"


def history_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/kpi_metrics.parquet"


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_flights(spark, flights_path(tables_dir))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_feed_pages(spark, pages_path(tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_kpi_history(spark, history_path(tables_dir))


def _cube(spark, tables_dir, levels=kpis.ALL_LEVELS, hub=HUB, as_of=AS_OF):
    facts = facts_ops.hub_facts(_flights(spark, tables_dir), hub)
    return kpis.kpi_cube(facts, [as_of], DEFAULT_WINDOWS, levels)


def _metric_columns(df: DataFrame) -> DataFrame:
    return df.select("airline_iata", "metric_name", "metric_value", "window_type")


# ---------------------------------------------------------------- facts and windows

def flight_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hub's flights with carrier code, route, hour, normalized status, delays, anchors."""
    return facts_ops.flight_facts(_flights(spark, tables_dir), HUB)


def trailing_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hub flight once per trailing window its departure event falls in."""
    facts = facts_ops.flight_facts(_flights(spark, tables_dir), HUB)
    return facts_ops.trailing_windows(facts, AS_OF)


def scope_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard scope for the 7d window and carrier QK."""
    facts = facts_ops.flight_facts(_flights(spark, tables_dir), HUB)
    return facts_ops.scope(facts, AS_OF, "7d", "QK").select(
        "id", "flight_iata", "airline_iata", "route", "flight_status", "dep_event_ts", "arr_event_ts"
    )


# ---------------------------------------------------------------- KPI family

def otd_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_columns(kpis.otd_airline_rows(_cube(spark, tables_dir, [kpis.ROUTE_DEP])))


def otd_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_columns(kpis.otd_route_rows(_cube(spark, tables_dir, [kpis.ROUTE_DEP])))


def otd_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_columns(kpis.otd_hour_rows(_cube(spark, tables_dir, [kpis.HOUR_DEP])))


def ota_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_columns(kpis.ota_airline_rows(_cube(spark, tables_dir, [kpis.AIRLINE_ARR])))


def ota_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_columns(kpis.ota_route_rows(_cube(spark, tables_dir, [kpis.ROUTE_ARR])))


def avg_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_columns(kpis.avg_departure_rows(_cube(spark, tables_dir, [kpis.ROUTE_DEP])))


def avg_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_columns(kpis.avg_arrival_rows(_cube(spark, tables_dir, [kpis.AIRLINE_ARR])))


def max_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.max_arrival_delay(_cube(spark, tables_dir, [kpis.AIRLINE_ARR])).select("window_type", "max_delay")


def composite_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    cube = _cube(spark, tables_dir, [kpis.ROUTE_DEP, kpis.AIRLINE_ARR])
    return kpis.composite_scores(cube).select(
        "window_type", "airline_iata", "flight_count", "on_time_arr_pct", "on_time_dep_pct",
        "avg_arr_delay_min", "composite_score",
    )


def rank_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    cube = _cube(spark, tables_dir, [kpis.ROUTE_DEP, kpis.AIRLINE_ARR])
    return kpis.rank_airlines(kpis.composite_scores(cube)).select(
        "window_type", "airline_iata", "composite_score", "airline_rank"
    )


def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    cube = _cube(spark, tables_dir, [kpis.ROUTE_DEP, kpis.AIRLINE_ARR])
    return kpis.ranking_report_rows(cube).select(*kpis.METRIC_COLUMNS)


def unified_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All KPIs of the hub for 24h, 7d and 30d in one long table; the flagship job."""
    return kpis.unified_rows(_cube(spark, tables_dir)).select(*kpis.METRIC_COLUMNS)


def all_hubs_unified_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified KPIs with every airport of the table in turn as the hub, in one pass."""
    facts = facts_ops.all_hub_facts(_flights(spark, tables_dir))
    cube = kpis.kpi_cube(facts, [AS_OF], DEFAULT_WINDOWS)
    return kpis.unified_rows(cube).select("hub", *kpis.METRIC_COLUMNS)


# ---------------------------------------------------------------- dashboard

def _scoped(spark: SparkSession, tables_dir: str, window: str, airline: str | None = None) -> DataFrame:
    facts = facts_ops.hub_facts(_flights(spark, tables_dir), HUB)
    return facts_ops.scope(facts, AS_OF, window, airline)


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers for the 30d window, all carriers."""
    return dashboard.overview(_scoped(spark, tables_dir, "30d"))


def dashboard_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline leaderboard for the 30d window, all carriers."""
    return dashboard.leaderboard(_scoped(spark, tables_dir, "30d"))


def kpi_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    scoped = _scoped(spark, tables_dir, "30d")
    return dashboard.kpi_bands(dashboard.overview(scoped), dashboard.leaderboard(scoped))


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.route_performance(_scoped(spark, tables_dir, "30d"))


def route_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.route_extremes(dashboard.route_performance(_scoped(spark, tables_dir, "30d")))


def congestion_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.congestion_by_hour(_scoped(spark, tables_dir, "7d"), HUB)


def peak_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.peak_windows(dashboard.congestion_by_hour(_scoped(spark, tables_dir, "7d"), HUB))


def congestion_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.congestion_grid(dashboard.congestion_by_hour(_scoped(spark, tables_dir, "7d"), HUB))


def search_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.search_flights(_scoped(spark, tables_dir, "30d"), " qk1 ", 20)


def list_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.list_airlines(_scoped(spark, tables_dir, "24h"))


# ---------------------------------------------------------------- analysis of the unified metrics

def _unified_and_facts(spark: SparkSession, tables_dir: str):
    flights = _flights(spark, tables_dir)
    metrics = kpis.unified_rows(kpis.kpi_cube(facts_ops.hub_facts(flights, HUB), [AS_OF])).select(
        *kpis.METRIC_COLUMNS
    )
    return metrics, facts_ops.flight_facts(flights, HUB)


def _with_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics, facts = _unified_and_facts(spark, tables_dir)
    return analysis.with_volume(analysis.pivot_metrics(metrics), analysis.flight_counts(facts))


def _top_30d(spark: SparkSession, tables_dir: str, top_n: int | None = 15) -> DataFrame:
    return analysis.window_board(_with_volume(spark, tables_dir), "30d", top_n)


def flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.flight_counts(facts_ops.flight_facts(_flights(spark, tables_dir), HUB))


def pivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics, _ = _unified_and_facts(spark, tables_dir)
    return analysis.pivot_metrics(metrics).select(
        "airline_iata", "window_type", "on_time_arrival_pct", "on_time_departure_pct",
        "avg_arrival_delay_min", "avg_departure_delay_min", "airline_composite_score", "airline_rank",
    )


def with_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_volume(spark, tables_dir).select(
        "airline_iata", "window_type", "flight_count", "airline_label", "airline_composite_score",
        "on_time_arrival_pct",
    )


def window_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = analysis.window_board(_with_volume(spark, tables_dir), None, 15)
    return board.select(
        "window_type", "rank", "airline_iata", "airline_label", "flight_count", "airline_composite_score",
        "on_time_arrival_pct",
    )


def kpi_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.kpi_zscores(_top_30d(spark, tables_dir))


def minmax_ota(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.minmax_ota(_top_30d(spark, tables_dir))


def melt_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.melt_kpis(_top_30d(spark, tables_dir))


def performance_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.performance_map(_top_30d(spark, tables_dir, None))


def score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    vol = _with_volume(spark, tables_dir)
    return analysis.score_trend(vol, analysis.window_board(vol, "30d", 15))


def metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics, _ = _unified_and_facts(spark, tables_dir)
    return analysis.metrics_summary(metrics)


# ---------------------------------------------------------------- history

def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_metrics(_history(spark, tables_dir))


def kpi_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.kpi_snapshot_diff(_history(spark, tables_dir))


def kpi_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.kpi_history_daily(_history(spark, tables_dir))


# ---------------------------------------------------------------- approximate statistics, model

def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_ops.hub_facts(_flights(spark, tables_dir), HUB)
    return approx.delay_quantiles(facts, AS_OF)


def approx_distinct_flight_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_ops.hub_facts(_flights(spark, tables_dir), HUB)
    return approx.distinct_flight_codes(facts, AS_OF)


def arrival_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_ops.flight_facts(_flights(spark, tables_dir), HUB)
    return model.arrival_delay_model(facts, AS_OF)


# ---------------------------------------------------------------- feed pages and ingestion steps

def read_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights table as stored."""
    return _flights(spark, tables_dir)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_ops.read_pages(_pages(spark, tables_dir))


def failed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_ops.failed_polls(_pages(spark, tables_dir))


def select_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_ops.select_feed(pages_ops.read_pages(_pages(spark, tables_dir)), HUB, "arr", "2023-12-03")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_ops.unwrap_pages(_pages(spark, tables_dir))


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.raw_columns(ingest.merge_feeds(_records(spark, tables_dir)))


def clean_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_strings(_records(spark, tables_dir)).select(
        *POSITION_COLUMNS, "flight_iata", "airline_name", "dep_iata", "arr_iata", "flight_status"
    )


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_timestamps(_records(spark, tables_dir)).select(
        *POSITION_COLUMNS, "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"
    )


def normalize_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_flights(_records(spark, tables_dir), HUB)


def flight_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = ingest.merge_feeds(_records(spark, tables_dir))
    return ingest.flight_status_history(ingest.normalize_flights(merged, HUB))


# ---------------------------------------------------------------- jobs that write tables
#
# These copy the given tables into a fresh folder under the cluster's checkpoint folder,
# run against the copy, and return what they wrote, so the given tables stay untouched.

def _copy_flights(spark: SparkSession, tables_dir: str, work: str) -> str:
    target = f"{work}/flights"
    load.write_flights_table(_flights(spark, tables_dir), target, mode="overwrite", bulk=True)
    return target


def _copy_history(spark: SparkSession, tables_dir: str, work: str) -> str:
    target = f"{work}/kpi_metrics"
    snapshot.write_history(_history(spark, tables_dir), target, replace_snapshots=False)
    return target


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.stage_records(spark, _pages(spark, tables_dir), HUB)


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the load drops, with the first reason; written to a quarantine table."""
    merged = ingest.merge_feeds(_records(spark, tables_dir))
    out = f"{new_work_dir(spark, 'quarantine')}/rejected_records"
    ingest.rejected_records(merged, HUB).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    normalized = staged.filter(F.col("valid"))
    new = load.new_flight_rows(spark, normalized, flights_path(tables_dir))
    return ingest.load_counts(staged, new)


def poll_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    new = load.new_flight_rows(spark, staged.filter(F.col("valid")), flights_path(tables_dir))
    polls = pages_ops.poll_outcomes(_pages(spark, tables_dir)).select("poll_id", "failed")
    return ingest.poll_counts(polls, staged, new)


def append_new_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights table after loading all landed pages into a copy of it."""
    work = new_work_dir(spark, "append_new_flights")
    table = _copy_flights(spark, tables_dir, work)
    load.load_pages(spark, _pages(spark, tables_dir), table, HUB)
    return read_flights(spark, table)


def ingest_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted by loading all landed pages into a copy of the flights table."""
    work = new_work_dir(spark, "ingest_feed_batch")
    table = _copy_flights(spark, tables_dir, work)
    result = load.load_pages(spark, _pages(spark, tables_dir), table, HUB)
    return load.inserted_rows(spark, table, result.ingestion_time)


def snapshot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI history after snapshotting the unified metrics at the reporting time."""
    work = new_work_dir(spark, "snapshot_metrics")
    hist = _copy_history(spark, tables_dir, work)
    snapshot.snapshot_metrics(spark, unified_metrics(spark, tables_dir), hist)
    return read_kpi_history(spark, hist)


def refresh_kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run against copies of the tables; returns each step's counts."""
    work = new_work_dir(spark, "refresh_kpi_snapshot")
    table = _copy_flights(spark, tables_dir, work)
    hist = _copy_history(spark, tables_dir, work)
    r = pipeline.refresh_kpi_snapshot(spark, _pages(spark, tables_dir), table, hist, HUB, AS_OF)
    return spark.createDataFrame(
        [(r.extracted, r.inserted, r.duplicates_skipped, r.metrics_inserted, r.metrics_left_out)],
        "extracted long, inserted long, duplicates_skipped long, metrics_inserted long, metrics_left_out long",
    )


BACKFILL_DAYS = [f"2024-01-{d:02d} 01:00:00" for d in range(1, 32)]


def daily_kpi_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified KPIs at 01:00 on every day of January 2024, written as snapshots."""
    work = new_work_dir(spark, "daily_kpi_backfill")
    return pipeline.backfill(spark, flights_path(tables_dir), f"{work}/kpi_metrics", HUB, BACKFILL_DAYS)


# ---------------------------------------------------------------- reports

def hub_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time rates and mean delays of every airport and window side by side."""
    return reports.compare_hubs(facts_ops.all_hub_facts(_flights(spark, tables_dir)), AS_OF)


def delay_cause_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per carrier and window: already late at departure, or delayed en route."""
    return reports.delay_causes(facts_ops.hub_facts(_flights(spark, tables_dir), HUB), AS_OF)


def airline_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's 24h on-time arrival rate and score for every day of January 2024."""
    facts = facts_ops.hub_facts(_flights(spark, tables_dir), HUB)
    return reports.airline_trend(daily_kpi_backfill(spark, tables_dir), facts, hour=1)


def reconcile_flights(spark: SparkSession, tables_dir: str, records: DataFrame | None = None) -> DataFrame:
    """The flights table with every flight's latest known values, written as a new table."""
    table = f"{new_work_dir(spark, 'reconcile_flights')}/flights"
    reconcile.reconcile_flights(spark, _flights(spark, tables_dir), _pages(spark, tables_dir), table, HUB, records=records)
    return read_flights(spark, table)


def corrected_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far KPIs are off because loads keep each flight's first record, not its latest."""
    normalized = _staged(spark, tables_dir).filter(F.col("valid")).select(*POSITION_COLUMNS, *LOADED_COLUMNS)
    new = load.new_flight_rows(spark, normalized, flights_path(tables_dir)).select(*LOADED_COLUMNS)
    first_seen = _flights(spark, tables_dir).unionByName(new, allowMissingColumns=True)
    metrics = lambda flights: kpis.unified_rows(kpis.kpi_cube(facts_ops.hub_facts(flights, HUB), [AS_OF]))
    return reports.metric_changes(metrics(first_seen), metrics(reconcile_flights(spark, tables_dir, normalized)))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections over the hub that passengers missed, per carrier and pair of cities."""
    return traffic.missed_connections(facts_ops.flight_facts(_flights(spark, tables_dir), HUB), HUB)


def airborne_flights_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many flights to or from the hub are in the air, hour by hour."""
    return traffic.airborne_by_hour(facts_ops.flight_facts(_flights(spark, tables_dir), HUB))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which the feed delivered nothing new."""
    return feed_health.feed_outages(pages_ops.poll_outcomes(_pages(spark, tables_dir)))


def flight_status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each flight's status at any time."""
    return reconcile.status_periods(_flights(spark, tables_dir), _pages(spark, tables_dir), HUB)


def punctuality_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's record cut into periods of steady on-time arrival."""
    return punctuality.punctuality_periods(facts_ops.hub_facts(_flights(spark, tables_dir), HUB))


def operator_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time arrival of the carriers that operate the flights, each flight counted once."""
    return punctuality.operator_punctuality(ingest.merge_feeds(_records(spark, tables_dir)), HUB)


def airport_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports by their importance in the route network."""
    return network.airport_importance(_flights(spark, tables_dir))


def carrier_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of carrier names under one name each."""
    return network.carrier_directory(_flights(spark, tables_dir))


def export_ranking_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-day leaderboard written as CSV with a header; returns the file read back."""
    metrics, facts = _unified_and_facts(spark, tables_dir)
    board = export.ranking_board(metrics, facts, "30d")
    out = f"{new_work_dir(spark, 'export')}/airline_kpi_ranking_30d"
    export.export_ranking_csv(board, out)
    return spark.read.schema(export.RANKING_SCHEMA).option("header", True).csv(out)


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the facts and the unified metrics as views; returns the metrics view."""
    names = export.register_views(spark, _flights(spark, tables_dir), HUB, AS_OF)
    return spark.table(names["metrics"])


def _landed(spark: SparkSession, tables_dir: str, work: str) -> str:
    streaming.land_pages(_pages(spark, tables_dir), f"{work}/landing")
    return f"{work}/landing"


def _stream(spark: SparkSession, tables_dir: str, publish: bool):
    work = new_work_dir(spark, "stream")
    table = _copy_flights(spark, tables_dir, work)
    landing = _landed(spark, tables_dir, work)
    hook = (
        streaming.incremental_unified_metrics(table, f"{work}/kpi_state", f"{work}/published", HUB, AS_OF)
        if publish else None
    )
    query = streaming.start_ingest_stream(
        spark, landing, table, f"{work}/checkpoint", HUB, f"{work}/batch_stats", f"{work}/failed_polls", after_batch=hook,
    )
    query.awaitTermination()
    return work, table


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added to a copy of the flights table by streaming all landed pages."""
    top = _flights(spark, tables_dir).agg(F.max("id")).first()[0] or 0
    _, table = _stream(spark, tables_dir, publish=False)
    return read_flights(spark, table).filter(F.col("id") > top).select(*LOADED_COLUMNS)


def stream_unified_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPIs published after the last micro-batch of the stream."""
    work, _ = _stream(spark, tables_dir, publish=True)
    return spark.read.parquet(f"{work}/published")


def stream_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log that the continuous load keeps: one row per poll, failed or not."""
    work = new_work_dir(spark, "stream_load_log")
    table = _copy_flights(spark, tables_dir, work)
    streaming.start_ingest_stream(
        spark, _landed(spark, tables_dir, work), table, f"{work}/checkpoint", HUB, f"{work}/batch_stats", f"{work}/failed_polls",
        log_path=f"{work}/load_log",
    ).awaitTermination()
    return streaming.read_load_log(spark, f"{work}/load_log")


def stream_delay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts raised while all landed pages streamed in."""
    work = new_work_dir(spark, "stream_delay_alerts")
    landing, records, raised = _landed(spark, tables_dir, work), f"{work}/records", f"{work}/alerts"
    alerts.start_record_stream(spark, landing, records, f"{work}/checkpoint/records", HUB).awaitTermination()
    alerts.start_alert_stream(spark, records, raised, f"{work}/checkpoint/alerts").awaitTermination()
    return alerts.read_alerts(spark, raised)
