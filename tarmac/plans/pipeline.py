"""Scheduled runs: load the landed pages, compute the KPIs, snapshot them.

Scheduling is left to the caller (a cron job, an orchestrator); each function is one run
and is safe to repeat: the load inserts only unseen keys and the snapshot replaces a
snapshot already written for the same time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.literals import to_datetime
from tarmac.operators import facts as facts_ops
from tarmac.operators import kpis
from tarmac.plans.load import load_pages
from tarmac.plans.snapshot import snapshot_metrics, write_history
from tarmac.schemas import DEFAULT_WINDOWS
from tarmac.session import work_root
from tarmac.sources.tables import read_flights, read_kpi_history


@dataclass
class RefreshResult:
    extracted: int
    inserted: int
    duplicates_skipped: int
    metrics_inserted: int
    metrics_left_out: int


def unified_metrics(
    spark: SparkSession, table_path: str, hub: str, as_ofs: Iterable[str | datetime], windows=DEFAULT_WINDOWS,
) -> DataFrame:
    """Unified KPIs of the table for each snapshot time, computed in one aggregation."""
    facts = facts_ops.hub_facts(read_flights(spark, table_path), hub)
    return kpis.unified_rows(kpis.kpi_cube(facts, list(as_ofs), windows)).select(*kpis.METRIC_COLUMNS)


def refresh_kpi_snapshot(
    spark: SparkSession, pages: DataFrame, table_path: str, history_path: str, hub: str,
    as_of: str | datetime, windows=DEFAULT_WINDOWS,
) -> RefreshResult:
    """Load ``pages`` into the table, compute the KPIs at ``as_of``, snapshot them."""
    load = load_pages(spark, pages, table_path, hub)
    metrics = unified_metrics(spark, table_path, hub, [to_datetime(as_of)], windows)
    snap = snapshot_metrics(spark, metrics, history_path)
    return RefreshResult(load.extracted, load.inserted, load.duplicates_skipped, snap.inserted, snap.left_out)


def backfill(
    spark: SparkSession, table_path: str, history_path: str, hub: str,
    as_ofs: Iterable[str | datetime], windows=DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute the unified KPIs at every time in ``as_ofs`` in one job and write each as a
    snapshot (replacing snapshots already written for those times). Returns the metrics,
    including rows with a NULL metric_name that the history leaves out."""
    work_root(spark)
    metrics = unified_metrics(spark, table_path, hub, [to_datetime(a) for a in as_ofs], windows).checkpoint()
    stored = metrics.filter(metrics.metric_name.isNotNull())
    top = read_kpi_history(spark, history_path).agg(F.max("id")).first()[0]
    base = int(top) if top is not None else 0
    write_history(
        stored.select(
            (F.lit(base + 1) + F.monotonically_increasing_id()).alias("id"),
            "airline_iata", "metric_name", F.col("metric_value").cast("decimal(12,2)").alias("metric_value"),
            "window_type", "calculated_at",
        ),
        history_path,
    )
    return metrics

