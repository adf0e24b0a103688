"""Exports and ad-hoc SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import facts as facts_ops
from tarmac.operators import kpis
from tarmac.operators.analysis import flight_counts, pivot_metrics
from tarmac.schemas import AVG_ARR, AVG_DEP, DEFAULT_WINDOWS, OTA, OTD, SCORE

c = F.col
RANKING_COLUMNS = ["rank", "airline_iata", "flight_count", SCORE, OTA, OTD, AVG_ARR, AVG_DEP]
RANKING_SCHEMA = (
    "rank int, airline_iata string, flight_count bigint, airline_composite_score double, "
    "on_time_arrival_pct double, on_time_departure_pct double, avg_arrival_delay_min double, "
    "avg_departure_delay_min double"
)
FACTS_VIEW = "flight_kpi_base"
METRICS_VIEW = "v_kpi_metrics_unified"


def ranking_board(metrics: DataFrame, facts: DataFrame, window: str = "30d") -> DataFrame:
    """Scored carriers of one window numbered 1..N by score (ties by code), with their
    all-time flight count and the pivoted core metrics."""
    wide = pivot_metrics(metrics.filter(c("window_type") == window)).filter(c(SCORE).isNotNull())
    board = wide.join(flight_counts(facts), "airline_iata", "left")
    order = Window.orderBy(c(SCORE).desc(), c("airline_iata").asc())
    return board.withColumn("rank", F.row_number().over(order).cast("int")).select(*RANKING_COLUMNS)


def export_ranking_csv(board: DataFrame, path: str) -> None:
    """Write the board as one CSV file with a header, in rank order.

    The board holds one row per scored carrier, so a single output file is small.
    """
    board.orderBy("rank").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def register_views(spark: SparkSession, flights: DataFrame, hub: str, as_of, windows=DEFAULT_WINDOWS) -> dict:
    """Publish the enriched facts and the unified metrics as temporary views.

    Re-registering replaces the views, so this is safe to repeat. Returns the view names.
    """
    facts = facts_ops.flight_facts(flights, hub)
    cube = kpis.kpi_cube(facts_ops.hub_facts(flights, hub), [as_of], windows)
    metrics = kpis.unified_rows(cube).select(*kpis.METRIC_COLUMNS)
    facts.createOrReplaceTempView(FACTS_VIEW)
    metrics.createOrReplaceTempView(METRICS_VIEW)
    return {"facts": FACTS_VIEW, "metrics": METRICS_VIEW}
