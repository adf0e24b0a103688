"""Queries over the KPI snapshot history.

The history grows with every snapshot, so each query is a single keyed aggregation whose
partial aggregates collapse repeated keys map-side; the newest row of a key is taken as
the max of a (calculated_at, id, value) struct, which needs no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["airline_iata", "metric_name", "window_type"]
c = F.col


def latest_metrics(history: DataFrame) -> DataFrame:
    """Newest row per (airline, metric, window), ties on time broken by the larger id.

    A key missing from the newest snapshot keeps its value from the latest one that has it.
    """
    newest = F.max(F.struct("calculated_at", "id", "metric_value")).alias("m")
    return history.groupBy(*KEY).agg(newest).select(
        c("m.id").alias("id"), *KEY[:2], c("m.metric_value").alias("metric_value"), "window_type",
        c("m.calculated_at").alias("calculated_at"),
    ).select("id", "airline_iata", "metric_name", "metric_value", "window_type", "calculated_at")


def kpi_snapshot_diff(history: DataFrame) -> DataFrame:
    """Old and new value and the change per key between the two newest snapshots.

    status: 'added' (only new), 'removed' (only old), 'same' or 'changed'. A key repeated
    within a snapshot takes the row with the largest id.
    """
    # The two newest snapshot times: two rows, so broadcasting them is safe.
    times = history.select("calculated_at").distinct().orderBy(c("calculated_at").desc()).limit(2)
    ranked = times.select(
        "calculated_at",
        (F.row_number().over(Window.orderBy(c("calculated_at").desc())) - 1).alias("age"),
    )
    two = history.join(F.broadcast(ranked), "calculated_at")
    per_key = two.groupBy(*KEY).agg(
        F.max(F.when(c("age") == 0, F.struct("id", "metric_value"))).alias("new"),
        F.max(F.when(c("age") == 1, F.struct("id", "metric_value"))).alias("old"),
    )
    old = c("old.metric_value")
    new = c("new.metric_value")
    status = (
        F.when(c("old").isNull(), F.lit("added"))
        .when(c("new").isNull(), F.lit("removed"))
        .when(old == new, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per_key.select(
        *KEY, old.alias("old_value"), new.alias("new_value"),
        (new - old).cast("decimal(13,2)").alias("change"), status.alias("status"),
    )


def kpi_history_daily(history: DataFrame) -> DataFrame:
    """Per key and UTC day: the day's last value, its min and max, and snapshot count."""
    # Jobs run with the session time zone set to UTC, so this is the UTC date.
    day = F.to_date(c("calculated_at"))
    return history.groupBy(*KEY, day.alias("day")).agg(
        F.max(F.struct("calculated_at", "id", "metric_value")).alias("last"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select(*KEY, "day", c("last.metric_value").alias("last_value"), "min_value", "max_value", "snapshots")
