"""KPI snapshots into the history table, partitioned by the UTC day of the snapshot.

Re-writing a snapshot time replaces that snapshot only (its day is rewritten with the
day's other snapshots kept), so a retried or repeated run leaves exactly one copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import KPI_HISTORY, KPI_HISTORY_COLUMNS
from tarmac.session import work_root
from tarmac.sources.tables import read_kpi_history

c = F.col
# One partition per UTC day of calculated_at: a snapshot every 15 minutes would otherwise
# make tens of thousands of partitions a year.
PARTITION = "snapshot_day"


@dataclass
class SnapshotResult:
    inserted: int
    left_out: int


def _stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The history as written here, with its day partition column (for partition pruning)."""
    schema = T.StructType(KPI_HISTORY.fields + [T.StructField(PARTITION, T.DateType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def write_history(rows: DataFrame, path: str, replace_snapshots: bool = True) -> None:
    """Write history rows into day partitions.

    With ``replace_snapshots`` a snapshot time already stored is replaced: the days the
    rows touch are rewritten with their other snapshots kept (a day holds at most a day of
    snapshots). The rewritten days are checkpointed first, so the write never reads the
    partitions it replaces. Without it, rows are appended.
    """
    new = rows.select(*KPI_HISTORY_COLUMNS).withColumn(PARTITION, F.to_date("calculated_at"))
    if not replace_snapshots:
        new.write.mode("append").partitionBy(PARTITION).parquet(path)
        return
    spark = rows.sparkSession
    work_root(spark)
    times = new.select(PARTITION, "calculated_at").distinct()
    stored = _stored_days(spark, path)
    kept = stored.join(times.select(PARTITION).distinct(), PARTITION, "left_semi").join(
        times, [PARTITION, "calculated_at"], "left_anti"
    )
    days = kept.select(*KPI_HISTORY_COLUMNS, PARTITION).unionByName(new).checkpoint()
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)


def snapshot_metrics(spark: SparkSession, metrics: DataFrame, history_path: str) -> SnapshotResult:
    """Append unified metrics (columns airline_iata, metric_name, metric_value, window_type,
    calculated_at) to the history under their calculated_at, replacing a snapshot written
    before for the same time. Rows with a NULL metric_name are left out and counted."""
    top = read_kpi_history(spark, history_path).agg(F.max("id")).first()[0]
    base = int(top) if top is not None else 0
    obs = Observation("snapshot_metrics")
    rows = metrics.select(
        "airline_iata", "metric_name", "metric_value", "window_type", "calculated_at",
    ).observe(
        obs,
        F.count_if(c("metric_name").isNotNull()).alias("inserted"),
        F.count_if(c("metric_name").isNull()).alias("left_out"),
    ).filter(c("metric_name").isNotNull()).select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("id"),
        "airline_iata", "metric_name",
        c("metric_value").cast("decimal(12,2)").alias("metric_value"),
        "window_type", "calculated_at",
    )
    write_history(rows, history_path)
    got = obs.get
    return SnapshotResult(int(got.get("inserted", 0) or 0), int(got.get("left_out", 0) or 0))
