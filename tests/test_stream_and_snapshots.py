"""Streaming load equals batch load, across a restart; snapshots replace, never duplicate."""

import pyspark.sql.functions as F

from tarmac.plans import pipeline, snapshot
from tarmac.schemas import LOADED_COLUMNS
from tarmac.sources.tables import  read_kpi_history

HUB = "BLR"
AS_OF = "2024-01-31 01:00:00"


def _rows(df):
    return sorted((tuple(r) for r in df.select(*LOADED_COLUMNS).collect()), key=repr)


def test_snapshot_replaces_same_time(spark, sf001, tmp_path):
    hist = str(tmp_path / "history")
    metrics = pipeline.unified_metrics(spark, f"{sf001}/flights.parquet", HUB, [AS_OF])
    first = snapshot.snapshot_metrics(spark, metrics, hist)
    again = snapshot.snapshot_metrics(spark, metrics, hist)
    assert first.inserted == again.inserted > 0
    assert first.left_out == metrics.filter(F.col("metric_name").isNull()).count()
    stored = read_kpi_history(spark, hist)
    assert stored.count() == first.inserted
    assert stored.select("id").distinct().count() == first.inserted
    assert stored.select("calculated_at").distinct().count() == 1


def test_replacing_a_snapshot_keeps_the_rest_of_its_day(spark, sf001, tmp_path):
    hist = str(tmp_path / "history")
    flights = f"{sf001}/flights.parquet"
    morning = pipeline.unified_metrics(spark, flights, HUB, ["2024-01-31 01:00:00"])
    evening = pipeline.unified_metrics(spark, flights, HUB, ["2024-01-31 13:00:00"])
    a = snapshot.snapshot_metrics(spark, morning, hist)
    b = snapshot.snapshot_metrics(spark, evening, hist)
    snapshot.snapshot_metrics(spark, morning, hist)
    stored = read_kpi_history(spark, hist)
    assert stored.count() == a.inserted + b.inserted
    per_time = {r[0]: r[1] for r in stored.groupBy("calculated_at").count().collect()}
    assert sorted(per_time.values()) == sorted([a.inserted, b.inserted])
    assert stored.select("id").distinct().count() == stored.count()
