"""Scans of the three tables, with fixed schemas and no inference."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import FEED_PAGES, FLIGHT_COLUMNS, FLIGHTS, KPI_HISTORY, KPI_HISTORY_COLUMNS


def _read(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*columns)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The flights table: eleven columns, zone-less UTC times; missing table reads empty."""
    return _read(spark, path, FLIGHTS, FLIGHT_COLUMNS)


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed response pages of the feed."""
    return _read(spark, path, FEED_PAGES, [f.name for f in FEED_PAGES.fields])


def read_kpi_history(spark: SparkSession, path: str) -> DataFrame:
    """The KPI snapshot history."""
    return _read(spark, path, KPI_HISTORY, KPI_HISTORY_COLUMNS)
