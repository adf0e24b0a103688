"""Table schemas, the feed's envelope schema, and the names shared by every job."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import types as T

# The flights fact table: one row per (flight_iata, scheduled_departure), first write wins.
FLIGHTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("flight_iata", T.StringType()),
    T.StructField("airline_name", T.StringType()),
    T.StructField("dep_iata", T.StringType()),
    T.StructField("arr_iata", T.StringType()),
    T.StructField("scheduled_departure", T.TimestampNTZType()),
    T.StructField("actual_departure", T.TimestampNTZType()),
    T.StructField("scheduled_arrival", T.TimestampNTZType()),
    T.StructField("actual_arrival", T.TimestampNTZType()),
    T.StructField("flight_status", T.StringType()),
    T.StructField("ingestion_time", T.TimestampNTZType()),
])
FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields]
# The nine columns a load writes; id and ingestion_time are stamped on insert.
LOADED_COLUMNS = FLIGHT_COLUMNS[1:10]

# One row per landed response page of the flight-status feed.
FEED_PAGES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("direction", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# History of KPI snapshots.
KPI_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("airline_iata", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DecimalType(12, 2)),
    T.StructField("window_type", T.StringType()),
    T.StructField("calculated_at", T.TimestampType()),
])
KPI_HISTORY_COLUMNS = [f.name for f in KPI_HISTORY.fields]


def _leaf_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# The record fields a load reads; every leaf is read as raw text.
RECORD = T.StructType([
    T.StructField("flight_date", T.StringType()),
    T.StructField("flight_status", T.StringType()),
    T.StructField("departure", _leaf_struct("iata", "scheduled", "actual")),
    T.StructField("arrival", _leaf_struct("iata", "scheduled", "actual")),
    T.StructField("airline", _leaf_struct("name")),
    T.StructField("flight", T.StructType([
        T.StructField("iata", T.StringType()), T.StructField("codeshared", _leaf_struct("flight_iata")),
    ])),
])

# A response page: a data array, each element as its JSON text, or an error object.
ENVELOPE = T.StructType([
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("error", T.MapType(T.StringType(), T.StringType())),
])


# Raw record columns of the unwrapped feed, in output order.
RAW_RECORD_COLUMNS = [
    "flight_iata", "airline_name", "dep_iata", "dep_scheduled", "dep_actual",
    "arr_iata", "arr_scheduled", "arr_actual", "flight_status", "flight_date",
]
POSITION_COLUMNS = ["poll_id", "direction", "page_offset", "position"]

# Column lengths of the flights table, applied when feed strings are cleaned.
MAX_LENGTHS = {
    "flight_iata": 20,
    "operating_iata": 20,
    "airline_name": 100,
    "dep_iata": 10,
    "arr_iata": 10,
    "flight_status": 50,
}

# Trailing look-back windows: name and length, shortest first.
DEFAULT_WINDOWS = (
    ("24h", timedelta(days=1)),
    ("7d", timedelta(days=7)),
    ("30d", timedelta(days=30)),
)
WINDOW_ORDER = {"24h": 1, "7d": 2, "30d": 3}

# A flight is on time when its delay is at most this many minutes (early counts).
ON_TIME_THRESHOLD_MIN = 15
# Airlines need this many flights in the arrival window to be scored.
MIN_SCORED_FLIGHTS = 5

# Metric names of the long-format KPI table.
OTD = "on_time_departure_pct"
OTA = "on_time_arrival_pct"
AVG_DEP = "avg_departure_delay_min"
AVG_ARR = "avg_arrival_delay_min"
SCORE = "airline_composite_score"
RANK = "airline_rank"
CORE_METRICS = (OTA, OTD, AVG_ARR, AVG_DEP, SCORE, RANK)
ROUTE_SUFFIX = "|route:"
HOUR_SUFFIX = "|hour:"
ALL_AIRLINES = "All Airlines"
