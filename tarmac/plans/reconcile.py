"""Bringing stored flights up to date with everything the feed has said about them.

Loads keep the first record of a flight, so most rows stay ``scheduled`` without actual
times. Reconciling takes each column's latest known value instead, over the stored row and all
records of the flight. The result is written as a new table beside the old one: a run that
fails leaves the old table as it was, and the caller switches over when it has succeeded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.literals import ntz
from tarmac.operators.ingest import NATURAL_KEY, merge_feeds, normalize_flights
from tarmac.plans.load import now_utc, write_flights_table
from tarmac.schemas import FLIGHT_COLUMNS, LOADED_COLUMNS
from tarmac.sources.pages import direction_order, unwrap_pages

c = F.col
_VALUES = [name for name in LOADED_COLUMNS if name not in NATURAL_KEY]
_PAGE = ["poll_id", "direction", "page_offset"]
#: What orders the observations of a flight; of equal times, stored rows come first.
_ORDER = ["seen_at", "from_feed", "id", "poll_id", "dir_order", "page_offset", "position"]


@dataclass
class ReconcileResult:
    inserted: int
    changed: int
    unchanged: int


def observations(flights: DataFrame, pages: DataFrame, hub: str, records: DataFrame | None = None) -> DataFrame:
    """Every stored row and feed record of a flight, with the columns that put them in order.

    ``records`` are the normalized records of the pages, if they have been parsed already.
    """
    fetched = pages.groupBy(*_PAGE).agg(F.min("fetched_at").alias("seen_at"))
    if records is None:
        records = normalize_flights(merge_feeds(unwrap_pages(pages)), hub)
    records = records.join(fetched, _PAGE)
    none = F.lit(0).cast("long")
    return flights.select(
        *LOADED_COLUMNS, "id", c("ingestion_time").alias("seen_at"), F.lit(0).alias("from_feed"), none.alias("poll_id"),
        F.lit(0).alias("dir_order"), F.lit(0).alias("page_offset"), F.lit(0).alias("position"),
    ).unionByName(records.select(
        *LOADED_COLUMNS, none.alias("id"), "seen_at", F.lit(1).alias("from_feed"), "poll_id",
        direction_order(c("direction")).alias("dir_order"), "page_offset", "position",
    ))


def status_periods(flights: DataFrame, pages: DataFrame, hub: str) -> DataFrame:
    """Per flight, the successive periods in which it had one status, as far as was known.

    A period lasts from its first observation to the next period's. The last one has no end.
    A flight is in the feed for a few days, which bounds its observations.
    """
    seen = observations(flights, pages, hub).where("flight_status IS NOT NULL").select(*NATURAL_KEY, *_ORDER, "flight_status")
    in_order = Window.partitionBy(*NATURAL_KEY).orderBy(*_ORDER)
    changed = F.lag("flight_status").over(in_order).eqNullSafe(c("flight_status"))
    numbered = seen.withColumn("new", (~changed).cast("int")).withColumn("period", F.sum("new").over(in_order))
    periods = numbered.groupBy(*NATURAL_KEY, "period").agg(
        F.first("flight_status").alias("flight_status"), F.min("seen_at").alias("valid_from"), F.count("*").alias("observations"),
    )
    following = F.lead("valid_from").over(Window.partitionBy(*NATURAL_KEY).orderBy("period"))
    return periods.select(*NATURAL_KEY, "period", "flight_status", "valid_from", following.alias("valid_to"), "observations")


def latest_values(
    flights: DataFrame, pages: DataFrame, hub: str, run_time: datetime, first_new_id: int, records: DataFrame | None = None,
) -> DataFrame:
    """One row per flight stored or recorded, with ``outcome``: inserted, changed or unchanged.

    A column has its latest value that isn't NULL. Stored flights keep id and ingestion_time.
    """
    seen = observations(flights, pages, hub, records)
    latest = lambda name: F.max(F.when(c(name).isNotNull(), F.struct(*_ORDER, name)))[name].alias(name)
    stored = F.max(F.when(c("from_feed") == 0, F.struct("seen_at", "id", *_VALUES))).alias("stored")
    merged = seen.groupBy(*NATURAL_KEY).agg(stored, *[latest(name) for name in _VALUES])
    same = F.lit(True)
    for name in _VALUES:
        same &= c(name).eqNullSafe(c("stored")[name])
    is_new = c("stored").isNull()
    return merged.select(
        F.when(is_new, F.lit(first_new_id) + F.monotonically_increasing_id()).otherwise(c("stored.id")).alias("id"),
        *LOADED_COLUMNS,
        F.when(is_new, ntz(run_time)).otherwise(c("stored.seen_at")).alias("ingestion_time"),
        F.when(is_new, "inserted").when(same, "unchanged").otherwise("changed").alias("outcome"),
    )


def reconcile_flights(
    spark: SparkSession, flights: DataFrame, pages: DataFrame, new_table_path: str, hub: str, run_time: datetime | None = None,
    records: DataFrame | None = None,
) -> ReconcileResult:
    """Write the flights brought up to date to ``new_table_path``, which must not exist yet.

    ``records`` are the normalized records of the pages, if they have been parsed already.
    """
    top = flights.agg(F.max("id")).first()[0] or 0
    counts = Observation("reconcile_flights")
    outcomes = ("inserted", "changed", "unchanged")
    rows = latest_values(flights, pages, hub, run_time or now_utc(), int(top) + 1, records).observe(
        counts, *[F.count_if(c("outcome") == name).alias(name) for name in outcomes]
    )
    write_flights_table(rows.select(*FLIGHT_COLUMNS), new_table_path, mode="errorifexists")
    return ReconcileResult(*[int(counts.get.get(name) or 0) for name in outcomes])
