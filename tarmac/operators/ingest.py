"""From raw feed records to flight rows: merge, clean, parse, filter, pick first writes.

Feed order is poll, then departures before arrivals, then page offset, then position in
the page. "First write wins" is resolved with an aggregation -- the minimum of a struct
that leads with the feed order and carries the record -- instead of a global sort, so
repeated records collapse map-side and a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.isotime import with_parsed_timestamps
from tarmac.functions.text import clean, written_value
from tarmac.schemas import LOADED_COLUMNS, MAX_LENGTHS, POSITION_COLUMNS, RAW_RECORD_COLUMNS
from tarmac.sources.pages import BARE_LEAVES, direction_order

c = F.col
ORDER_FIELDS = ["poll_id", "dir_order", "page_offset", "position"]
NATURAL_KEY = ["flight_iata", "scheduled_departure"]
_MERGE_KEY = ["flight_iata", "dep_scheduled", "arr_iata", "flight_status"]
_TIMES = {
    "scheduled_departure": "dep_scheduled",
    "actual_departure": "dep_actual",
    "scheduled_arrival": "arr_scheduled",
    "actual_arrival": "arr_actual",
}


def first_by_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the row that comes first in feed order (all columns kept)."""
    ordered = df.withColumn("dir_order", direction_order(c("direction")))
    payload = [x for x in ordered.columns if x not in ORDER_FIELDS and x not in keys and x != "dir_order"]
    best = F.min(F.struct(*[c(x) for x in ORDER_FIELDS], *[c(x) for x in payload])).alias("_first")
    grouped = ordered.groupBy(*keys).agg(best)
    carried = [x for x in ORDER_FIELDS if x not in keys] + payload
    return grouped.select(*keys, *[c(f"_first.{x}").alias(x) for x in carried])


def merge_feeds(records: DataFrame) -> DataFrame:
    """Within each poll, keep the first record per raw (flight, schedule, destination,
    status); NULL equals the empty string and nothing is trimmed."""
    keyed = records.withColumns({f"_k_{k}": F.coalesce(c(k), F.lit("")) for k in _MERGE_KEY})
    keys = ["poll_id"] + [f"_k_{k}" for k in _MERGE_KEY]
    first = first_by_order(keyed, keys)
    return first.select(*[x for x in records.columns])


def clean_strings(records: DataFrame) -> DataFrame:
    """Strip Unicode whitespace, blank to NULL, cut to the table's column lengths.

    A leaf that was a JSON boolean becomes ``True``/``False``, a number its usual text.
    """
    sizes = {name: size for name, size in MAX_LENGTHS.items() if name in records.columns}
    if BARE_LEAVES not in records.columns:
        return records.withColumns({name: clean(c(name), size) for name, size in sizes.items()})
    written = F.transform(F.array(*sizes), written_value)
    records = records.withColumn("_written", F.when(c(BARE_LEAVES).isNotNull(), written))
    text = lambda i, name: F.when(F.array_contains(BARE_LEAVES, name), c("_written")[i]).otherwise(c(name))
    return records.withColumns({
        name: clean(text(i, name), size) for i, (name, size) in enumerate(sizes.items())
    }).drop("_written")


def parse_timestamps(records: DataFrame) -> DataFrame:
    """The four feed times as zone-less UTC timestamps; junk and JSON numbers become NULL."""
    if BARE_LEAVES in records.columns:
        records = records.withColumns({
            name: F.when(F.array_contains(BARE_LEAVES, name), None).otherwise(c(name)) for name in _TIMES.values()
        })
    return with_parsed_timestamps(records, _TIMES)


def cleaned(records: DataFrame) -> DataFrame:
    """Records with cleaned strings and parsed times (raw text leaves kept as ``raw_*``)."""
    raw = records.withColumns({f"raw_{k}": c(k) for k in ("flight_iata", "dep_iata", "dep_scheduled")})
    return parse_timestamps(clean_strings(raw))


def _touches(hub: str) -> Column:
    return F.coalesce((c("dep_iata") == hub) | (c("arr_iata") == hub), F.lit(False))


def rejection_reason(hub: str) -> Column:
    """First reason a cleaned record is not loaded, or NULL when it is kept."""
    return (
        F.when(~_touches(hub), F.lit("off_hub"))
        .when(c("flight_iata").isNull(), F.lit("no_flight_code"))
        .when(c("scheduled_departure").isNull(), F.lit("bad_scheduled_departure"))
    )


def normalize_flights(records: DataFrame, hub: str) -> DataFrame:
    """Records flattened to the table's nine columns, kept when they touch the hub and
    have a flight code and a scheduled departure. No deduplication."""
    out = cleaned(records).filter(rejection_reason(hub).isNull())
    return out.select(*POSITION_COLUMNS, *LOADED_COLUMNS)


def rejected_records(records: DataFrame, hub: str) -> DataFrame:
    """Records the load drops, with the first reason and their raw code, origin and time."""
    reason = rejection_reason(hub)
    return cleaned(records).withColumn("reason", reason).filter(c("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason",
        c("raw_flight_iata").alias("flight_iata"), c("raw_dep_iata").alias("dep_iata"),
        c("raw_dep_scheduled").alias("dep_scheduled"),
    )


def first_writes(normalized: DataFrame) -> DataFrame:
    """The earliest record of each (flight_iata, scheduled_departure) in feed order."""
    return first_by_order(normalized, NATURAL_KEY)


def flight_status_history(normalized: DataFrame) -> DataFrame:
    """Per flight key: polls seen, first and last poll, first and latest status, and how
    many records changed the status relative to the key's previous record.

    Changes are counted in two steps so a key seen in very many polls is never handled
    record by record in one task: within each (key, poll) -- a group no larger than a poll --
    and then between consecutive polls of the key, on one pre-aggregated row per poll.
    """
    within = ["dir_order", "page_offset", "position"]
    ordered = normalized.withColumn("dir_order", direction_order(c("direction")))
    w_poll = Window.partitionBy(*NATURAL_KEY, "poll_id").orderBy(*within)
    changed = (F.row_number().over(w_poll) > 1) & ~F.lag("flight_status").over(w_poll).eqNullSafe(c("flight_status"))
    in_order = F.struct(*[c(x) for x in within], c("flight_status"))
    per_poll = ordered.select(*NATURAL_KEY, "poll_id", *within, "flight_status", changed.alias("changed")).groupBy(
        *NATURAL_KEY, "poll_id"
    ).agg(
        F.min(in_order)["flight_status"].alias("first_status"),
        F.max(in_order)["flight_status"].alias("last_status"),
        F.count_if(c("changed")).alias("changes"),
    )
    w_key = Window.partitionBy(*NATURAL_KEY).orderBy("poll_id")
    across = (F.row_number().over(w_key) > 1) & ~F.lag("last_status").over(w_key).eqNullSafe(c("first_status"))
    return per_poll.withColumn("across", across).groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("polls_seen"),
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
        F.min(F.struct("poll_id", "first_status"))["first_status"].alias("first_status"),
        F.max(F.struct("poll_id", "last_status"))["last_status"].alias("latest_status"),
        (F.sum("changes") + F.count_if(c("across"))).alias("status_changes"),
    )


def raw_columns(records: DataFrame) -> DataFrame:
    return records.select(*POSITION_COLUMNS, *RAW_RECORD_COLUMNS)


def load_counts(staged: DataFrame, new: DataFrame) -> DataFrame:
    """One row: extracted, valid, inserted and duplicates_skipped of one load.

    ``staged`` holds the merged records with a ``valid`` flag, ``new`` the rows the load
    inserts; both are stacked and counted in one aggregation.
    """
    marks = staged.select(F.lit(1).alias("e"), c("valid").cast("int").alias("v"), F.lit(0).alias("i")).unionByName(
        new.select(F.lit(0).alias("e"), F.lit(0).alias("v"), F.lit(1).alias("i"))
    )
    counts = marks.agg(
        F.sum("e").cast("long").alias("extracted"), F.sum("v").cast("long").alias("valid"),
        F.sum("i").cast("long").alias("inserted"),
    )
    zero = F.lit(0).cast("long")
    return counts.select(
        F.coalesce(c("extracted"), zero).alias("extracted"), F.coalesce(c("valid"), zero).alias("valid"),
        F.coalesce(c("inserted"), zero).alias("inserted"),
        (F.coalesce(c("valid"), zero) - F.coalesce(c("inserted"), zero)).alias("duplicates_skipped"),
    )


def poll_counts(polls: DataFrame, staged: DataFrame, new: DataFrame) -> DataFrame:
    """``polls``, one row each, with extracted, valid, inserted and duplicates_skipped.

    Loading polls one after another in poll order with first-write-wins inserts exactly
    the keys whose earliest record is in that poll, so the per-poll inserted counts are
    the new rows grouped by the poll they came from.
    """
    per_poll = staged.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("extracted"), F.count_if(c("valid")).alias("valid")
    )
    ins = new.groupBy("poll_id").agg(F.count(F.lit(1)).alias("inserted"))
    count = lambda name: F.coalesce(c(name), F.lit(0).cast("long")).alias(name)
    return (
        polls.join(per_poll, "poll_id", "left").join(ins, "poll_id", "left")
        .select(*polls.columns, count("extracted"), count("valid"), count("inserted"))
        .withColumn("duplicates_skipped", c("valid") - c("inserted"))
    )
