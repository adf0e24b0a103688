"""Landed response pages of the flight-status feed: unwrap, validate and select.

A poll fetches departures from the hub and then arrivals at it, in pages. A page body is
``{"pagination": ..., "data": [record, ...]}`` or ``{"error": {"code", "message"}}``.
A poll fails as a whole -- and loads nothing -- if any of its pages carries a non-empty
error object or is not exactly one JSON object. A page landed more than once gives records
once, as it was first landed, but any of its landings can fail the poll. Bodies are parsed once,
with an explicit schema that reads every leaf as text. A JSON number would lose its spelling and its
type that way, and an element that is a string could pass for a record. In the few bodies that have
such values, they are marked before parsing (:func:`mark_values`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import ENVELOPE, POSITION_COLUMNS, RAW_RECORD_COLUMNS, RECORD

c = F.col
_STRICT = {"allowSingleQuotes": "false"}
# Noncharacters, which no text interchanged between programs holds: before a number or boolean,
# and before a string that could pass for an object.
_BARE, _QUOTED = "\ufffe", "\uffff"
_NEEDS_MARKS = r'"(?:(?:iata|name|scheduled|actual|flight_status|flight_date|flight_iata|code|message)"\s*:\s*[-0-9tf]|\{|\\u007[bB])'
_REST = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_OR_BARE = rf'(?s)("(?!\{{|\\u007[bB]){_REST})|"({_REST[:-1]})"|(-?[0-9][-+.0-9eE]*+|true|false)'

# Leaves of a record and where they are in the JSON.
LEAF_PATHS = {
    "flight_iata": ("flight", "iata"),
    "airline_name": ("airline", "name"),
    "dep_iata": ("departure", "iata"),
    "dep_scheduled": ("departure", "scheduled"),
    "dep_actual": ("departure", "actual"),
    "arr_iata": ("arrival", "iata"),
    "arr_scheduled": ("arrival", "scheduled"),
    "arr_actual": ("arrival", "actual"),
    "flight_status": ("flight_status",),
    "flight_date": ("flight_date",),
    "operating_iata": ("flight", "codeshared", "flight_iata"),
}
#: Pages that a task parses at most, on average. A page holds up to a hundred records, about 70 KB.
PAGES_PER_TASK = 500
#: Column of unwrapped records: names of the leaves that were JSON numbers or booleans, or NULL.
BARE_LEAVES = "_bare_leaves"


def direction_order(direction: Column) -> Column:
    """Departures come before arrivals within a poll."""
    return F.when(direction == "dep", F.lit(0)).when(direction == "arr", F.lit(1)).otherwise(F.lit(2))


def _leaf(struct: Column, path: tuple[str, ...]) -> Column:
    for name in path:
        struct = struct[name]
    return struct


def by_poll(pages: DataFrame) -> DataFrame:
    """Pages hash-partitioned by poll, in at least as many partitions as the input has and
    as the cluster runs tasks at once, and in more if there are many pages.

    Parsing JSON is the costly step and a few large files may hold many pages, so the pages
    are spread before parsing. Every later per-poll step (failed polls, merging within a
    poll, first records) is keyed by poll_id first, so it reuses this partitioning instead
    of shuffling again. They sort the bodies in memory, so a task's share must not grow with the
    pages; counting them reads no bodies.
    """
    n = max(
        pages.rdd.getNumPartitions(), pages.sparkSession.sparkContext.defaultParallelism,
        pages.count() // PAGES_PER_TASK + 1,
    )
    return pages.repartition(n, "poll_id")


def mark_values(body: Column) -> Column:
    """A JSON text whose numbers and booleans are strings that begin with a mark, and whose
    strings that begin with a brace begin with another.

    The pattern takes strings as a whole, so it finds nothing inside them. Its three groups are an ordinary string,
    the inside of one with a brace, and a bare value; control characters, which JSON texts can't hold,
    stand between the groups until quotes and marks take their places.
    """
    a, b, c_ = "\x01", "\x02", "\x03"
    marked = F.regexp_replace(body, _STRING_OR_BARE, f"$1{a}$2{b}$3{c_}")
    for found, put in ((a + b + c_, ""), (a + b, f'"{_BARE}'), (b + c_, '"'), (a, f'"{_QUOTED}'), (c_, '"')):
        marked = F.replace(marked, F.lit(found), F.lit(put))
    return F.when(body.rlike(_NEEDS_MARKS), marked).otherwise(body)


def _unmarked(text: Column) -> Column:
    has_mark = text.contains(_BARE) | text.contains(_QUOTED)
    return F.when(has_mark, F.regexp_replace(text, f'"{_BARE}([^"]*)"|[{_BARE}{_QUOTED}]', "$1")).otherwise(text)


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page with its parsed envelope, failure flags and landing number.

    Landings of one page (poll, direction, offset) are numbered from 1 by time, ties by body.
    All of them can fail the poll; only the first gives records.
    """
    landings = Window.partitionBy("poll_id", "direction", "page_offset").orderBy(c("fetched_at").asc(), c("body").asc())
    # A JSON parser stops after the first value. As the only element of an array, a value
    # followed by anything else is a syntax error or a second element.
    alone = F.from_json(F.concat(F.lit("["), mark_values(c("body")), F.lit("]")), T.ArrayType(ENVELOPE), _STRICT)
    braces = c("body").rlike(r"^\s*\{") & F.substring("body", -99, 99).rlike(r"\}\s*$")
    parsed = by_poll(pages).select(
        "poll_id", "direction", "page_offset", "fetched_at",
        F.row_number().over(landings).alias("landing"), alone.alias("found"), braces.alias("braces"),
    ).select(
        "poll_id", "direction", "page_offset", "fetched_at", "landing", F.get("found", F.lit(0)).alias("env"),
        F.coalesce(c("braces") & (F.size("found") == 1), F.lit(False)).alias("is_object"),
    )
    has_error = F.coalesce(F.size(c("env.error")) > 0, F.lit(False))
    return parsed.select(
        "poll_id", "direction", "page_offset", "fetched_at", "landing", "env",
        (~c("is_object")).alias("unparsable"),
        (c("is_object") & has_error).alias("error_page"),
    ).withColumn("bad_page", c("unparsable") | c("error_page"))


def poll_outcomes(pages: DataFrame) -> DataFrame:
    """One row per poll: whether it failed, why, first error code and message, pages, first fetch.

    ``reason`` and the error columns are NULL for a poll that did not fail.
    """
    parsed = parse_pages(pages)
    err = F.when(
        c("error_page"),
        F.struct(
            direction_order(c("direction")).alias("o"), c("page_offset").alias("p"), c("landing").alias("l"),
            _unmarked(c("env.error")["code"]).alias("code"), _unmarked(c("env.error")["message"]).alias("message"),
        ),
    )
    per_poll = parsed.groupBy("poll_id").agg(
        F.max("bad_page").alias("failed"),
        F.max("error_page").alias("has_error"),
        F.min(err).alias("first_error"),
        F.count_distinct("direction", "page_offset").alias("pages"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return per_poll.select(
        "poll_id", "failed",
        F.when(c("has_error"), F.lit("error")).when(c("failed"), F.lit("unparsable")).alias("reason"),
        c("first_error.code").alias("error_code"),
        c("first_error.message").alias("error_message"),
        c("pages").cast("long").alias("pages"),
        "first_fetched_at",
    )


def failed_polls(pages: DataFrame) -> DataFrame:
    """One row per failed poll: reason, first error code and message, pages, first fetch."""
    return poll_outcomes(pages).filter(c("failed")).drop("failed")


def unwrap_pages(pages: DataFrame, drop_failed: bool = True) -> DataFrame:
    """Records of the pages, one row each, with position columns and raw text leaves.

    The internal column ``_bare_leaves`` names the leaves that were no JSON strings. An element
    that is no object has only NULLs. A page landed more than once counts once, with its earliest landing.
    """
    parsed = parse_pages(pages)
    if drop_failed:
        # Pages are already partitioned by poll, so this window needs no shuffle and the
        # bodies are parsed once.
        poll_failed = F.max(c("bad_page")).over(Window.partitionBy("poll_id"))
        parsed = parsed.withColumn("_poll_failed", poll_failed).filter(~c("_poll_failed"))
    # Elements are parsed one by one, so one that is no record only costs its own leaves.
    element = parsed.filter(c("landing") == 1).select(
        "poll_id", "direction", "page_offset", F.posexplode(c("env.data")).alias("position", "element")
    )
    record = F.when(c("element").startswith("{"), F.from_json(c("element"), RECORD))
    rec = element.select("poll_id", "direction", "page_offset", "position", record.alias("r"), c("element").contains(_BARE).alias("odd"))
    leaves = {name: _leaf(c("r"), path) for name, path in LEAF_PATHS.items()}
    bare = F.array_compact(F.array(*[F.when(leaf.startswith(_BARE), F.lit(name)) for name, leaf in leaves.items()]))
    return rec.select(
        "poll_id", "direction", "page_offset", c("position").cast("int").alias("position"),
        *[_unmarked(leaf).alias(name) for name, leaf in leaves.items()],
        F.when(c("odd"), bare).alias(BARE_LEAVES),
    )


def read_pages(pages: DataFrame) -> DataFrame:
    """Raw records of the polls that did not fail, each page counted once."""
    return unwrap_pages(pages).select(*POSITION_COLUMNS, *RAW_RECORD_COLUMNS)


def select_feed(records: DataFrame, hub: str, direction: str, flight_date: str | None = None) -> DataFrame:
    """Records the feed returns for departures from (``dep``) or arrivals at (``arr``) the
    hub, optionally for one flight date. Comparison is exact."""
    col = "dep_iata" if direction == "dep" else "arr_iata"
    out = records.filter(c(col) == hub)
    if flight_date is not None:
        out = out.filter(c("flight_date") == flight_date)
    return out
