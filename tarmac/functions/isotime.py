"""ISO-8601 text to zone-less UTC timestamps, as Spark column expressions.

Accepted input, after surrounding whitespace is stripped and a final ``Z`` is read as
``+00:00``: a calendar date (``2024-01-03`` or ``20240103``) or a week date (``2024-W01``,
``2024-W01-3``, ``2024W01``, ``2024W013``), optionally followed by any single separator
character and a time. The time is hours, optionally minutes and seconds, either with
colons or without, with an optional fraction (``.`` or ``,``, any number of digits, the
first six kept) after the seconds, and optionally an offset (``+05:30``, ``-0200``, ``+05``).
An offset is converted to UTC and dropped; no offset means the value already is UTC.
A date alone is midnight. Everything else -- ordinal dates, bare years or times,
impossible dates, seconds of 60 -- gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import strip

_DATE = (
    r"(?:(\d{4})-(\d{2})-(\d{2})"          # 1-3   extended calendar date
    r"|(\d{4})(\d{2})(\d{2})"              # 4-6   basic calendar date
    r"|(\d{4})-W(\d{2})(?:-(\d))?"         # 7-9   extended week date
    r"|(\d{4})W(\d{2})(\d)?)"              # 10-12 basic week date
)
_TIME = (
    r"(?:(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?"   # 13-16 extended time
    r"|(\d{2})(?:(\d{2})(?:(\d{2})(?:[.,](\d+))?)?)?)"  # 17-20 basic time
)
_OFFSET = (
    r"(?:([+-])"                                         # 21    sign
    r"(?:(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?"     # 22-25 extended offset
    r"|(\d{2})(?:(\d{2})(?:(\d{2})(?:[.,](\d+))?)?)?))"  # 26-29 basic offset
)
ISO_PATTERN = f"^{_DATE}(?:(?s:.){_TIME}{_OFFSET}?)?$"
#: How feeds usually write times: in UTC and to the second. The year 0000 is no year.
_USUAL = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00$"
_GROUPS = 29
_REPLACEMENT = "|".join(f"${i}" for i in range(1, _GROUPS + 1))


def _num(parts: Column, *groups: int) -> Column:
    """First non-empty of the given 1-based groups, as int (NULL if all empty)."""
    vals = [F.nullif(parts.getItem(g - 1), F.lit("")) for g in groups]
    return F.coalesce(*vals).cast("int")


def _micros(parts: Column, *groups: int) -> Column:
    """A fraction group as microseconds: first six digits, right-padded with zeros."""
    digits = F.coalesce(*[F.nullif(parts.getItem(g - 1), F.lit("")) for g in groups])
    return F.coalesce(F.rpad(F.substring(digits, 1, 6), 6, "0").cast("int"), F.lit(0))


def iso_groups(raw: Column) -> Column:
    """The pattern's groups as an array of strings; NULL when the text does not match."""
    s = strip(raw)
    s = F.when(s.endswith("Z"), F.concat(F.substring(s, F.lit(1), F.length(s) - 1), F.lit("+00:00"))).otherwise(s)
    return F.when(s.rlike(ISO_PATTERN), F.split(F.regexp_replace(s, ISO_PATTERN, _REPLACEMENT), r"\|", -1))


def iso_fields(parts: Column) -> Column:
    """Integer fields of the matched groups, as a struct (NULL for no match)."""
    week = _num(parts, 8, 11)
    return F.when(parts.isNotNull(), F.struct(
        _num(parts, 1, 4, 7, 10).alias("year"),
        _num(parts, 2, 5).alias("month"),
        _num(parts, 3, 6).alias("day"),
        week.alias("week"),
        F.coalesce(_num(parts, 9, 12), F.lit(1)).alias("weekday"),
        F.coalesce(_num(parts, 13, 17), F.lit(0)).alias("hour"),
        F.coalesce(_num(parts, 14, 18), F.lit(0)).alias("minute"),
        F.coalesce(_num(parts, 15, 19), F.lit(0)).alias("second"),
        _micros(parts, 16, 20).alias("micro"),
        parts.getItem(20).alias("sign"),
        F.coalesce(_num(parts, 22, 26), F.lit(0)).alias("tz_h"),
        F.coalesce(_num(parts, 23, 27), F.lit(0)).alias("tz_m"),
        F.coalesce(_num(parts, 24, 28), F.lit(0)).alias("tz_s"),
        _micros(parts, 25, 29).alias("tz_us"),
    ))


def timestamp_from_fields(f: Column) -> Column:
    """Validate the fields and build the UTC ``timestamp_ntz``."""
    year, week, weekday = f["year"], f["week"], f["weekday"]
    is_week = week.isNotNull()
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week_date = F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - 1) * 7 + (weekday - 1))
    week_ok = (
        is_week & year.between(1, 9999) & week.between(1, 53) & weekday.between(1, 7)
        & ((week < 53) | (F.weekofyear(week_date) == 53))
    )
    y = F.when(is_week, F.year(week_date)).otherwise(year)
    mo = F.when(is_week, F.month(week_date)).otherwise(f["month"])
    d = F.when(is_week, F.dayofmonth(week_date)).otherwise(f["day"])
    seconds = (f["second"].cast("decimal(16,6)") + f["micro"].cast("decimal(16,6)") / 1_000_000).cast("decimal(16,6)")
    valid = (
        f.isNotNull() & year.between(1, 9999) & (~is_week | week_ok)
        & (f["second"] < 60) & (f["minute"] < 60) & (f["hour"] < 24)
    )
    local = F.when(valid, F.try_make_timestamp_ntz(y, mo, d, f["hour"], f["minute"], seconds))
    offset_us = (f["tz_h"].cast("long") * 3600 + f["tz_m"] * 60 + f["tz_s"]) * 1_000_000 + f["tz_us"]
    offset_us = F.when(f["sign"] == "-", -offset_us).otherwise(offset_us)
    shift = F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (offset_us.cast("decimal(20,6)") / 1_000_000).cast("decimal(18,6)")
    )
    return F.when(f["sign"] == "", local).when(F.abs(offset_us) < 86_400_000_000, local - shift)


def parse_iso_timestamp(raw: Column) -> Column:
    """Parse ISO-8601 text to ``timestamp_ntz`` in UTC; junk becomes NULL.

    For several columns of one DataFrame prefer :func:`with_parsed_timestamps`, which
    evaluates the pattern once per value.
    """
    return timestamp_from_fields(iso_fields(iso_groups(raw)))


def with_parsed_timestamps(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add parsed timestamp columns (``{output: raw text column}``), one stage at a time:
    times in the usual form, then of all others the regex groups, integer fields and timestamps.

    Each stage reads the previous one's columns several times, so the stages must not be
    merged back into one expression. The last stage is a one-row generator: filters on the
    parsed times stay above it instead of being pushed down and re-inlining the pattern
    match into every comparison.
    """
    tmp, usual = ({out: f"{prefix}_{out}" for out in columns} for prefix in ("_iso", "_usual"))
    df = df.withColumns({
        usual[out]: F.when(F.col(raw).rlike(_USUAL), F.substring(raw, 1, 19).try_cast("timestamp_ntz")) for out, raw in columns.items()
    })
    df = df.withColumns({tmp[out]: iso_groups(F.when(F.col(usual[out]).isNull(), F.col(raw))) for out, raw in columns.items()})
    df = df.withColumns({tmp[out]: iso_fields(F.col(tmp[out])) for out in columns})
    keep = [x for x in df.columns if x not in (*tmp.values(), *usual.values()) and x not in columns]
    parsed = F.struct(*[F.coalesce(usual[out], timestamp_from_fields(F.col(tmp[out]))).alias(out) for out in columns])
    return df.select(*keep, F.inline(F.array(parsed)))
