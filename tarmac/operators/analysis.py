"""Reshaping and comparison of the long-format KPIs: pivots, boards, z-scores, melts.

These work on the unified metrics of one snapshot (one row per carrier, metric and
window) and on per-carrier flight counts; both are small, bounded by the number of
carriers, so window functions without a partition are acceptable here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schemas import AVG_ARR, AVG_DEP, CORE_METRICS, OTA, OTD, SCORE, WINDOW_ORDER

c = F.col
BOARD_COLUMNS = ["airline_iata", "airline_label", "flight_count", SCORE, OTA]


def flight_counts(facts: DataFrame) -> DataFrame:
    """All-time flights per carrier code (case-sensitive), largest first."""
    return (
        facts.groupBy("airline_iata").agg(F.count(F.lit(1)).alias("flight_count"))
        .orderBy(c("flight_count").desc(), c("airline_iata").asc())
    )


def pivot_metrics(
    metrics: DataFrame, names: Sequence[str] | None = CORE_METRICS, like: str | None = None,
) -> DataFrame:
    """Long to wide: one row per carrier and window, one column per metric.

    ``names`` picks exact metric names (the six core ones by default); ``like`` instead keeps
    names containing a substring, and ``names=None, like=None`` keeps all of them.
    """
    if like is not None:
        metrics = metrics.filter(c("metric_name").contains(like))
        names = None
    elif names is not None:
        metrics = metrics.filter(c("metric_name").isin(list(names)))
    grouped = metrics.groupBy("airline_iata", "window_type")
    pivoted = grouped.pivot("metric_name", list(names) if names is not None else None)
    return pivoted.agg(F.first("metric_value"))


def with_volume(wide: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the all-time flight count and the label ``XX (n flts)`` (0 when unknown)."""
    joined = wide.join(counts.select("airline_iata", "flight_count"), "airline_iata", "left")
    label = F.concat(
        c("airline_iata"), F.lit(" ("), F.coalesce(c("flight_count"), F.lit(0)).cast("string"), F.lit(" flts)")
    )
    return joined.withColumn("airline_label", label)


def window_board(with_vol: DataFrame, window: str | None = None, top_n: int | None = None) -> DataFrame:
    """Scored carriers numbered 1..N by score (ties by code) within each window.

    ``window`` keeps one window; ``top_n`` keeps the first N of each.
    """
    df = with_vol.filter(c(SCORE).isNotNull())
    if window is not None:
        df = df.filter(c("window_type") == window)
    order = Window.partitionBy("window_type").orderBy(c(SCORE).desc(), c("airline_iata").asc())
    df = df.withColumn("rank", F.row_number().over(order).cast("int"))
    if top_n is not None:
        df = df.filter(c("rank") <= top_n)
    return df


def kpi_zscores(top: DataFrame) -> DataFrame:
    """Population z-scores of five KPIs within ``top``; delays negated; zero spread is 0."""
    kpis = [OTA, OTD, AVG_ARR, AVG_DEP, SCORE]
    long = top.select(
        "airline_iata",
        F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), c(k).cast("double").alias("value")) for k in kpis])),
    )
    per_kpi = Window.partitionBy("kpi")
    mean = F.avg("value").over(per_kpi)
    sd = F.stddev_pop("value").over(per_kpi)
    z = F.when(sd == 0, F.lit(0.0)).otherwise((c("value") - mean) / sd)
    z = F.when(c("kpi").isin(AVG_ARR, AVG_DEP), -z).otherwise(z)
    return long.select("airline_iata", "kpi", z.alias("z"))


def minmax_ota(top: DataFrame) -> DataFrame:
    """OTA scaled by the group's min and max; a NULL rate counts as 0 after the bounds."""
    everyone = Window.partitionBy()
    lo = F.min(OTA).over(everyone)
    hi = F.max(OTA).over(everyone)
    v = F.coalesce(c(OTA), F.lit(0.0))
    scaled = F.when(lo.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))
    return top.select("airline_iata", scaled.alias("ota_scaled"))


def melt_kpis(top: DataFrame) -> DataFrame:
    """Four rows per carrier: both rates (kind 'rates') and both mean delays ('delays')."""
    specs = [
        ("rates", "On-time arrival", OTA),
        ("rates", "On-time departure", OTD),
        ("delays", "Arrival delay", AVG_ARR),
        ("delays", "Departure delay", AVG_DEP),
    ]
    return top.select(
        "airline_iata", "airline_label",
        F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("metric"), c(col).cast("double").alias("value"))
            for kind, label, col in specs
        ])),
    ).select("kind", "airline_iata", "airline_label", "metric", "value")


def performance_map(board: DataFrame, labelled_n: int = 12, summary_n: int = 25) -> DataFrame:
    """Carriers with both OTA and mean arrival delay, the exact median OTA, and the best
    ``labelled_n`` and ``summary_n`` marked by rank."""
    kept = board.filter(c(OTA).isNotNull() & c(AVG_ARR).isNotNull())
    everyone = Window.partitionBy()
    by_rank = Window.orderBy(c("rank").asc(), c("airline_iata").asc())
    return kept.select(
        "airline_iata", "rank", c(OTA).alias(OTA), c(AVG_ARR).alias(AVG_ARR), "flight_count",
        F.percentile(OTA, F.lit(0.5)).over(everyone).alias("median_ota"),
        F.row_number().over(by_rank).alias("_n"),
    ).select(
        "airline_iata", "rank", OTA, AVG_ARR, "flight_count", "median_ota",
        (c("_n") <= labelled_n).alias("labelled"), (c("_n") <= summary_n).alias("in_summary"),
    )


def score_trend(with_vol: DataFrame, top: DataFrame) -> DataFrame:
    """Scores in every window for the carriers in ``top``, with the window's length order."""
    order = F.create_map(*[x for k, v in WINDOW_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return (
        with_vol.filter(c(SCORE).isNotNull())
        .join(top.select("airline_iata"), "airline_iata", "left_semi")
        .select("airline_iata", "window_type", order[c("window_type")].cast("int").alias("window_order"), SCORE)
    )


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """Number of core metric rows and of distinct carriers among them."""
    core = metrics.filter(c("metric_name").isin(list(CORE_METRICS)))
    return core.agg(
        F.count(F.lit(1)).alias("metric_rows"), F.count_distinct("airline_iata").alias("airlines")
    )
