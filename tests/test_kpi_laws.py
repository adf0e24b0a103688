"""Properties of the KPI jobs that hold whatever the data."""

import pyspark.sql.functions as F

from tarmac import jobs
from tarmac.operators import facts, kpis
from tarmac.sources.tables import read_flights

COLS = ["airline_iata", "metric_name", "metric_value", "window_type", "calculated_at"]


def _set(df):
    return {tuple(r) for r in df.select(*COLS).collect()}


def test_all_hubs_contains_the_hub(spark, sf001):
    every = jobs.all_hubs_unified_metrics(spark, sf001).filter(F.col("hub") == "BLR").drop("hub")
    assert _set(every) == _set(jobs.unified_metrics(spark, sf001))


def test_backfill_last_day_is_unified(spark, sf001):
    back = jobs.daily_kpi_backfill(spark, sf001)
    assert back.select("calculated_at").distinct().count() == 31
    last = back.filter(F.col("calculated_at") == F.lit("2024-01-31 01:00:00+00:00").cast("timestamp"))
    assert _set(last) == _set(jobs.unified_metrics(spark, sf001))


def test_windows_nest_and_rates_bounded(spark, sf001):
    u = jobs.unified_metrics(spark, sf001)
    rates = u.filter(F.col("metric_name").contains("_pct"))
    assert rates.filter((F.col("metric_value") < 0) | (F.col("metric_value") > 100)).count() == 0
    counts = {
        (r.airline_iata, r.window_type): r.n
        for r in u.groupBy("airline_iata", "window_type").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    order = ["24h", "7d", "30d"]
    for (airline, window), n in counts.items():
        i = order.index(window)
        if i + 1 < len(order):
            assert n <= counts.get((airline, order[i + 1]), 0)


def test_hour_counts_sum_to_airline(spark, sf001):
    flights = read_flights(spark, f"{sf001}/flights.parquet")
    cube = kpis.kpi_cube(facts.hub_facts(flights, "BLR"), ["2024-01-31 01:00:00"])
    hours = cube.filter(F.col("level") == kpis.HOUR_DEP).groupBy("window_type", "airline_iata").agg(
        F.sum("elig").alias("e"))
    routes = cube.filter(F.col("level") == kpis.ROUTE_DEP).groupBy("window_type", "airline_iata").agg(
        F.sum("elig").alias("e"))
    assert sorted(hours.collect()) == sorted(routes.collect())


def test_rank_ties_share_and_gap(spark, sf001):
    ranks = jobs.rank_airlines(spark, sf001).toPandas()
    for _, g in ranks.groupby("window_type"):
        for _, row in g.iterrows():
            higher = (g["composite_score"] > row["composite_score"]).sum()
            assert row["airline_rank"] == higher + 1
