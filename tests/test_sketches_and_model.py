"""Approximate statistics against exact ones, and the delay model on held-out flights."""

import math

import pandas as pd
import pyspark.sql.functions as F

from tarmac import jobs
from tarmac.operators import facts, model
from tarmac.sources.tables import read_flights

AS_OF = pd.Timestamp("2024-01-31 01:00:00")
STARTS = {"24h": AS_OF - pd.Timedelta(days=1), "7d": AS_OF - pd.Timedelta(days=7), "30d": AS_OF - pd.Timedelta(days=30)}


def _facts(spark, sf001):
    return facts.flight_facts(read_flights(spark, f"{sf001}/flights.parquet"), "BLR").toPandas()


def test_quantiles_within_rank_tolerance(spark, sf001):
    f = _facts(spark, sf001)
    got = jobs.approx_delay_quantiles(spark, sf001).toPandas()
    for _, row in got.iterrows():
        rows = f[(f["airline_iata"] == row["airline_iata"]) & (f["arr_event_ts"] >= STARTS[row["window_type"]])]
        delays = sorted(rows["arrival_delay_min"].dropna())
        assert row["n"] == len(delays)
        for q, col in ((0.5, "p50_delay_min"), (0.9, "p90_delay_min")):
            target = math.ceil(q * len(delays))
            ranks = [i + 1 for i, d in enumerate(delays) if d == row[col]]
            assert ranks, (row, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(delays) + 1e-9


def test_distinct_codes_within_five_percent(spark, sf001):
    f = _facts(spark, sf001)
    got = jobs.approx_distinct_flight_codes(spark, sf001).toPandas()
    assert len(got) > 0
    for _, row in got.iterrows():
        rows = f[(f["airline_iata"] == row["airline_iata"]) & (f["dep_event_ts"] >= STARTS[row["window_type"]])]
        exact = rows["flight_iata"].nunique()
        assert row["flights"] == len(rows)
        assert row["codes_approx"] <= row["flights"]
        assert abs(row["codes_approx"] - exact) <= 0.05 * exact


def _planted_flights(spark, n=4000):
    """Flights with a known structure: carrier and hour effects plus noise, and odd rows
    (NULL route, NULL delay). Carriers and routes are made up for the test."""
    import random

    rng = random.Random(7)
    carriers = {"AA": 0.0, "BB": 25.0, "CC": -5.0, "DD": 45.0}
    rows = []
    for i in range(n):
        carrier = rng.choice(list(carriers))
        hour = rng.randrange(24)
        route = rng.choice(["BLR-DLX", "DLX-BLR", "BLR-QQA", None])
        delay = carriers[carrier] + (20.0 if 17 <= hour <= 20 else 0.0) + rng.gauss(0, 10)
        if i % 97 == 0:
            delay = None
        rows.append((i, carrier, route, hour, delay))
    return spark.createDataFrame(rows, "id long, airline_iata string, route string, dep_hour int, arrival_delay_min double")


def test_delay_model_beats_mean_on_held_out_flights(spark):
    df = _planted_flights(spark)
    held_out = F.abs(F.xxhash64("id")) % 5 == 0
    fitted = model.fit_delay_model(df.filter(~held_out))
    scored = fitted.predict(df.filter(held_out)).toPandas().dropna(subset=["arrival_delay_min"])
    y = scored["arrival_delay_min"]
    rmse_model = ((scored["predicted_delay_min"] - y) ** 2).mean() ** 0.5
    rmse_mean = ((fitted.means["delay"] - y) ** 2).mean() ** 0.5
    assert rmse_model < 0.6 * rmse_mean
    late = (y > 15).astype(float)
    brier_model = ((scored["late_probability"] - late) ** 2).mean()
    brier_base = ((fitted.means["late"] - late) ** 2).mean()
    assert brier_model < 0.8 * brier_base
    flagged = scored[scored["late_risk"]]
    assert (flagged["arrival_delay_min"] > 15).mean() > 0.8


def test_delay_model_job_scores_every_hub_flight(spark, sf001):
    out = jobs.arrival_delay_model(spark, sf001)
    assert out.count() == jobs.flight_facts(spark, sf001).count()
    assert out.filter(F.col("late_probability").isNull() | (F.col("late_probability") < 0)).count() == 0
