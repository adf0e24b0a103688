"""Expected arrival delay and late-arrival probability from carrier, route and hour.

An additive model, y = mu + a[carrier] + r[route] + h[hour], fitted by one backfitting
pass of shrunken group means: each effect is sum(residual) / (count + strength), so a
rarely seen route or carrier is pulled towards zero instead of fitting noise.

It is fitted to two outcomes at once: the arrival delay in minutes (expected delay) and the
0/1 outcome "more than 15 minutes late" (late probability). Flights whose late probability
exceeds one half are flagged. Both need only counts and sums per carrier, route and hour, so
the flights are read once to fit, and once more to be scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.literals import ntz, to_datetime
from tarmac.schemas import ON_TIME_THRESHOLD_MIN
from tarmac.session import work_root

c = F.col
TARGET = "arrival_delay_min"
FEATURES = ("airline_iata", "route", "dep_hour")
OUTCOMES = ("delay", "late")


def _with_effects(df: DataFrame, effects: DataFrame, feature: str) -> DataFrame:
    """Add the feature's effect on each outcome, ``_delay`` and ``_late``; 0 for unseen values."""
    table = effects.select(c(feature).alias("_key"), *[c(f"effect_{y}") for y in OUTCOMES])
    joined = df.join(table, df[feature].eqNullSafe(table["_key"]), "left")
    return joined.withColumns({f"_{y}": F.coalesce(f"effect_{y}", F.lit(0.0)) for y in OUTCOMES}).drop(*table.columns)


@dataclass
class DelayModel:
    #: Mean of each outcome, and by feature a table of its values' effects.
    means: dict[str, float]
    effects: dict[str, DataFrame]

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add ``predicted_delay_min``, ``late_probability`` and ``late_risk``."""
        out = facts.withColumns({"predicted_delay_min": F.lit(self.means["delay"]), "late_probability": F.lit(self.means["late"])})
        for feature in FEATURES:
            out = _with_effects(out, self.effects[feature], feature).withColumns({
                "predicted_delay_min": c("predicted_delay_min") + c("_delay"),
                "late_probability": c("late_probability") + c("_late"),
            }).drop("_delay", "_late")
        p = F.least(F.greatest(c("late_probability"), F.lit(0.0)), F.lit(1.0))
        return out.withColumn("late_probability", p).withColumn("late_risk", c("late_probability") > 0.5)


def fit_delay_model(train: DataFrame, strength: float = 20.0) -> DelayModel:
    """Fit both outcomes on flights with a known arrival delay."""
    work_root(train.sparkSession)
    late = (c(TARGET) > ON_TIME_THRESHOLD_MIN).cast("double")
    cells = train.where(c(TARGET).isNotNull()).groupBy(*FEATURES).agg(
        F.count("*").alias("n"), F.sum(TARGET).alias("delay"), F.sum(late).alias("late")
    ).checkpoint()
    n, *sums = cells.agg(F.sum("n"), *[F.sum(y) for y in OUTCOMES]).first()
    means = {y: float(total) / n if n else 0.0 for y, total in zip(OUTCOMES, sums)}
    # From here on an outcome's column is the sum of what is still unexplained in the cell.
    left = cells.withColumns({y: c(y) - F.lit(means[y]) * c("n") for y in OUTCOMES})
    effects = {}
    for feature in FEATURES:
        effects[feature] = left.groupBy(feature).agg(*[(F.sum(y) / (F.sum("n") + F.lit(strength))).alias(f"effect_{y}") for y in OUTCOMES])
        explained = _with_effects(left, effects[feature], feature)
        left = explained.withColumns({y: c(y) - c(f"_{y}") * c("n") for y in OUTCOMES}).drop("_delay", "_late")
    return DelayModel(means, effects)


def arrival_delay_model(facts: DataFrame, as_of: str | datetime, strength: float = 20.0) -> DataFrame:
    """Fit on flights whose arrival was known by ``as_of``; score every flight.

    One row per flight with its actual arrival delay (if known), the expected delay, the
    probability of arriving more than 15 minutes late, and the flag.
    """
    known = facts.filter(c("arr_event_ts") < ntz(to_datetime(as_of)))
    scored = fit_delay_model(known, strength).predict(facts)
    return scored.select(
        "id", "flight_iata", "airline_iata", "route", "dep_hour", "scheduled_departure",
        TARGET, "predicted_delay_min", "late_probability", "late_risk",
    )
