"""Column expressions shared by the operators: cleaning, parsing, rounding and KPI rules."""

from tarmac.functions.isotime import parse_iso_timestamp
from tarmac.functions.kpi import (
    airline_code,
    arrival_eligible,
    composite_score,
    delay_micros,
    departure_eligible,
    normalized_status,
    on_time,
)
from tarmac.functions.literals import ntz, to_datetime, utc_instant
from tarmac.functions.numeric import mean_minutes, mean_minutes_rounded, round_ratio
from tarmac.functions.text import clean, strip

__all__ = [
    "airline_code", "arrival_eligible", "clean", "composite_score", "delay_micros",
    "departure_eligible", "mean_minutes", "mean_minutes_rounded", "normalized_status", "ntz",
    "on_time", "parse_iso_timestamp", "round_ratio", "strip", "to_datetime", "utc_instant",
]
