"""Cleaning of raw feed strings, with the same notion of whitespace as Python's str.strip."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters str.isspace() accepts: ASCII tab to carriage return, the four information
# separators U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    "[\\x{09}-\\x{0d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
_STRIP = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace (Unicode-aware)."""
    return F.regexp_replace(text, _STRIP, "")


def written_value(text: Column) -> Column:
    """A JSON number or boolean as Python writes it: ``True``, ``1``, ``1.5``, ``1e+16``, ``1e-05``.

    An integer keeps its digits. Any other number is the shortest text of its double value, in
    exponent form from 1e16 up and below 0.0001.
    """
    number = text.try_cast("double")
    java = number.cast("string")  # in exponent form from 1e7 up and below 0.001
    plain = F.regexp_replace(java.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+$", "$1")
    signed = F.regexp_replace(F.regexp_replace(java, r"(\.0)?E-", "e-"), r"(\.0)?E", "e+")
    exponent = F.regexp_replace(signed, r"e([-+])(\d)$", "e$10$2")
    real = F.when(~java.contains("E"), java).when((F.abs(number) < 1e16) & (F.abs(number) >= 1e-4), plain).otherwise(exponent)
    return (
        F.when(text == "true", "True").when(text == "false", "False")
        .when(text.rlike("^-?[0-9]+$"), text).otherwise(real)
    )


def clean(text: Column, max_len: int | None = None) -> Column:
    """Strip, turn an empty result into NULL, then keep the first ``max_len`` characters."""
    stripped = strip(text)
    kept = F.substring(stripped, 1, max_len) if max_len else stripped
    return F.when(stripped != "", kept)
