"""Numeric coercion and money helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text accepted by the coercion rule: optional sign, digits with an optional
# fraction, optional exponent; surrounding spaces are ignored.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def to_double(text: Column) -> Column:
    """Text (or JSON number text) to DOUBLE; anything that is not number text gives null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def to_whole(text: Column) -> Column:
    """Like :func:`to_double`, but BIGINT and only for whole numbers."""
    d = to_double(text)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def cents_to_euros(cents: Column) -> Column:
    """Cents to euros; null stays null."""
    return cents / F.lit(100.0)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, the way report frames are rounded
    (scale, round to the nearest even integer, unscale)."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
