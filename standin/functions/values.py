"""Column expressions for cleaning scalar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_YEARS_ON_MARKET = 100
MAKER_CODES = 65_536


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def clamp_units(value: Column) -> Column:
    """Replace negative, null and non-finite unit estimates with 0."""
    return F.when(is_finite(value) & (value > 0), value).otherwise(0.0)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0.0))


def id_from_number(value: Column) -> Column:
    """Cast a double to a long, truncating toward zero. Return null if it does not fit in 64 bits."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("long"))


def id_from_text(text: Column) -> Column:
    """Parse ASCII digits with optional trailing spaces as a long. Return null if invalid."""
    return F.regexp_extract(text, r"\A([0-9]+) *\z", 1).try_cast("long")


def cap_launch_year(years: Column) -> Column:
    """Cap years on the market at ``MAX_YEARS_ON_MARKET`` to limit placeholder values. Nulls are preserved."""
    return F.when(years > MAX_YEARS_ON_MARKET, MAX_YEARS_ON_MARKET).otherwise(years)


def maker_code(maker_id: Column) -> Column:
    """Map a maker id to an unsigned 16-bit code. Codes of different makers can collide."""
    return F.pmod(maker_id, F.lit(MAKER_CODES)).cast("int")
