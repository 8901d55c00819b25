"""Growth formulas used by the model-free estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback divisor when the trailing mean is 0, so that newly sold items get a large but finite growth rate.
ZERO_BASE_DIVISOR = 0.1


def growth_rate(current: Column, base: Column) -> Column:
    """Return the relative change from the trailing mean ``base`` to ``current``."""
    return (current - base) / F.when(base == 0, ZERO_BASE_DIVISOR).otherwise(base)


def growth_estimate(own_mean: Column, growth: Column) -> Column:
    """Apply a growth rate to a series' trailing mean. Return 0 if either is null."""
    return F.coalesce(own_mean * (1 + growth), F.lit(0.0))
