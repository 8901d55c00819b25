"""Row-level accuracy checks and aggregate error metrics for estimates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ToleranceBand:
    """The range around the actual value within which an estimate counts as accurate.

    ``slack`` is an absolute tolerance that widens both bounds, so that rounding error alone does not
    move an estimate in or out of the band.
    """

    low: float = 0.8
    high: float = 1.2
    slack: float = 0.0

    def holds(self, estimate: Column, actual: Column) -> Column:
        return estimate.between(
            self.low * actual - self.slack, self.high * actual + self.slack
        )


def zero_mismatch(first: Column, second: Column) -> Column:
    """Return 1 if only ``first`` is 0, 0 if only ``second`` is 0, and null otherwise."""
    return F.when((first == 0) != (second == 0), (first == 0).cast("int"))


def mean_squared_error(estimate: Column, actual: Column) -> Column:
    return F.avg(F.pow(actual - estimate, 2))


def explained_variance(estimate: Column, actual: Column) -> Column:
    """Return ``1 - Var(actual - estimate) / Var(actual)``, or null if ``actual`` is constant."""
    return F.when(
        F.min(actual) < F.max(actual),
        1 - F.try_divide(F.var_pop(actual - estimate), F.var_pop(actual)),
    )


def approx_quantiles(column: str, percentiles: Sequence[int]) -> list[Column]:
    """Return ``p<percentile>`` aggregates from one shared sketch. Each is an input value within 0.1% rank error."""
    quantiles = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], 1_000
    )
    return [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
