"""Trailing window statistics computed from lag columns.

Lag columns are ordered most recent first, with missing periods already filled with 0. Each
statistic is therefore a row-level expression that needs neither a window frame nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def diff_mean(lags: Sequence[str]) -> Column:
    """Return the mean first difference, or 0 for a single value."""
    return F.expr(f"({lags[0]} - {lags[-1]}) / {max(len(lags) - 1, 1)}")


def mean(lags: Sequence[str]) -> Column:
    return F.expr(_mean_sql(lags))


def median(lags: Sequence[str]) -> Column:
    """Return the median, averaging the two middle values for an even number of lags."""
    sorted_sql = f"sort_array(array({', '.join(lags)}))"
    middle_indices = sorted({(len(lags) - 1) // 2, len(lags) // 2})
    return F.expr(_mean_sql([f"{sorted_sql}[{index}]" for index in middle_indices]))


def minimum(lags: Sequence[str]) -> Column:
    return F.expr(f"least({', '.join(lags)})" if len(lags) > 1 else lags[0])


def maximum(lags: Sequence[str]) -> Column:
    return F.expr(f"greatest({', '.join(lags)})" if len(lags) > 1 else lags[0])


def std(lags: Sequence[str]) -> Column:
    """Return the sample standard deviation, which is exactly 0 if all values are equal."""
    if len(lags) == 1:
        return F.lit(0.0)
    all_equal_sql = " AND ".join(f"{lags[0]} = {lag}" for lag in lags[1:])
    sum_of_squares_sql = " + ".join(
        f"pow({lag} - {_mean_sql(lags)}, 2)" for lag in lags
    )
    return F.expr(
        f"IF({all_equal_sql}, 0D, sqrt(({sum_of_squares_sql}) / {len(lags) - 1}))"
    )


def active(lags: Sequence[str]) -> Column:
    """Count the periods with positive sales."""
    return F.expr(" + ".join(f"int({lag} > 0)" for lag in lags))


STATISTICS = {
    "diff_mean": diff_mean,
    "mean": mean,
    "median": median,
    "min": minimum,
    "max": maximum,
    "std": std,
    "active": active,
}


def statistics(lags: Sequence[str], prefix: str = "") -> list[Column]:
    """Return all statistics for one window, aliased as ``<prefix><statistic>``."""
    return [
        statistic(lags).alias(prefix + name) for name, statistic in STATISTICS.items()
    ]


def _mean_sql(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)}) / {len(terms)}"
