"""Densify sparse sales over a complete monthly calendar.

A single aggregation collects each series' monthly values into an array. The wide table, dense
long table and trailing windows are all derived from that array without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.dates import is_in_span, month_diff, period_array
from standin.operators.partitions import repartition_by_keys
from standin.operators.sales import SERIES_KEYS
from standin.periods import Lookback, Span, months_from, period_range


def build_monthly_cells(sales: DataFrame, span: Span) -> DataFrame:
    """Return one row per series with sales in ``span``; ``cells`` holds its monthly net units, floored at 0."""
    sum_exprs = (
        f"sum(IF(month_no = {index}, units, 0D))"
        for index in range(months_from(*span) + 1)
    )
    cells_sql = ", ".join(f"greatest({sum_expr}, 0D)" for sum_expr in sum_exprs)
    return (
        repartition_by_keys(sales.where(is_in_span("period", span)), SERIES_KEYS)
        .withColumn("month_no", month_diff("period", F.lit(span[0])))
        .groupBy(*SERIES_KEYS)
        .agg(F.expr(f"array({cells_sql}) AS cells"))
        .where("array_max(cells) > 0")
    )


def to_wide(series: DataFrame, span: Span) -> DataFrame:
    """Expand ``cells`` into one ``m_YYYY_MM`` column per month."""
    months = enumerate(period_range(*span))
    return series.selectExpr(
        *SERIES_KEYS,
        *(
            f"cells[{index}] AS m_{month.year:04}_{month.month:02}"
            for index, month in months
        ),
    )


def to_long(series: DataFrame, span: Span) -> DataFrame:
    """Explode ``cells`` into one row per series and month, including zeros."""
    exploded = series.select("*", F.posexplode("cells").alias("month_no", "units"))
    return exploded.withColumn("period", F.add_months(F.lit(span[0]), "month_no")).drop(
        "cells", "month_no"
    )


def to_lags(
    series: DataFrame, span: Span, anchors: Sequence[date], lookback: Lookback
) -> DataFrame:
    """Return lag columns for each series and anchor with at least one positive lag. ``span`` must cover all lags."""
    anchored = series.withColumn("anchor", F.explode(period_array(anchors)))
    lag_exprs = (
        f"cells[month_no - {offset}] AS {lag}"
        for lag, offset in zip(lookback.lags, lookback.offsets[1:], strict=True)
    )
    return (
        anchored.withColumn("month_no", month_diff("anchor", F.lit(span[0])))
        .selectExpr("anchor", *SERIES_KEYS, *lag_exprs)
        .where(" OR ".join(f"{lag} > 0" for lag in lookback.lags))
    )
