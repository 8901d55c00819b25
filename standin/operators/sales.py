"""Clean raw reports into sales, and split sales into observed and holdout sets for backtesting.

*Sales* have ``supplier_id, product_id, period, units``; their rows are additive. *Cutoffs* have one
row per listed supplier with ``cutoff``, the first period in which it is treated as missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.functions.dates import (
    is_valid_period,
    is_in_span,
    month_start,
    utc_midnight,
)
from standin.functions.values import is_finite, sum_where
from standin.operators.joins import join_lookup
from standin.periods import Day, Span

SERIES_KEYS = ("supplier_id", "product_id")
USABLE = "usable"
OBSERVED = "observed"
TRUTH = "truth"


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid report row must satisfy, keyed by failure status."""
    return {
        "no_supplier": F.col("supplier_id").isNotNull(),
        "no_product": F.col("product_id").isNotNull(),
        "bad_period": is_valid_period(F.col("report_year"), F.col("report_month")),
        "bad_units": is_finite(F.col("units")),
    }


def report_status() -> Column:
    """Return the status of the first validation rule a raw report row fails, or ``usable`` if all pass."""
    failures = (
        F.when(~F.coalesce(rule, F.lit(False)), status)
        for status, rule in _validation_rules().items()
    )
    return F.coalesce(*failures, F.lit(USABLE))


def report_period() -> Column:
    return month_start(F.col("report_year"), F.col("report_month"))


def get_valid_sales(reports: DataFrame, span: Span | None = None) -> DataFrame:
    """Return valid report rows with a ``period`` column. Duplicates, zeros and returns are retained."""
    for rule in _validation_rules().values():
        reports = reports.where(rule)
    sales = reports.withColumn("period", report_period())
    if span:
        # Predicate pushdown works on the stored year, but not on the derived period.
        sales = sales.where(
            F.col("report_year").between(span[0].year, span[1].year)
            & is_in_span("period", span)
        )
    return sales.select(*SERIES_KEYS, "region_id", "period", "units", "received_at")


def to_reports(sales: DataFrame) -> DataFrame:
    """Convert loaded sales to the raw report schema for appending. Missing optional columns are null."""

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name)
            if name in sales.columns
            else F.lit(None).cast(data_type).alias(name)
        )

    year = F.year("period").alias("report_year")
    month = F.month("period").alias("report_month")
    return sales.select(
        *SERIES_KEYS,
        col_or_null("region_id", "bigint"),
        year,
        month,
        "units",
        col_or_null("received_at", "timestamp"),
    )


def filter_received_before(df: DataFrame, day: Day) -> DataFrame:
    """Keep rows received before 00:00 UTC on ``day``. Rows with a null ``received_at`` are dropped."""
    return df.where(F.col("received_at") < utc_midnight(F.lit(day)))


def get_cutoff_periods(supplier_cutoffs: DataFrame) -> DataFrame:
    cutoff = month_start(F.col("cutoff_year"), F.col("cutoff_month"))
    return supplier_cutoffs.select("supplier_id", cutoff.alias("cutoff"))


def is_held_out(period_col: str = "period") -> Column:
    """Check whether the row has a supplier ``cutoff`` and ``period_col`` is on or after it."""
    return F.col("cutoff").isNotNull() & (F.col(period_col) >= F.col("cutoff"))


def holdout_side() -> Column:
    return F.when(is_held_out(), TRUTH).otherwise(OBSERVED)


def with_cutoff(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``cutoff``, which is null for suppliers not in ``cutoffs``."""
    return join_lookup(df, cutoffs, ["supplier_id"])


def observed(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add each supplier's ``cutoff`` and keep the rows before it. Suppliers without a cutoff keep all rows."""
    return with_cutoff(df, cutoffs).where(~is_held_out())


def held_out(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add each supplier's ``cutoff`` and keep the rows on or after it."""
    return join_lookup(df, cutoffs, ["supplier_id"], "inner").where(is_held_out())


def aggregate_net_units(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sum units per key and period, net of returns."""
    return sales.groupBy(*keys, "period").agg(F.sum("units").alias("units"))


def aggregate_sales_and_returns(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Aggregate sold, returned and net units per key and period."""
    units = F.col("units")
    return sales.groupBy(*keys, "period").agg(
        sum_where(units > 0, units).alias("sold_units"),
        sum_where(units < 0, -units).alias("returned_units"),
        F.sum(units).alias("net_units"),
        F.count("*").alias("n_rows"),
    )


def distinct_periods(df: DataFrame, period_col: str = "period") -> tuple[date, ...]:
    """Collect a column's distinct periods in ascending order. The result is bounded by the number of months."""
    return tuple(
        sorted(row[0] for row in df.select(period_col).dropna().distinct().collect())
    )
