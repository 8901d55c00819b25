"""Jobs that validate, split, enrich and reshape raw sales data."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.concurrency import run_concurrently
from standin.functions.dates import month_start
from standin.inputs import InputSource, Inputs
from standin.operators import quality, reshape
from standin.operators.lookups import ATTRIBUTE_DEFAULTS, enrich
from standin.operators.sales import (
    SERIES_KEYS,
    USABLE,
    holdout_side,
    is_held_out,
    observed,
    report_status,
    aggregate_sales_and_returns,
    with_cutoff,
)
from standin.plans.defaults import FIRST_MONTH, LAST_MONTH
from standin.sources.schemas import SALES_SCHEMA
from standin.sources.tables import Table
from standin.workspace import WorkspaceLike, Workspace


def validate_reports(
    spark: SparkSession, data: InputSource, out: WorkspaceLike = None
) -> DataFrame:
    """Split raw reports into usable and quarantined rows, and count data quality issues per supplier.

    Rows are written unchanged to ``checked_reports``, along with their status. Duplicates and returns are
    counted but not rejected, since both can be legitimate.
    """
    outcome = F.when(F.col("status") == USABLE, USABLE).otherwise("quarantined")
    validated = (
        Inputs.of(spark, data)
        .table("unit_reports")
        .withColumn("status", report_status())
    )
    stored = Workspace.of(spark, out).publish(
        "checked_reports",
        validated.withColumn("outcome", outcome),
        ["outcome"],
        compact=False,
    )
    return quality.count_quality_issues(stored.drop("outcome"))


def audit_lookups(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count sales rows with no match or multiple matches, per month and lookup table."""
    inputs = Inputs.of(spark, data)
    price_period = month_start(F.col("price_year"), F.col("price_month")).alias(
        "period"
    )
    join_keys = {
        "product_info": ["product_id"],
        "product_prices": ["product_id", price_period],
        "product_clusters": ["product_id"],
        "region_clusters": ["region_id"],
    }
    lookups = {
        name: inputs.table(name).select(*columns)
        for name, columns in join_keys.items()
        if inputs.has(name)
    }
    return quality.lookup_audit(inputs.sales(), lookups)


def holdout_split(
    spark: SparkSession, data: InputSource, out: WorkspaceLike = None
) -> DataFrame:
    """Set up a backtest by holding out each listed supplier's sales from its cutoff onward.

    Observed sales and held-out ground truth are written to ``holdout/side=observed`` and ``holdout/side=truth``
    as CSV with headers, and invalid rows to ``holdout_rejects``. No aggregation or shuffle is performed.
    """
    workspace = Workspace.of(spark, out)
    store_holdout(Inputs.of(spark, data), workspace)
    return holdout_table(workspace).read()


def holdout_table(workspace: Workspace) -> Table:
    return workspace.table(
        "holdout",
        {"side": "string", **SALES_SCHEMA},
        ["side"],
        file_format="csv",
        compact=False,
    )


def store_holdout(inputs: Inputs, workspace: Workspace) -> None:
    workspace.journal.reopen("holdout")
    validated = inputs.table("unit_reports").withColumn("status", report_status())
    rejects = validated.where(F.col("status") != USABLE)
    split_sales = with_cutoff(inputs.sales(), inputs.cutoffs).withColumn(
        "side", holdout_side()
    )
    outputs = [
        (holdout_table(workspace), split_sales),
        (workspace.table("holdout_rejects", rejects), rejects),
    ]
    run_concurrently(
        workspace.spark, [partial(table.overwrite, df) for table, df in outputs]
    )


def load_inputs(spark: SparkSession, data: InputSource) -> DataFrame:
    """Enrich observed sales with product attributes and a group column from each available cluster mapping."""
    inputs = Inputs.of(spark, data)
    clusters = inputs.clusters()
    enriched = enrich(inputs.observed(), inputs.products, clusters)
    return enriched.select(
        *SALES_SCHEMA, *ATTRIBUTE_DEFAULTS, *(kind.group for kind in clusters)
    )


def period_totals(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate observed sales by supplier, product and month, reporting returns separately."""
    inputs = Inputs.of(spark, data)
    return observed(aggregate_sales_and_returns(inputs.sales()), inputs.cutoffs).drop(
        "cutoff"
    )


def pivot_periods(
    spark: SparkSession,
    data: InputSource,
    *,
    first: date = FIRST_MONTH,
    last: date = LAST_MONTH,
) -> DataFrame:
    """Pivot observed sales to one row per series and one column per month, filling gaps with 0."""
    date_range = first, last
    return reshape.to_wide(
        reshape.build_monthly_cells(
            Inputs.of(spark, data).observed(date_range), date_range
        ),
        date_range,
    )


def dense_series(
    spark: SparkSession,
    data: InputSource,
    *,
    first: date = FIRST_MONTH,
    last: date = LAST_MONTH,
) -> DataFrame:
    """Zero-fill each series to one row per month; ``is_hidden`` flags held-out months, where 0 means unknown."""
    inputs = Inputs.of(spark, data)
    date_range = (first, last)
    monthly_cells = with_cutoff(
        reshape.build_monthly_cells(inputs.observed(date_range), date_range),
        inputs.cutoffs,
    )
    return reshape.to_long(monthly_cells, date_range).select(
        *SERIES_KEYS, "period", "units", is_held_out().alias("is_hidden")
    )
