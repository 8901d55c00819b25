"""Jobs that build the supplier panel and report on constant suppliers, reporting gaps and pool coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions import history
from standin.inputs import InputSource, Inputs
from standin.operators import quality
from standin.operators.lookups import with_attributes, with_price
from standin.operators.panel import (
    build_anchor_slices,
    get_member_sales,
    build_lagged_series,
)
from standin.operators.partitions import materialize_in_small_tasks, task_count
from standin.operators.roster import (
    MISSING,
    get_anchor_activity,
    build_full_roster,
    find_inactive_intervals,
    get_monthly_activity,
    get_panel_members,
)
from standin.operators.sales import SERIES_KEYS, aggregate_net_units, observed
from standin.periods import Lookback
from standin.plans.defaults import (
    ALL_MONTHS,
    ANCHORS,
    LAST_MONTH,
    MONTHLY,
    QUARTERLY,
    TARGET,
)
from standin.sources.scratch import materialize


def build_panel_slices(
    inputs: Inputs,
    anchors: Sequence[date],
    lookback: Lookback,
    grain: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Build each anchor's pooled panel with one row per series and month."""
    sales_df = inputs.sales(lookback.span(anchors))
    return build_anchor_slices(
        sales_df,
        get_panel_members(sales_df, inputs.cutoffs, anchors, lookback),
        anchors,
        lookback,
        grain,
    )


def build_panel_series(
    inputs: Inputs,
    anchors: Sequence[date],
    lookback: Lookback,
    grain: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Build each anchor's pooled panel with one row per series."""
    if "region_id" in grain:
        inputs.requiring("region_id")
    return build_lagged_series(
        build_panel_slices(inputs, anchors, lookback, grain), lookback, grain
    )


def constant_suppliers(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ALL_MONTHS,
    lookbacks: Sequence[Lookback] = (MONTHLY, QUARTERLY),
) -> DataFrame:
    """Return the suppliers with sales in every period of the lookback window, per periodicity and anchor."""
    inputs = Inputs.of(spark, data)
    longest_lookback = max(lookbacks, key=lambda lookback: lookback.months)
    positive_sales_df = inputs.sales(longest_lookback.span(anchors)).where(
        F.col("units") > 0
    )
    activity_df = materialize(
        get_monthly_activity(positive_sales_df, inputs.cutoffs), "activity"
    )

    def get_constant_suppliers(lookback: Lookback) -> DataFrame:
        return (
            get_anchor_activity(activity_df, anchors, lookback)
            .where("is_constant")
            .select(
                F.lit(lookback.periodicity).alias("periodicity"),
                "anchor",
                "supplier_id",
                "min_units",
                F.col("cutoff").isNull().alias("in_growth_panel"),
            )
        )

    return reduce(DataFrame.unionByName, map(get_constant_suppliers, lookbacks))


def supplier_roster(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Classify suppliers at each anchor as missing, kept for training, pooled or dropped."""
    inputs = Inputs.of(spark, data)
    return build_full_roster(
        get_monthly_activity(inputs.sales(), inputs.cutoffs),
        inputs.cutoffs,
        anchors,
        lookback,
    )


def reporting_gaps(
    spark: SparkSession, data: InputSource, *, last: date = LAST_MONTH
) -> DataFrame:
    """Find the start and length of each reporting gap, to identify suppliers that need imputation."""
    inputs = Inputs.of(spark, data)
    return find_inactive_intervals(
        get_monthly_activity(inputs.sales((date.min, last)), inputs.cutoffs), last
    )


def build_panel(
    spark: SparkSession,
    data: InputSource,
    *,
    period: date = TARGET,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Aggregate the full sales history of the suppliers that are constant or missing in ``period``.

    Listed suppliers keep their ID and the rest are aggregated into the pool. Returns are netted against
    sales, and zero or negative totals are kept, so the retained suppliers' unit totals are preserved.
    """
    inputs = Inputs.of(spark, data)
    members_df = get_panel_members(
        inputs.sales(lookback.span([period])), inputs.cutoffs, [period], lookback
    )
    return aggregate_net_units(get_member_sales(inputs.sales(), members_df, [period]))


def anchor_panel(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Build the pooled sales history for all anchors at once, using each anchor's own supplier roster."""
    inputs = Inputs.of(spark, data)
    panel_df = with_attributes(
        build_panel_slices(inputs, anchors, lookback),
        inputs.products,
        ["maker_id", "category"],
    )
    return panel_df.select(
        "anchor", *SERIES_KEYS, "period", "role", "maker_id", "category", "units"
    )


def series_labels(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Return the series that get a feature row at each anchor, with their label, price and ``has_history`` flag."""
    inputs = Inputs.of(spark, data)
    labels_df = with_price(
        build_panel_series(inputs, anchors, lookback), inputs.prices(anchors), "anchor"
    ).select(
        "anchor",
        *SERIES_KEYS,
        "role",
        F.when(F.col("role") != MISSING, F.col("current")).alias("y"),
        (history.maximum(lookback.lags) > 0).alias("has_history"),
        "price",
    )
    return (
        materialize_in_small_tasks(labels_df, "labels")
        if task_count(labels_df)
        else labels_df
    )


def panel_coverage(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Compute the pool's share of each category, since the growth estimates are derived from the pool."""
    inputs = Inputs.of(spark, data)
    members_df = get_panel_members(
        inputs.sales(lookback.span(anchors)), inputs.cutoffs, anchors, lookback
    )
    positive_sales_df = observed(
        inputs.sales_in(anchors).where(F.col("units") > 0), inputs.cutoffs
    )
    return quality.compute_pool_coverage(
        with_attributes(positive_sales_df, inputs.products, ["category"]), members_df
    )


def approx_panel_breadth(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Compute approximate distinct counts of suppliers, products and series per category in each anchor's window."""
    inputs = Inputs.of(spark, data)
    positive_sales_df = inputs.observed(lookback.span(anchors)).where(
        F.col("units") > 0
    )
    return quality.approx_window_cardinality(
        with_attributes(positive_sales_df, inputs.products, ["category"]),
        anchors,
        lookback,
    )
