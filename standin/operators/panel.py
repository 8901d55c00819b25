"""Build the pooled panel: listed suppliers stay separate, and all other constant suppliers are pooled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.dates import first_open_period, month_diff, period_array
from standin.operators.bloom import might_contain
from standin.operators.joins import join_lookup, fits_one_task
from standin.operators.partitions import task_count
from standin.operators.roster import member_role, get_membership_intervals
from standin.operators.sales import SERIES_KEYS, is_held_out, aggregate_net_units
from standin.periods import Lookback, normalize_periods
from standin.sources.scratch import materialize

# Real IDs are positive, so these sentinel values cannot collide with them.
POOL_ID = -1
NO_REGION = 0

REGIONAL_SERIES_KEYS = ("supplier_id", "region_id", "product_id")


def get_member_sales(
    sales: DataFrame,
    members: DataFrame,
    anchors: Sequence[date],
    feedback: DataFrame | None = None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return members' observed sales once per membership interval, with pooled suppliers mapped to ``POOL_ID``.

    Held-out rows in ``sales`` are dropped here: ``members`` includes the cutoff, so the largest table
    needs only one join. ``feedback`` provides estimates to replace those rows.

    Rows with the same ``keys`` and period may be pre-aggregated. Raw rows are never shuffled: if the roster
    is too large to broadcast, sales are pruned with a Bloom filter of its suppliers and aggregated before the join.
    """
    df = sales.withColumn("is_imputed", F.lit(False))
    if feedback is not None:
        df = df.unionByName(
            feedback.withColumn("is_imputed", F.lit(True)), allowMissingColumns=True
        )
    df = df.select(*keys, "is_imputed", "period", "units")
    intervals = get_membership_intervals(members, anchors)
    row_counts = None
    if not fits_one_task(intervals):
        df = df.where(might_contain(intervals, "supplier_id"))
        row_counts = materialize(df.groupBy("supplier_id").count(), "supplier-rows")
        df = aggregate_net_units(df, [*keys, "is_imputed"])
    return (
        join_lookup(df, intervals, ["supplier_id"], "inner", row_counts)
        .where(F.col("is_imputed") | ~is_held_out())
        .withColumn(
            "supplier_id",
            F.when(F.col("cutoff").isNull(), POOL_ID).otherwise(F.col("supplier_id")),
        )
    )


def build_anchor_slices(
    sales: DataFrame,
    members: DataFrame,
    anchors: Sequence[date],
    lookback: Lookback,
    grain: Sequence[str] = SERIES_KEYS,
    feedback: DataFrame | None = None,
    closing_day: int | None = None,
) -> DataFrame:
    """Build each anchor's panel over its full lookback window, with one row per positive monthly total.

    Returns are netted within ``grain``, including across pooled suppliers, before totals are filtered.
    If ``closing_day`` is set, each anchor excludes rows that arrived after it closed.

    Each sales row contributes to a range of anchors. Rows with the same range are aggregated first,
    and only those totals are exploded per anchor, after the last shuffle. Overlapping anchors therefore
    shuffle about as much data as a single anchor that spans them all.
    """
    anchors = normalize_periods(anchors)
    first_anchor = F.greatest("first_anchor", "period")
    if closing_day is None:
        df = get_member_sales(sales, members, anchors, feedback, grain)
    else:
        sales = sales.withColumn(
            "first_open", first_open_period(F.col("received_at"), closing_day)
        )
        df = get_member_sales(
            sales, members, anchors, feedback, [*grain, "first_open"]
        ).dropna(subset="first_open")
        first_anchor = F.greatest(first_anchor, "first_open")
    last_anchor = F.least("last_anchor", F.add_months("period", lookback.months))
    df = df.withColumns(
        {"first_anchor": first_anchor, "last_anchor": last_anchor}
    ).where("first_anchor <= last_anchor")
    if "region_id" in grain:
        df = df.fillna({"region_id": NO_REGION})

    num_partitions = task_count(df)
    if num_partitions and "region_id" in grain:
        # Few suppliers share a region, product and month, so map-side aggregation would buffer nearly the whole split.
        df = df.repartition(num_partitions, *grain)
    # The number of periods bounds the aggregated rows per series, so partitioning by series cannot be skewed.
    totals = aggregate_net_units(df, [*grain, "cutoff", "first_anchor", "last_anchor"])
    totals = (
        totals.repartition(num_partitions, *grain)
        if num_partitions
        else totals.repartition(*grain)
    )
    exploded = totals.withColumn("anchor", F.explode(period_array(anchors)))
    exploded = exploded.where("anchor >= first_anchor AND anchor <= last_anchor")
    return (
        aggregate_net_units(exploded, ["anchor", *grain, "cutoff"])
        .where(F.col("units") > 0)
        .withColumn("role", member_role())
    )


def build_lagged_series(
    slices: DataFrame, lookback: Lookback, grain: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Pivot to one row per anchor and series with ``current`` units and lag columns, defaulting to 0.

    Sales in months between the lag offsets still produce a row for the series but add to none of its values.
    """
    lag_aggs = (
        F.expr(f"sum(IF(months_back = {months}, units, 0D)) AS {name}")
        for name, months in zip(
            ["current", *lookback.lags], lookback.offsets, strict=True
        )
    )
    return (
        slices.withColumn("months_back", month_diff("anchor", "period"))
        .groupBy("anchor", *grain, "cutoff")
        .agg(*lag_aggs, F.expr("any(months_back > 0) AS sold_before"))
        .withColumn("role", member_role())
    )
