"""Supplier activity and role assignment per anchor period.

A supplier is *active* in a month if it has an observed row with positive units, regardless of
returns. It is *constant* at an anchor if it is active in the anchor period and at every lookback
step. Each supplier is assigned the first matching role:

* ``missing``: its cutoff is on or before the anchor, so its sales must be estimated;
* ``dropped``: it is not constant;
* ``kept``: it is in the cutoff table, so it is kept separate as a training example;
* ``pool``: it is aggregated with the other constant suppliers to measure the market trend.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standin.functions.dates import (
    first_open_period,
    is_in_periods,
    month_diff,
    period_array,
    offset_periods,
)
from standin.functions.values import sum_where
from standin.operators.sales import is_held_out, observed
from standin.periods import Lookback
from standin.sources.scratch import materialize

MISSING = "missing"
DROPPED = "dropped"
KEPT = "kept"
POOL = "pool"


def member_role() -> Column:
    """Derive a supplier's role at ``anchor`` from its ``cutoff``, assuming it is not dropped."""
    return (
        F.when(F.col("cutoff").isNull(), POOL)
        .when(is_held_out("anchor"), MISSING)
        .otherwise(KEPT)
    )


def get_monthly_activity(
    sales: DataFrame, cutoffs: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate ``sold_units`` and any additional ``measures`` per supplier and observed month."""
    sold_units = sum_where(F.col("units") > 0, "units").alias("sold_units")
    return observed(
        sales.groupBy("supplier_id", "period").agg(sold_units, *measures), cutoffs
    )


def explode_anchors(
    df: DataFrame, anchors: Sequence[date], offsets: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per ``anchor`` that falls one of ``offsets`` months after its period."""
    return df.withColumn("anchor", F.explode(offset_periods("period", offsets))).where(
        is_in_periods("anchor", anchors)
    )


def get_anchor_activity(
    activity: DataFrame,
    anchors: Sequence[date],
    lookback: Lookback,
    closing_day: int | None = None,
) -> DataFrame:
    """Summarize activity per anchor for each supplier active in the anchor period or at any lookback step.

    If ``closing_day`` is set, a month counts only if its first sale (``received_at``) arrived before
    the anchor period closed.
    """
    active = explode_anchors(
        activity.where(F.col("sold_units") > 0), anchors, lookback.offsets
    )
    if closing_day is not None:
        active = active.where(
            first_open_period(F.col("received_at"), closing_day) <= F.col("anchor")
        )
    return active.groupBy("anchor", "supplier_id").agg(
        F.max("cutoff").alias("cutoff"),
        F.count("*").cast("int").alias("active_periods"),
        (F.count("*") == len(lookback.offsets)).alias("is_constant"),
        F.min("sold_units").alias("min_units"),
    )


def get_panel_members(
    sales: DataFrame,
    cutoffs: DataFrame,
    anchors: Sequence[date],
    lookback: Lookback,
    closing_day: int | None = None,
) -> DataFrame:
    """Return ``anchor, supplier_id, cutoff`` for every constant or missing supplier."""
    arrival_measures = (
        [] if closing_day is None else [F.min("received_at").alias("received_at")]
    )
    activity = get_monthly_activity(
        sales.where(F.col("units") > 0), cutoffs, *arrival_measures
    )
    constant = get_anchor_activity(activity, anchors, lookback, closing_day).where(
        "is_constant"
    )
    missing = cutoffs.withColumn("anchor", F.explode(period_array(anchors))).where(
        is_held_out("anchor")
    )
    return constant.select(*missing.columns).unionByName(missing)


def get_membership_intervals(members: DataFrame, anchors: Sequence[date]) -> DataFrame:
    """Collapse each member's consecutive anchors into intervals from ``first_anchor`` to ``last_anchor``.

    The result is materialized for joins. Most suppliers have one interval regardless of the number of anchors.
    """
    row_number = F.row_number().over(
        Window.partitionBy("supplier_id").orderBy("anchor")
    )
    intervals = (
        members.withColumn(
            "spell",
            F.array_position(period_array(sorted(anchors)), F.col("anchor"))
            - row_number,
        )
        .groupBy("supplier_id", "cutoff", "spell")
        .agg(
            F.min("anchor").alias("first_anchor"), F.max("anchor").alias("last_anchor")
        )
    )
    return materialize(intervals.drop("spell"), "spells")


def build_full_roster(
    activity: DataFrame, cutoffs: DataFrame, anchors: Sequence[date], lookback: Lookback
) -> DataFrame:
    """Assign a role to every known supplier at every anchor, including dropped suppliers."""
    active_month = F.when(F.col("sold_units") > 0, F.col("period"))
    # Each supplier has one activity row per month, so collect_list is bounded by the number of months.
    suppliers = (
        activity.unionByName(cutoffs, allowMissingColumns=True)
        .groupBy("supplier_id")
        .agg(
            F.max("cutoff").alias("cutoff"),
            F.collect_list(active_month).alias("active_months"),
        )
    )
    required_periods = offset_periods(
        "anchor", [-offset for offset in lookback.offsets]
    )
    is_dropped = ~is_held_out("anchor") & (
        F.col("active_periods") < len(lookback.offsets)
    )
    return (
        suppliers.withColumn("anchor", F.explode(period_array(anchors)))
        .withColumn(
            "active_periods",
            F.size(F.array_intersect(required_periods, "active_months")),
        )
        .select(
            "anchor",
            "supplier_id",
            "active_periods",
            F.when(is_dropped, DROPPED).otherwise(member_role()).alias("role"),
        )
    )


def find_inactive_intervals(activity: DataFrame, end_period: date) -> DataFrame:
    """Return one row per gap of consecutive inactive months between a supplier's first sale and ``end_period``."""
    next_active = F.lead("period").over(
        Window.partitionBy("supplier_id").orderBy("period")
    )
    gaps = activity.where(
        (F.col("sold_units") > 0) & (F.col("period") <= end_period)
    ).select(
        "supplier_id",
        F.add_months("period", 1).alias("gap_start"),
        F.coalesce(F.add_months(next_active, -1), F.lit(end_period)).alias("gap_end"),
        F.col("sold_units").alias("units_before"),
    )
    return gaps.where(F.col("gap_start") <= F.col("gap_end")).select(
        "supplier_id",
        "gap_start",
        "gap_end",
        (month_diff("gap_end", "gap_start") + 1).alias("gap_months"),
        (F.col("gap_end") == end_period).alias("is_open"),
        "units_before",
    )
