"""Jobs that compute pool growth rates and use them to impute missing suppliers by formula."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.concurrency import run_concurrently
from standin.functions.accuracy import approx_quantiles
from standin.inputs import InputSource, Inputs
from standin.operators.formula import first_gap_estimates, next_gap_estimates
from standin.operators.growth import (
    compute_pool_growth,
    winsorize,
    with_growth_estimates,
)
from standin.operators.levels import GROWTH_LEVELS, PRODUCT, REGION, level_key
from standin.operators.lookups import with_attributes
from standin.operators.panel import REGIONAL_SERIES_KEYS
from standin.operators.partitions import materialize_in_small_tasks
from standin.operators.roster import KEPT, MISSING, get_panel_members
from standin.operators.sales import SERIES_KEYS
from standin.periods import Lookback, period_label, period_range
from standin.plans.defaults import ANCHORS, CLOSING_DAY, QUARTERLY
from standin.plans.panel import build_panel_series
from standin.sources.scratch import materialize, materialize_partitions
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace

GAP_ESTIMATES_SCHEMA = {
    "period": "date",
    "supplier_id": "bigint",
    "product_id": "bigint",
    "cutoff": "date",
    "gap_step": "int",
    "own_mean": "double",
    "estimate": "double",
}


def panel_growth(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Compute the pool's growth relative to its trailing mean per product, category and maker."""
    inputs = Inputs.of(spark, data)
    pool_df = build_panel_series(inputs, anchors, lookback).where(
        F.col("cutoff").isNull()
    )
    growth_df = compute_pool_growth(
        with_attributes(pool_df, inputs.products, ["maker_id", "category"]),
        GROWTH_LEVELS,
        lookback.lags,
    )
    return growth_df.select(
        "anchor",
        "level",
        level_key(GROWTH_LEVELS).alias("level_key"),
        "current_units",
        "base",
        "growth",
    )


def approx_growth_bounds(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of pool growth, as clipping bounds for high-cardinality keys."""
    growth_df = panel_growth(spark, data, anchors=anchors, lookback=lookback)
    return growth_df.groupBy("anchor", "level").agg(
        F.count("*").alias("n_keys"), *approx_quantiles("growth", (10, 50, 90))
    )


def region_growth_winsorized(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Compute pool growth per region and winsorize it at each anchor's 10% and 90% order statistics."""
    pool_df = build_panel_series(
        Inputs.of(spark, data), anchors, lookback, REGIONAL_SERIES_KEYS
    ).where(F.col("cutoff").isNull())
    growth_df = materialize(
        compute_pool_growth(pool_df, [REGION], lookback.lags).select(
            "anchor", "region_id", "growth"
        ),
        "growth",
    )
    return winsorize(growth_df, REGION)


def growth_estimates(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Scale each series' own trailing mean by the pool's product, category and maker growth."""
    return compute_formula_estimates(
        Inputs.of(spark, data), anchors, lookback, F.lit(True)
    ).drop("cutoff")


def compute_formula_estimates(
    inputs: Inputs, anchors: Sequence[date], lookback: Lookback, series_filter: Column
) -> DataFrame:
    """Compute the trailing mean and the three growth estimates for each series matching ``series_filter``."""
    series_df = with_attributes(
        build_panel_series(inputs, anchors, lookback),
        inputs.products,
        ["maker_id", "category"],
    )
    series_df = materialize_in_small_tasks(series_df, "series")
    estimates_df = with_growth_estimates(
        series_df, series_filter, GROWTH_LEVELS, lookback.lags
    )
    return estimates_df.select(
        "anchor",
        *SERIES_KEYS,
        "role",
        "cutoff",
        "own_mean",
        *(f"{level.name}_growth_est" for level in GROWTH_LEVELS),
    )


def region_level_estimates(
    spark: SparkSession,
    data: InputSource,
    *,
    anchors: Sequence[date] = ANCHORS,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Estimate missing suppliers per region and product, using winsorized regional growth and unclipped product growth."""
    series_df = build_panel_series(
        Inputs.of(spark, data), anchors, lookback, REGIONAL_SERIES_KEYS
    ).where(F.col("role") != KEPT)
    estimates_df = with_growth_estimates(
        materialize(series_df, "series"),
        F.col("role") == MISSING,
        [REGION, PRODUCT],
        lookback.lags,
        clipped=[REGION],
    )
    return estimates_df.select(
        "anchor",
        *REGIONAL_SERIES_KEYS,
        "own_mean",
        "region_growth_est",
        "product_growth_est",
    )


def impute_by_growth(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Impute each listed supplier's first missing month from its history and pool growth.

    The estimates overwrite the ``growth_imputation`` table, which is partitioned by period.
    """
    inputs = Inputs.of(spark, data)
    estimates_df = _estimate_first_gap(inputs, inputs.cutoff_months, lookback)
    return Workspace.of(spark, out).publish(
        "growth_imputation", estimates_df, BY_PERIOD
    )


def estimate_revisions(
    spark: SparkSession,
    data: InputSource,
    *,
    closing_day: int = CLOSING_DAY,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Compare first-month estimates as of the early close with final estimates that include late-arriving reports."""
    inputs = Inputs.of(spark, data).requiring("received_at")
    anchors = inputs.cutoff_months
    compute_estimates = partial(_estimate_first_gap, inputs, anchors, lookback)
    early_df, final_df = run_concurrently(
        spark, [partial(compute_estimates, closing_day), compute_estimates]
    )
    join_keys = [*SERIES_KEYS, "period"]
    early_df = early_df.select(*join_keys, F.col("estimate").alias("early_estimate"))
    return early_df.join(
        final_df.select(*join_keys, F.col("estimate").alias("final_estimate")),
        join_keys,
        "full",
    )


def recursive_growth_imputation(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    first: date = ANCHORS[0],
    last: date = ANCHORS[-1],
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Impute multi-period gaps with the growth formula, feeding each period's estimates back as history.

    Sales are read once for all periods. Each period is written to ``gap_imputation`` before
    the next one reads it, and an interrupted run resumes from the first incomplete period.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace.of(spark, out)
    earliest_cutoff = min(inputs.cutoff_months, default=date.max)
    anchors = [
        anchor
        for anchor in period_range(first, last, lookback.stride)
        if anchor >= earliest_cutoff
    ]
    table = workspace.table("gap_imputation", GAP_ESTIMATES_SCHEMA, BY_PERIOD)
    journal = workspace.journal.given(
        inputs.fingerprint("unit_reports", "supplier_cutoffs"), first, lookback
    )
    step_names = {
        anchor: f"gap_imputation/{period_label(anchor)}" for anchor in anchors
    }

    def impute_period(anchor: date, series_df: DataFrame) -> None:
        anchors_to_date = anchors[: anchors.index(anchor) + 1]
        prior_estimates_df = table.read_partitions(
            (period,) for period in anchors_to_date[:-1]
        )
        estimates_df = next_gap_estimates(
            series_df.withColumn("anchor", F.lit(anchor)),
            prior_estimates_df,
            anchors_to_date,
            lookback,
        )
        table.replace(estimates_df, covering=[(anchor,)])

    if pending_anchors := [
        anchor for anchor in anchors if not journal.is_finished(step_names[anchor])
    ]:
        panel_df = build_panel_series(inputs, pending_anchors, lookback).where(
            F.col("role") != KEPT
        )
        for anchor, series_df in materialize_partitions(
            panel_df, "anchor", pending_anchors
        ).items():
            journal.step(step_names[anchor], partial(impute_period, anchor, series_df))
    return table.read(anchors).drop("cutoff")


def _estimate_first_gap(
    inputs: Inputs,
    anchors: Sequence[date],
    lookback: Lookback,
    closing_day: int | None = None,
) -> DataFrame:
    sales_df = inputs.sales(lookback.span(anchors))
    members_df = get_panel_members(
        sales_df, inputs.cutoffs, anchors, lookback, closing_day
    )
    return first_gap_estimates(sales_df, members_df, anchors, lookback, closing_day)
