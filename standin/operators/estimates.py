"""Prepare external and previously computed estimates, and use them to impute sales.

A *run* is a submitted batch of estimates: ``scenario, period, run_no, supplier_id, product_id, units``.
A run with a higher ``run_no`` supersedes all earlier rows for the same scenario and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.dates import parse_file_period
from standin.functions.values import clamp_units, is_finite, sum_where
from standin.operators.joins import join_lookup
from standin.operators.sales import SERIES_KEYS, USABLE, held_out
from standin.sources.scratch import materialize

RUN_KEYS = ("scenario", "period", "run_no")
BASELINE_FILE_PREFIX = "baseline_"


def clean_runs(scenario_estimates: DataFrame) -> DataFrame:
    """Normalize submitted estimates to the run schema, setting units to 0 unless finite and positive."""
    renamed = scenario_estimates.withColumnRenamed("period_start", "period")
    return renamed.select(
        *RUN_KEYS, *SERIES_KEYS, clamp_units(F.col("units")).alias("units")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run number per scenario and period, materialized for joins."""
    return materialize(
        runs.groupBy("scenario", "period").agg(F.max("run_no").alias("run_no")),
        "latest-runs",
    )


def get_all_runs(runs: DataFrame) -> DataFrame:
    """Return the distinct runs per scenario and period, materialized for joins."""
    return materialize(runs.select(*RUN_KEYS).distinct(), "runs")


def get_run_numbers(runs: DataFrame) -> list[int]:
    """Return the distinct run numbers in the order they are applied (ascending)."""
    return sorted(row.run_no for row in runs.select("run_no").distinct().collect())


def get_current_estimates(runs: DataFrame, scenario: str) -> DataFrame:
    """Return the rows from a scenario's latest run in each period."""
    scenario_runs = runs.where(F.col("scenario") == scenario)
    return join_lookup(
        scenario_runs, get_latest_runs(scenario_runs), RUN_KEYS, "left_semi"
    )


def get_feedback_estimates(
    runs: DataFrame, scenario: str, cutoffs: DataFrame
) -> DataFrame:
    """Return a scenario's current estimates for missing suppliers, in the sales schema."""
    return held_out(get_current_estimates(runs, scenario), cutoffs).select(
        *SERIES_KEYS, "period", "units"
    )


def union_with_estimates(observed: DataFrame, estimates: DataFrame) -> DataFrame:
    """Union observed sales with estimates, flagging the estimates with ``is_imputed``."""
    reported = observed.select(
        *SERIES_KEYS, "period", "units", F.lit(False).alias("is_imputed")
    )
    return reported.unionByName(estimates.withColumn("is_imputed", F.lit(True)))


def compute_market_totals(completed_sales: DataFrame) -> DataFrame:
    """Aggregate units and value by period and category, with the market total under a null category."""
    totals = completed_sales.groupingSets(
        [["period", "category"], ["period"]], "period", "category"
    ).agg(
        sum_where(~F.col("is_imputed"), "units").alias("reported_units"),
        sum_where(F.col("is_imputed"), "units").alias("imputed_units"),
        F.sum(F.col("units") * F.col("price")).alias("market_value"),
    )
    return totals.withColumn(
        "imputed_share",
        F.expr("try_divide(imputed_units, reported_units + imputed_units)"),
    )


def with_actuals(existing: DataFrame, actuals: DataFrame) -> DataFrame:
    """Overwrite ``existing`` rows with ``actuals`` for every supplier and period present in ``actuals``.

    ``replaced_estimate`` preserves the estimate that an actual overwrote, even if that actual is
    itself overwritten later.
    """
    reported_keys = actuals.select("supplier_id", "period").distinct()
    unchanged = join_lookup(
        existing, reported_keys, ["supplier_id", "period"], "left_anti"
    )
    estimate = F.when(F.col("is_imputed"), F.col("units")).otherwise(
        F.col("replaced_estimate")
    )
    prior_estimates = existing.select(
        *SERIES_KEYS, "period", estimate.alias("replaced_estimate")
    )
    updates = actuals.join(
        prior_estimates, [*SERIES_KEYS, "period"], "left"
    ).withColumn("is_imputed", F.lit(False))
    return unchanged.unionByName(updates)


def validate_baseline(
    raw_baseline: DataFrame, prefix: str = BASELINE_FILE_PREFIX
) -> DataFrame:
    """Add the ``period`` parsed from ``file_name`` and a validation ``status`` to each baseline row."""
    status = (
        F.when(F.col("period").isNull(), "bad_file_name")
        .when(F.col("supplier_id").isNull() | F.col("product_id").isNull(), "bad_id")
        .when(is_finite(F.col("units")), USABLE)
        .otherwise("bad_units")
    )
    return raw_baseline.withColumn(
        "period", parse_file_period(F.col("file_name"), prefix)
    ).withColumn("status", status)


def get_valid_baseline(
    raw_baseline: DataFrame, prefix: str = BASELINE_FILE_PREFIX
) -> DataFrame:
    """Return the baseline rows that pass validation, in the sales schema."""
    return (
        validate_baseline(raw_baseline, prefix)
        .where(F.col("status") == USABLE)
        .select(*SERIES_KEYS, "period", "units")
    )
