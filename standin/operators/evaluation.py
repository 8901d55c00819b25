"""Align estimates with actuals and compute error metrics."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standin.functions.accuracy import (
    ToleranceBand,
    explained_variance,
    mean_squared_error,
    zero_mismatch,
)
from standin.functions.dates import period_label
from standin.functions.values import sum_where
from standin.operators.joins import join_lookup
from standin.operators.partitions import repartition_by_keys
from standin.operators.sales import SERIES_KEYS, held_out
from standin.sources.scratch import materialize

# Map each estimator name to its estimate column in an aligned table.
MODEL = {"model": "y_pred"}
MODEL_AND_BASELINE = MODEL | {"baseline": "y_baseline"}

METRICS = (
    "total_diff",
    "mse",
    "within_share",
    "within_share_product",
    "false_positive_share",
    "missed_share",
)
SCORES_SCHEMA = {"n_rows": "bigint", "total_market": "double"} | dict.fromkeys(
    METRICS, "double"
)


def union_sources(sources: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union all sources, renaming each ``units`` column to its source name."""
    source_dfs = (
        df.select(*keys, F.col("units").alias(name)) for name, df in sources.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )


def sum_by_source(
    unioned: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum each source column by key, defaulting to 0 where a source has no rows for the key.

    Equivalent to a chain of full outer joins, but takes one shuffle and does not fan out on duplicate keys.
    """
    totals = (
        F.expr(f"coalesce(sum({name}), 0D) AS {name}")
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*totals, *extra_aggs)


def align_estimates(
    cases: DataFrame,
    estimates: DataFrame,
    references: Mapping[str, DataFrame],
    cutoffs: DataFrame,
) -> DataFrame:
    """Align ``y_pred`` with ``references``, such as actuals, per case and series of a missing supplier.

    A *case* is a row of ``cases``: a period plus any other columns that identify a set of estimates,
    such as scenario and run. Each case gets its own estimates and all reference values for its period.
    """
    keys = [*cases.columns, *SERIES_KEYS]
    all_references = union_sources(references, ["period", *SERIES_KEYS])
    case_estimates = join_lookup(estimates, cases, cases.columns, "left_semi").select(
        *keys, F.col("units").alias("y_pred")
    )
    case_references = join_lookup(
        held_out(all_references, cutoffs), cases, ["period"], "inner"
    )
    return sum_by_source(
        case_references.unionByName(
            held_out(case_estimates, cutoffs), allowMissingColumns=True
        ),
        [*keys, "cutoff"],
    )


def with_product_baseline(
    aligned: DataFrame, cases: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Add ``y_baseline``, the product's baseline summed over all suppliers in the period's file.

    The full product total is repeated on each supplier's row. A product that appears only in the
    baseline gets a row with a null supplier.
    """
    keys = [*cases.columns, "product_id"]
    totals = baseline.groupBy("period", "product_id").agg(
        F.sum("units").alias("y_baseline")
    )
    product_baseline = materialize(
        join_lookup(totals, cases, ["period"], "inner"), "product-baseline"
    )
    unmatched = product_baseline.join(
        aligned.select(*keys).distinct(), keys, "left_anti"
    )
    unioned = join_lookup(aligned, product_baseline, keys).unionByName(
        unmatched, allowMissingColumns=True
    )
    return unioned.fillna(0.0, ["y", "y_pred", "y_baseline"])


def unpivot_estimators(aligned: DataFrame, estimators: Mapping[str, str]) -> DataFrame:
    """Unpivot the estimate columns to one row per ``estimator``, with the value in ``estimate``."""
    structs = (
        F.struct(F.lit(name).alias("estimator"), F.col(column).alias("estimate"))
        for name, column in estimators.items()
    )
    return aligned.select("*", F.inline(F.array(*structs))).drop(*estimators.values())


def compute_scorecard(
    aligned: DataFrame,
    keys: Sequence[str],
    estimators: Mapping[str, str],
    band: ToleranceBand = ToleranceBand(),
) -> DataFrame:
    """Compute the row count, actual volume and six error metrics per key and estimator.

    * ``total_diff``: the relative error of the total;
    * ``mse``: the mean squared error;
    * ``within_share``: the share of actual volume that is estimated within ``band``;
    * ``within_share_product``: the same after summing over suppliers;
    * ``false_positive_share``: the share of estimated volume on rows where actual sales are 0;
    * ``missed_share``: the share of actual volume estimated as 0.

    A metric is null if its denominator is 0. Rows are aggregated by product first, so the
    product-level metric needs no second pass.
    """
    y, estimate = F.col("y"), F.col("estimate")
    product_totals = (
        unpivot_estimators(aligned, estimators)
        .groupBy(*keys, "estimator", "product_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(y).alias("y"),
            F.sum(estimate).alias("estimate"),
            F.sum(F.pow(y - estimate, 2)).alias("squared_error"),
            sum_where(band.holds(estimate, y), y).alias("accurate"),
            sum_where(y == 0, estimate).alias("unsold"),
            sum_where(estimate == 0, y).alias("missed"),
        )
    )
    return product_totals.groupBy(*keys, "estimator").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(y).alias("total_market"),
        F.expr("abs(try_divide(sum(estimate), sum(y)) - 1) AS total_diff"),
        F.expr("sum(squared_error) / sum(n_rows) AS mse"),
        F.expr("try_divide(sum(accurate), sum(y)) AS within_share"),
        share_within_tolerance(estimate, y, band).alias("within_share_product"),
        F.expr("try_divide(sum(unsold), sum(estimate)) AS false_positive_share"),
        F.expr("try_divide(sum(missed), sum(y)) AS missed_share"),
    )


def compute_supplier_scores(errors: DataFrame, band: ToleranceBand) -> DataFrame:
    """Compute error metrics for ``estimate`` per period and supplier, plus the MSE of the unscaled ``own_mean``."""
    y, estimate = F.col("y"), F.col("estimate")
    return errors.groupBy("period", "supplier_id").agg(
        F.count("*").alias("n_rows"),
        F.sum(y).alias("total_market"),
        F.sum(estimate).alias("total_estimate"),
        mean_squared_error(estimate, y).alias("mse"),
        share_within_tolerance(estimate, y, band).alias("within_share"),
        F.try_divide(sum_where(y == 0, estimate), F.sum(estimate)).alias(
            "false_positive_share"
        ),
        F.try_divide(sum_where(estimate == 0, y), F.sum(y)).alias("missed_share"),
        mean_squared_error(F.col("own_mean"), y).alias("own_mean_mse"),
    )


def compute_scores_by_grain(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the scorecard at series and product grain. Each row's ``y_baseline`` must be its product total."""
    product_totals = aligned.groupBy(*keys, "product_id").agg(
        F.sum("y").alias("y"),
        F.sum("y_pred").alias("y_pred"),
        F.max("y_baseline").alias("y_baseline"),
    )
    series = aligned.select(*product_totals.columns).withColumn(
        "grain", F.lit("series")
    )
    unioned = series.unionByName(product_totals.withColumn("grain", F.lit("product")))
    return compute_scorecard(unioned, [*keys, "grain"], MODEL_AND_BASELINE)


def pivot_scenarios(scores: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """Pivot to one row per period and metric, with a column per scenario and the first scenario's baseline."""
    scenario_columns = [re.sub(r"\W", "_", scenario) for scenario in scenarios]
    output_columns = [
        "period",
        "metric",
        "period_label",
        "total_market",
        "baseline",
        *scenario_columns,
    ]
    if len({name.lower() for name in output_columns}) < len(output_columns):
        raise ValueError(
            f"the scenarios {list(scenarios)} do not give distinct column names"
        )

    unpivoted = scores.unpivot(
        ["scenario", "period", "estimator", "total_market"],
        list(METRICS),
        "metric",
        "value",
    )
    is_model = F.col("estimator") == "model"
    precedence = F.when(
        ~is_model, F.array_position(F.lit(list(scenarios)), F.col("scenario"))
    )
    return unpivoted.groupBy("period", "metric").agg(
        period_label("period").alias("period_label"),
        F.min_by("total_market", precedence).alias("total_market"),
        F.min_by("value", precedence).alias("baseline"),
        *(
            F.max(
                F.when(is_model & (F.col("scenario") == scenario), F.col("value"))
            ).alias(column)
            for scenario, column in zip(scenarios, scenario_columns, strict=True)
        ),
    )


def upsert_run_scores(existing: DataFrame, scores: DataFrame) -> DataFrame:
    """Upsert one run's ``scores`` into a scorecard by scenario and period, preserving ``first_run_no``."""
    incoming = scores.withColumn("first_run_no", F.col("run_no")).select(
        *existing.columns
    )
    unioned = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    merged = unioned.groupBy("scenario", "period").agg(
        F.min_by("first_run_no", "is_new").alias("first_run_no"),
        F.max_by(F.struct("run_no", *SCORES_SCHEMA), "is_new").alias("newest"),
    )
    return merged.select("scenario", "period", "first_run_no", "newest.*")


def share_within_tolerance(
    estimate: Column, actual: Column, band: ToleranceBand = ToleranceBand()
) -> Column:
    """Return an aggregate expression for the share of actual volume estimated within ``band``."""
    return F.try_divide(sum_where(band.holds(estimate, actual), actual), F.sum(actual))


def accuracy_flags(
    estimators: Mapping[str, str], band: ToleranceBand = ToleranceBand()
) -> list[Column]:
    """Return row-level ``within``, ``false_positive`` and ``missed`` flag columns for each estimator."""
    y, flags = F.col("y"), []
    for name, column in estimators.items():
        estimate = F.col(column)
        flags += [
            band.holds(estimate, y).cast("int").alias(f"{name}_within"),
            zero_mismatch(y, estimate).alias(f"{name}_false_positive"),
            zero_mismatch(estimate, y).alias(f"{name}_missed"),
        ]
    return flags


def build_error_detail(
    aligned: DataFrame, features: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Add accuracy flags to aligned rows and left join their predictors from ``features``."""
    if "region_id" in features.columns:
        raise ValueError(
            "errors are measured per supplier and product, so their features must have that grain"
        )
    flagged = aligned.select(
        "scenario",
        "period",
        *SERIES_KEYS,
        "y",
        "y_pred",
        "y_baseline",
        *accuracy_flags(MODEL_AND_BASELINE),
    )
    keys = ["period", *SERIES_KEYS]
    return flagged.join(features.select(*keys, *predictors), keys, "left").selectExpr(
        *flagged.columns, *predictors
    )


def with_actuals(estimates: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``y``, the actual net units sold per series and period, defaulting to 0."""
    keys = ["period", *SERIES_KEYS]
    actuals = (
        repartition_by_keys(sales, keys).groupBy(*keys).agg(F.sum("units").alias("y"))
    )
    return estimates.join(actuals, keys, "left").fillna({"y": 0.0})


def build_fit_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean squared error and explained variance of ``y_pred`` against ``y`` per key."""
    y, estimate = F.col("y"), F.col("y_pred")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        mean_squared_error(estimate, y).alias("mse"),
        explained_variance(estimate, y).alias("explained_variance"),
    )


def rank_largest_errors(
    errors: DataFrame, keys: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows by ``abs_error`` per key, with their rank and share of the key's total error.

    Spark applies the rank limit within each task before the shuffle, but only if the window computes
    nothing besides the rank. The totals therefore come from a separate aggregation.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("abs_error"), "product_id")
    top_errors = errors.withColumn(
        "error_rank", F.row_number().over(rank_window)
    ).where(F.col("error_rank") <= top_n)
    totals = errors.groupBy(*keys).agg(F.sum("abs_error").alias("total_error"))
    return top_errors.join(totals, list(keys)).withColumn(
        "error_share", F.col("abs_error") / F.col("total_error")
    )
