"""Measure feature drift between training and scoring data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.operators.ranking import with_prefix_sum
from standin.sources.scratch import materialize

# Compare values at this precision so that floating-point summation order cannot make equal values differ.
DECIMALS = 6


def compute_predictor_drift(
    training_df: DataFrame, scoring_df: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Return one row per predictor with each dataset's row count and mean, or no rows if either is empty.

    ``below_share`` and ``above_share`` are the fractions of scoring rows outside the training range,
    where trees cannot extrapolate. ``distance`` is the exact Kolmogorov-Smirnov statistic. Value counts
    are pre-aggregated before any shuffle, and the CDFs use distributed prefix sums to avoid a single-task bottleneck.
    """
    unpivot_expr = f"posexplode(CAST(array({', '.join(predictors)}) AS array<double>)) AS (place, exact)"
    values_df = training_df.selectExpr(unpivot_expr, "true AS is_training").union(
        scoring_df.selectExpr(unpivot_expr, "false")
    )
    counts_df = values_df.groupBy(
        "place", F.round("exact", DECIMALS).alias("value")
    ).agg(
        F.expr("count_if(is_training) AS trained"),
        F.expr("count_if(NOT is_training) AS scored"),
        F.expr("sum(exact) FILTER (WHERE is_training) AS train_sum"),
        F.expr("sum(exact) FILTER (WHERE NOT is_training) AS score_sum"),
    )
    counts_df = materialize(counts_df, "value-counts")
    stats_df = counts_df.groupBy("place").agg(
        F.expr("sum(trained) AS n_train"),
        F.expr("sum(scored) AS n_score"),
        F.expr("min(value) FILTER (WHERE trained > 0) AS lowest"),
        F.expr("max(value) FILTER (WHERE trained > 0) AS highest"),
    )
    stats_df = materialize(
        stats_df.where("n_train > 0 AND n_score > 0"), "value-ranges"
    )
    n_train, n_score = stats_df.select("n_train", "n_score").first() or (1, 1)

    # Scale both CDFs to a common denominator so that their difference is an exact integer.
    cdf_diff_step = F.expr(
        f"CAST(trained AS decimal(15)) * {n_score} - CAST(scored AS decimal(15)) * {n_train}"
    )
    cumulative_df = with_prefix_sum(
        counts_df, "gap_before", cdf_diff_step, ["value"], ["place"]
    )
    # ``stats_df`` has one row per predictor, so it is small enough to broadcast.
    by_predictor = cumulative_df.join(F.broadcast(stats_df), "place").groupBy(
        F.get(F.lit(list(predictors)), "place").alias("feature"), "n_train", "n_score"
    )
    return by_predictor.agg(
        F.expr("sum(train_sum) / n_train AS train_mean"),
        F.expr("sum(score_sum) / n_score AS score_mean"),
        F.expr("sum(IF(value < lowest, scored, 0)) / n_score AS below_share"),
        F.expr("sum(IF(value > highest, scored, 0)) / n_score AS above_share"),
        (
            F.max(F.abs(F.col("gap_before") + cdf_diff_step)).cast("double")
            / float(n_train * n_score)
        ).alias("distance"),
    )
