"""Compute growth rates for the constant supplier pool and use them to estimate series outside it."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.functions import history
from standin.functions.growth import growth_estimate, growth_rate
from standin.operators.joins import join_lookup
from standin.operators.levels import AggregationLevel, aggregate_levels
from standin.operators.ranking import with_position
from standin.operators.roster import POOL
from standin.sources.scratch import materialize, materialize_partitions

# Growth outliers are clipped to these quantiles, computed per anchor.
CLIP_QUANTILES = (Fraction(1, 10), Fraction(9, 10))


def pool_aggregates(lags: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the pool's ``current_units``, trailing mean ``base`` and ``growth``.

    All three are null for a group with no pool series.
    """
    current = F.expr(f"sum(current) FILTER (WHERE role = '{POOL}')")
    base = F.expr(
        f"sum({' + '.join(lags)}) FILTER (WHERE role = '{POOL}') / {len(lags)}"
    )
    return [
        current.alias("current_units"),
        base.alias("base"),
        growth_rate(current, base).alias("growth"),
    ]


def compute_pool_growth(
    series: DataFrame, levels: Sequence[AggregationLevel], lags: Sequence[str]
) -> DataFrame:
    """Compute pool growth for each anchor, level and key with pool sales."""
    return aggregate_levels(
        series.where(F.col("role") == POOL), levels, "anchor", *pool_aggregates(lags)
    )


def compute_product_growth(series: DataFrame, lags: Sequence[str]) -> DataFrame:
    """Return ``anchor, product_id, growth`` from supplier-product series (one pool row per anchor and product)."""
    growth = growth_rate(F.col("current"), history.mean(lags))
    return series.where(F.col("role") == POOL).select(
        "anchor", "product_id", growth.alias("growth")
    )


def compute_clip_bounds(
    growth: DataFrame,
    level: AggregationLevel,
    quantiles: tuple[Fraction, Fraction] = CLIP_QUANTILES,
) -> DataFrame:
    """Compute the exact ``low`` and ``high`` quantiles of a level's materialized growth per anchor.

    Both positions are rounded toward the median using integer arithmetic. Positions and bounds have
    one row per anchor, so they are always small enough to broadcast.
    """
    non_null_growth = growth.where(F.col("growth").isNotNull()).select(
        "anchor", "growth", *level.keys
    )
    low, high = quantiles
    positions = non_null_growth.groupBy("anchor").agg(
        F.expr(
            f"((count(*) - 1) * {low.numerator} + {low.denominator - 1}) div {low.denominator} AS low_at"
        ),
        F.expr(
            f"((count(*) - 1) * {high.numerator}) div {high.denominator} AS high_at"
        ),
    )
    ranked = with_position(non_null_growth, ["growth", *level.keys], ["anchor"]).join(
        F.broadcast(positions), "anchor"
    )
    return ranked.groupBy("anchor").agg(
        F.expr("max(growth) FILTER (WHERE position = low_at) AS low"),
        F.expr("max(growth) FILTER (WHERE position = high_at) AS high"),
    )


def winsorize(growth: DataFrame, level: AggregationLevel) -> DataFrame:
    """Add the bounds ``low`` and ``high``, and ``clipped_growth``. The lower bound is applied first."""
    clipped = F.when(
        F.col("growth").isNotNull(), F.least(F.greatest("growth", "low"), "high")
    )
    return growth.join(
        F.broadcast(compute_clip_bounds(growth, level)), "anchor", "left"
    ).withColumn("clipped_growth", clipped)


def clip(growth: DataFrame, level: AggregationLevel) -> DataFrame:
    """Clip outliers in a level's materialized growth, and materialize the result for joins."""
    clipped = winsorize(growth, level).withColumn("growth", F.col("clipped_growth"))
    return materialize(clipped.select(*growth.columns), "clipped-growth")


def with_estimate(
    df: DataFrame, growth: DataFrame, level: AggregationLevel, output_column: str
) -> DataFrame:
    """Add ``output_column``: ``own_mean`` scaled by the growth of the row's key at ``level``."""
    keys = ["anchor", *level.keys]
    joined = join_lookup(df, growth.select(*keys, "growth"), keys)
    return joined.withColumn(
        output_column, growth_estimate(F.col("own_mean"), F.col("growth"))
    ).drop("growth")


def with_growth_estimates(
    series: DataFrame,
    condition: Column,
    levels: Sequence[AggregationLevel],
    lags: Sequence[str],
    clipped: Sequence[AggregationLevel] = (),
) -> DataFrame:
    """Filter materialized ``series`` by ``condition``, and add ``own_mean`` and a ``<level>_growth_est`` per level."""
    growth = compute_pool_growth(series, levels, lags).drop("current_units", "base")
    partitions = materialize_partitions(
        growth, "level", [level.name for level in levels]
    )
    df = series.where(condition).withColumn("own_mean", history.mean(lags))
    for level in levels:
        level_growth = (
            clip(partitions[level.name], level)
            if level in clipped
            else partitions[level.name]
        )
        df = with_estimate(df, level_growth, level, f"{level.name}_growth_est")
    return df
