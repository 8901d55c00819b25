"""Build the feature table: each series with the history and growth of its aggregation levels.

All levels come from a single aggregation of the series. Only lag and growth columns pass through
the joins; the much wider set of statistics is derived from them in the final projection.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.feature_spec import ATTRIBUTE_PREDICTORS, COHORT_ROLES, LABEL, FeatureSpec
from standin.functions import history
from standin.functions.growth import growth_estimate
from standin.operators.encoding import CategoryDictionary
from standin.operators.growth import clip, pool_aggregates
from standin.operators.joins import join_lookup, fits_one_task
from standin.operators.levels import AggregationLevel, aggregate_levels, lag_totals
from standin.operators.lookups import PRODUCT_COLUMNS, with_price
from standin.operators.roster import MISSING, POOL
from standin.sources.scratch import materialize, materialize_partitions


class LabelLeakWarning(UserWarning):
    """Some training rows have features that were computed from their own label."""


def scoring_cohort() -> Column:
    """Return a filter for the series to score: those of missing suppliers with sales before the anchor."""
    return (F.col("role") == MISSING) & F.col("sold_before")


def training_cohort(spec: FeatureSpec) -> Column:
    """Return a filter for the series to train on.

    A missing supplier's only label is a feedback estimate, so it is excluded at anchors that
    feedback does not cover.
    """
    roles = COHORT_ROLES[spec.cohort]
    if POOL in roles:
        warnings.warn(
            "the pool's label feeds its own growth features",
            LabelLeakWarning,
            stacklevel=2,
        )
    has_feedback = (
        F.col("anchor") < spec.feedback.before if spec.feedback else F.lit(False)
    )
    return F.col("role").isin(*roles) & ((F.col("role") != MISSING) | has_feedback)


def build_level_tables(
    series: DataFrame, spec: FeatureSpec, growth_pool: DataFrame | None = None
) -> dict[AggregationLevel, DataFrame]:
    """Compute lags and growth for each level coarser than the grain, from enriched, materialized ``series``.

    Lag totals include all series regardless of role. The anchor month contributes to pool growth but not
    to any lag. If ``growth_pool`` is given, growth is computed from that narrower pool's series instead.
    """
    levels = [level for level in spec.levels if set(level.keys) != set(spec.grain)]
    if not levels:
        return {}
    lag_aggs = lag_totals(spec.history.lags)
    if growth_pool is not None:
        series = series.withColumn("role", F.lit(None)).unionByName(growth_pool)
        lag_aggs = [
            F.expr(f"sum({lag}) FILTER (WHERE role IS NULL) AS {lag}")
            for lag in spec.history.lags
        ]
    measures = [*lag_aggs, *pool_aggregates(spec.growth_base.lags)]
    totals = aggregate_levels(series, levels, "anchor", *measures).drop(
        "current_units", "base"
    )
    partitions = materialize_partitions(
        totals, "level", [level.name for level in levels]
    )

    level_tables = {}
    for level in levels:
        table = (
            clip(partitions[level.name], level)
            if level.name in spec.clipped_levels
            else partitions[level.name]
        )
        value_columns = spec.history.lags + (
            ["growth"] if level.name in spec.growth_levels else []
        )
        level_tables[level] = table.selectExpr(
            "anchor",
            *level.keys,
            *(f"{name} AS {level.name}_{name}" for name in value_columns),
        )
    return level_tables


def feature_rows(
    series: DataFrame,
    level_tables: Mapping[AggregationLevel, DataFrame],
    prices: DataFrame,
    dictionary: CategoryDictionary,
    spec: FeatureSpec,
) -> DataFrame:
    """Build the predictors and label for each row of the materialized ``series``."""
    product_tables = {
        level: table
        for level, table in level_tables.items()
        if set(level.keys) <= set(PRODUCT_COLUMNS)
    }
    df = series
    for level, table in level_tables.items():
        if level not in product_tables:
            keys = ["anchor", *level.keys]
            df = join_lookup(df, table, keys, key_counts=series.groupBy(*keys).count())
    # Join the wide product features last, and sort into output file order while the rows are still narrow.
    df = _with_product_features(
        df, series, product_tables, prices, dictionary
    ).sortWithinPartitions("anchor")

    history_features = []
    for level in spec.levels:
        lag_aliases = [f"{level.name}_{lag}" for lag in spec.history.lags]
        lags = lag_aliases if level in level_tables else spec.history.lags
        for window in spec.windows:
            history_features += history.statistics(
                lags[:window], spec.window_prefix(level, window)
            )
        history_features += [
            F.expr(f"{lag} AS {name}")
            for lag, name in zip(lags, lag_aliases, strict=True)
        ]
    own_mean = history.mean(spec.growth_base.lags)
    return df.select(
        F.col("anchor").alias("period"),
        *spec.grain,
        "role",
        "cutoff",
        "category",
        _count_imputed_lags(spec).alias("imputed_lags"),
        *ATTRIBUTE_PREDICTORS,
        *history_features,
        *(
            growth_estimate(own_mean, F.col(f"{name}_growth")).alias(
                f"{name}_growth_est"
            )
            for name in spec.growth_levels
        ),
        "price",
        F.col("current").alias(LABEL),
    )


def packed_predictors(spec: FeatureSpec) -> list[Column | str]:
    """Return the predictors with each level's history packed into an array (null for rows without features)."""
    history_arrays = []
    for level in spec.levels:
        columns = spec.history_columns(level)
        history_arrays.append(
            F.expr(
                f"IF({columns[0]} IS NULL, NULL, array({', '.join(columns)})) AS {level.name}_history"
            )
        )
    return [*ATTRIBUTE_PREDICTORS, *history_arrays, *spec.estimate_columns, "price"]


def _with_product_features(
    df: DataFrame,
    series: DataFrame,
    level_tables: Mapping[AggregationLevel, DataFrame],
    prices: DataFrame,
    dictionary: CategoryDictionary,
) -> DataFrame:
    """Add level features, price and category code by anchor and product to ``df``, derived from materialized ``series``.

    If any lookup is too large to broadcast, all are joined to the products first so the series are shuffled only once.
    """

    def apply_lookups(
        df: DataFrame, get_key_counts: Callable[[list[str]], DataFrame | None]
    ) -> DataFrame:
        df = with_price(df, prices, "anchor", get_key_counts(keys))
        for level in sorted(
            level_tables, key=lambda level: "product_id" not in level.keys
        ):
            level_keys = ["anchor", *level.keys]
            df = join_lookup(
                df,
                level_tables[level],
                level_keys,
                key_counts=get_key_counts(level_keys),
            )
        return dictionary.encode(df)

    keys = ["anchor", "product_id"]
    if all(map(fits_one_task, [*level_tables.values(), prices, dictionary.codes])):
        return apply_lookups(df, lambda _: None)
    attributes = [
        name for name in PRODUCT_COLUMNS if name in series.columns and name not in keys
    ]
    products = materialize(series.select(*keys, *attributes).distinct(), "products")
    product_features = apply_lookups(
        products, lambda join_keys: products.groupBy(*join_keys).count()
    ).drop(*attributes)
    return join_lookup(
        df,
        materialize(product_features, "product-facts"),
        keys,
        key_counts=series.groupBy(*keys).count(),
    )


def _count_imputed_lags(spec: FeatureSpec) -> Column:
    """Count a series' imputed lags. Any positive lag on or after the cutoff must be an estimate."""
    lag_offsets = zip(spec.history.lags, spec.history.offsets[1:], strict=True)
    flags = ", ".join(
        f"{lag} > 0 AND add_months(anchor, -{months}) >= cutoff"
        for lag, months in lag_offsets
    )
    # The lambda also keeps the wide projection out of whole-stage code generation, where it would
    # become a single method too large for the JVM to compile.
    return F.expr(f"size(filter(array({flags}), is_estimate -> is_estimate))")
