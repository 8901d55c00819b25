"""Jobs that build and persist feature tables.

The feature store holds one column per predictor. Most jobs return each level's history features
packed into a single array column, which is easier to read than 70 columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.feature_spec import LABEL, FeatureSpec, Feedback
from standin.feature_store import FeatureStore
from standin.inputs import InputSource
from standin.operators.drift import compute_predictor_drift
from standin.operators.features import packed_predictors
from standin.operators.levels import (
    CLUSTER_LEVELS,
    PRODUCT,
    REGION,
    SERIES_LEVEL,
    AggregationLevel,
)
from standin.operators.lookups import with_attributes
from standin.operators.panel import REGIONAL_SERIES_KEYS
from standin.operators.sales import SERIES_KEYS, filter_received_before
from standin.periods import Day, shift_period
from standin.plans.defaults import (
    ALL_MONTHS,
    COMBINED_FEATURES,
    DICTIONARY_HORIZON,
    FEEDBACK_SCENARIO,
    GAP_QUARTERS,
    MONTHLY_FEATURES,
    STANDARD_FEATURES,
    TARGET,
    TRAINING_ANCHORS,
)
from standin.workspace import WorkspaceLike

# Example of a custom feature spec: a finer grain, cluster levels and two window sizes.
REGIONAL_FEATURES = FeatureSpec(
    name="regional",
    periodicity="M",
    grain=REGIONAL_SERIES_KEYS,
    levels=(
        AggregationLevel("regional_series", REGIONAL_SERIES_KEYS),
        SERIES_LEVEL,
        PRODUCT,
        REGION,
        *CLUSTER_LEVELS,
    ),
    windows=(2, 4),
    growth_levels=("product", "region", "category_group"),
    clipped_levels=("region",),
)
EXCLUSION_FEATURES = FeatureSpec("growth_exclusion", growth_exclusions=True)


def encode_category(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    spec: FeatureSpec = STANDARD_FEATURES,
    dictionary_horizon: date = DICTIONARY_HORIZON,
) -> DataFrame:
    """Fit and persist a feature set's category dictionary, then encode the category of every product with sales."""
    store = FeatureStore.of(spark, data, out, spec, dictionary_horizon)
    dictionary = store.dictionary()
    products_df = with_attributes(
        store.inputs.observed().select("product_id").distinct(),
        store.inputs.products,
        ["category"],
    )
    is_unseen = F.col("category_code") == dictionary.unseen_code
    return dictionary.encode(products_df).select(
        "product_id", "category", "category_code", is_unseen.alias("is_unseen")
    )


def training_features(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    anchors: Sequence[date] = TRAINING_ANCHORS,
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Build and persist labelled training rows for listed suppliers still reporting at each anchor."""
    store = FeatureStore.of(spark, data, out, spec)
    store.build(training=anchors)
    return store.training_rows(anchors).select(
        "period", *spec.grain, *packed_predictors(spec), LABEL
    )


def scoring_features(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    period: date = TARGET,
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Build and persist unlabelled scoring rows for the suppliers that are missing in ``period``."""
    store = FeatureStore.of(spark, data, out, spec)
    store.build(scoring=[period])
    return store.scoring_rows([period]).select(
        "period", *spec.grain, *packed_predictors(spec)
    )


def monthly_feature_backfill(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    anchors: Sequence[date] = ALL_MONTHS[3:],
    spec: FeatureSpec = MONTHLY_FEATURES,
    dictionary_horizon: date = DICTIONARY_HORIZON,
    anchors_per_pass: int = 18,
) -> DataFrame:
    """Backfill monthly training rows over the full history, skipping completed periods.

    Anchors are processed in batches of ``anchors_per_pass``. Each batch reads its input months once
    and persists its output, so an interrupted run loses at most one batch.
    """
    store = FeatureStore.of(spark, data, out, spec, dictionary_horizon)
    for start in range(0, len(anchors), anchors_per_pass):
        store.ensure(training=anchors[start : start + anchors_per_pass])
    return store.training_rows(anchors).select(
        "period", *spec.grain, *packed_predictors(spec), LABEL
    )


def feature_store_refresh(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    anchors: Sequence[date] = TRAINING_ANCHORS,
    first_built_on: Day = date(2017, 4, 21),
    period: date = TRAINING_ANCHORS[-1],
) -> DataFrame:
    """Rebuild one period's partition to include late-arriving sales, leaving other partitions unchanged.

    The initial build writes all anchors as of ``first_built_on`` and is skipped if already complete. Only
    ``period`` is then overwritten using all reports, and the anchors are read back as one training set.
    """
    store = FeatureStore.of(spark, data, out, STANDARD_FEATURES)
    early_reports_df = filter_received_before(
        store.inputs.requiring("received_at").table("unit_reports"), first_built_on
    )
    initial_store = replace(
        store, inputs=store.inputs.replacing(unit_reports=early_reports_df)
    )
    journal = store.workspace.journal.given(tuple(anchors), first_built_on)
    journal.step(
        f"features/{store.spec.name}/first-build",
        lambda: initial_store.build(training=anchors),
    )
    store.build(training=[period])
    output_columns = "series_mean", "product_mean", "product_growth_est", "price", LABEL
    return store.training_rows(anchors).select("period", *SERIES_KEYS, *output_columns)


def combined_training_features(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    anchors: Sequence[date] = GAP_QUARTERS[:3],
    scenario: str = FEEDBACK_SCENARIO,
    spec: FeatureSpec = COMBINED_FEATURES,
    dictionary_horizon: date = DICTIONARY_HORIZON,
) -> DataFrame:
    """Build and persist training rows for all cohorts, labelling missing suppliers with feedback estimates.

    The last anchor has no estimates yet, so it has no rows for missing suppliers.
    """
    spec = replace(spec, feedback=Feedback(scenario, max(anchors)))
    store = FeatureStore.of(
        spark, data, out, spec, dictionary_horizon
    ).with_feedback_stored()
    store.build(training=anchors)
    return store.training_rows(anchors).select(
        "period", *spec.grain, "role", *packed_predictors(spec), LABEL
    )


def missing_training_features(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    anchors: Sequence[date] = GAP_QUARTERS[:3],
    scenario: str = FEEDBACK_SCENARIO,
    dictionary_horizon: date = DICTIONARY_HORIZON,
) -> DataFrame:
    """Build and persist training rows for missing suppliers only, labelled with feedback estimates.

    Late in a long reporting gap, these are the only recent rows for the suppliers being imputed.
    """
    spec = FeatureSpec(
        "missing",
        cohort="missing",
        feedback=Feedback(scenario, shift_period(max(anchors), 1)),
    )
    store = FeatureStore.of(
        spark, data, out, spec, dictionary_horizon
    ).with_feedback_stored()
    store.build(training=anchors)
    return store.training_rows(anchors).select(
        "period", *spec.grain, *packed_predictors(spec), LABEL
    )


def feedback_scoring_features(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    period: date = GAP_QUARTERS[2],
    scenario: str = FEEDBACK_SCENARIO,
    spec: FeatureSpec = STANDARD_FEATURES,
    dictionary_horizon: date = DICTIONARY_HORIZON,
) -> DataFrame:
    """Build and persist scoring rows late in a reporting gap, filling missing history with earlier estimates."""
    spec = replace(spec, feedback=Feedback(scenario, period))
    store = FeatureStore.of(
        spark, data, out, spec, dictionary_horizon
    ).with_feedback_stored()
    store.build(scoring=[period])
    return store.scoring_rows([period]).select(
        "period", *spec.grain, "imputed_lags", *packed_predictors(spec)
    )


def custom_feature_set(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    spec: FeatureSpec = REGIONAL_FEATURES,
    training: Sequence[date] = REGIONAL_FEATURES.training_anchors(TARGET),
    scoring: Sequence[date] = (TARGET,),
) -> DataFrame:
    """Build and persist training and scoring rows from a custom feature spec.

    All predictors are returned, with a null label on scoring rows.
    """
    horizon = shift_period(min(scoring), -3) if scoring else None
    store = FeatureStore.of(spark, data, out, spec, horizon).with_feedback_stored()
    store.build(training, scoring)
    features_df = store.training_rows(training).unionByName(
        store.scoring_rows(scoring), allowMissingColumns=True
    )
    return features_df.drop("category")


def growth_exclusion_features(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    period: date = TARGET,
    spec: FeatureSpec = EXCLUSION_FEATURES,
) -> DataFrame:
    """Build and persist training and scoring rows, computing growth without the suppliers in ``growth_exclusions``.

    Use this when a supplier is large or volatile enough to dominate pool growth. The result includes
    both columns the exclusion should affect and columns it should leave unchanged.
    """
    spec = replace(spec, growth_exclusions=True)
    features_df = custom_feature_set(
        spark,
        data,
        out,
        spec=spec,
        training=spec.training_anchors(period),
        scoring=[period],
    )
    return features_df.select(
        "period",
        *spec.grain,
        "role",
        "series_mean",
        "product_mean",
        *spec.estimate_columns,
        LABEL,
    )


def feature_drift(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    period: date = TARGET,
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Measure drift per predictor between a period's scoring rows and its model's training rows.

    Estimates are less reliable if an important predictor has a large ``distance``, or
    many values outside the training range.
    """
    anchors = spec.training_anchors(period)
    store = FeatureStore.of(spark, data, out, spec, max(anchors)).with_feedback_stored()
    store.ensure(training=anchors, scoring=[period])
    return compute_predictor_drift(
        store.training_rows(anchors), store.scoring_rows([period]), spec.predictors
    )
