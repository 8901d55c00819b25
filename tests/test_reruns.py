"""Tests for persisted results after reruns, input changes and interrupted jobs."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from standin.feature_spec import Feedback
from standin.feature_store import FeatureStore
from standin.inputs import Inputs
from standin.operators.features import (
    LabelLeakWarning,
    packed_predictors,
    training_cohort,
)
from standin.operators.sales import is_held_out, report_period, with_cutoff
from standin.plans import estimates, features, growth, preparation
from standin.plans.defaults import (
    COMBINED_FEATURES,
    MONTHLY_FEATURES,
    STANDARD_FEATURES,
    TARGET,
    TRAINING_ANCHORS,
)
from standin.plans.features_sql import SCORING_FEATURES, TRAINING_FEATURES
from standin.plans.growth_sql import GAP_ESTIMATES
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_reference_sql,
    collect_sorted_tuples,
)


def test_holdout_split_rerun_removes_stale_truth_rows(spark, example_data, tmp_path):
    inputs = Inputs(spark, example_data)
    preparation.holdout_split(spark, inputs, tmp_path)
    inputs_without_cutoffs = inputs.replacing(
        supplier_cutoffs=inputs.table("supplier_cutoffs").limit(0)
    )
    split_df = preparation.holdout_split(spark, inputs_without_cutoffs, tmp_path)
    assert collect_sorted_tuples(split_df.groupBy("side").count()) == [("observed", 29)]


def test_incremental_anchor_build_matches_full_build(spark, odd_data, tmp_path):
    store = FeatureStore.of(
        spark,
        odd_data,
        tmp_path,
        STANDARD_FEATURES,
        dictionary_horizon=TRAINING_ANCHORS[-1],
    )
    store.build(training=TRAINING_ANCHORS[:1])
    initial_files = list_data_files(tmp_path)
    features.training_features(spark, odd_data, tmp_path, anchors=TRAINING_ANCHORS[1:])
    assert initial_files < list_data_files(tmp_path)
    stored_df = store.training_rows(TRAINING_ANCHORS).select(
        "period", *store.spec.grain, *packed_predictors(store.spec), "y"
    )
    assert_same_rows(stored_df, run_reference_sql(odd_data, TRAINING_FEATURES))


def test_held_out_rows_do_not_leak_into_features(spark, odd_data):
    inputs = Inputs(spark, odd_data)
    reports_df = with_cutoff(
        inputs.table("unit_reports").withColumn("period", report_period()),
        inputs.cutoffs,
    )
    modified_df = reports_df.withColumns(
        {
            name: F.when(is_held_out(), 777).otherwise(F.col(name))
            for name in ("units", "product_id")
        }
    )
    assert_same_rows(
        features.scoring_features(spark, inputs.replacing(unit_reports=modified_df)),
        run_reference_sql(odd_data, SCORING_FEATURES),
    )


def test_backfill_skips_completed_periods(spark, odd_data, tmp_path):
    anchors = MONTHLY_FEATURES.training_anchors(TARGET)
    features.monthly_feature_backfill(spark, odd_data, tmp_path, anchors=anchors[:2])
    initial_files = list_data_files(tmp_path)
    features_df = features.monthly_feature_backfill(
        spark, odd_data, tmp_path, anchors=anchors
    )
    assert initial_files < list_data_files(tmp_path)
    assert collect_sorted_tuples(features_df.select("period").distinct()) == [
        (anchor,) for anchor in anchors
    ]


def test_each_horizon_has_separate_category_dictionary(spark, odd_data, tmp_path):
    encode = partial(features.encode_category, spark, odd_data, tmp_path)
    initial_result = encode().toArrow()
    assert any(initial_result["is_unseen"].to_pylist())
    assert not encode(dictionary_horizon=date(2018, 3, 1)).where("is_unseen").count()
    assert_same_rows(encode(), initial_result)


def test_late_arriving_category_updates_existing_periods_to_match_fresh_encoding(
    spark, example_data, tmp_path
):
    inputs = Inputs(spark, example_data)
    initial_inputs = inputs.replacing(
        unit_reports=inputs.table("unit_reports").where("product_id != 104")
    )
    initial_df = features.scoring_features(spark, initial_inputs, tmp_path)
    assert collect_sorted_tuples(initial_df, "product_id", "category_code") == [
        (101, 0),
        (102, 1),
        (103, 0),
    ]
    assert_same_rows(
        features.encode_category(spark, inputs, tmp_path),
        features.encode_category(spark, inputs),
    )
    stored_df = FeatureStore.of(
        spark, inputs, tmp_path, STANDARD_FEATURES
    ).scoring_rows([TARGET])
    assert collect_sorted_tuples(stored_df, "product_id", "category_code") == [
        (101, 0),
        (102, 2),
        (103, 0),
    ]


def test_interrupted_gap_imputation_resumes_at_first_incomplete_period(
    spark, odd_data, tmp_path, monkeypatch
):
    original_next_gap_estimates = growth.next_gap_estimates

    def fail_at_target(series_df, prior_estimates_df, anchors, lookback):
        if anchors[-1] == TARGET:
            raise RuntimeError("stopped")
        return original_next_gap_estimates(
            series_df, prior_estimates_df, anchors, lookback
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(growth, "next_gap_estimates", fail_at_target)
        growth.recursive_growth_imputation(spark, odd_data, tmp_path)
    initial_files = list_data_files(tmp_path)
    assert_same_rows(
        growth.recursive_growth_imputation(spark, odd_data, tmp_path),
        run_reference_sql(odd_data, GAP_ESTIMATES),
    )
    assert set() != initial_files < list_data_files(tmp_path)


def test_incremental_actuals_merge_matches_single_merge(spark, odd_data, tmp_path):
    estimates.replace_estimates_with_actuals(
        spark, odd_data, tmp_path, as_of=date(2017, 9, 1)
    )
    incremental_df = estimates.replace_estimates_with_actuals(spark, odd_data, tmp_path)
    single_merge_df = estimates.replace_estimates_with_actuals(spark, odd_data)
    assert_same_rows(
        incremental_df.drop("replaced_estimate"),
        single_merge_df.drop("replaced_estimate"),
    )


def test_features_use_published_estimates_and_rebuild_when_they_change(
    spark, example_data, tmp_path
):
    inputs = Inputs(spark, example_data)
    september = date(2017, 9, 1)
    spec = replace(
        STANDARD_FEATURES, cohort="missing", feedback=Feedback("desk_a", september)
    )

    def publish_and_build_store(estimates_df):
        estimates.publish_estimates(
            spark, inputs.replacing(scenario_estimates=estimates_df), tmp_path
        )
        store = FeatureStore.of(spark, inputs, tmp_path, spec)
        store.ensure(training=[TARGET], scoring=[TARGET, september])
        return store

    store = publish_and_build_store(inputs.table("scenario_estimates"))
    rows = collect_sorted_tuples(
        store.scoring_rows([september]),
        "product_id",
        "series_lag1",
        "series_lag2",
        "imputed_lags",
    )
    assert rows == [(101, 10.5, 11, 1), (102, 51, 0, 1), (103, 0, 3, 0), (104, 0, 2, 0)]

    store = publish_and_build_store(
        inputs.table("scenario_estimates").replace(102, 107, "product_id")
    )
    assert collect_sorted_tuples(
        store.training_rows([TARGET]).where("y > 0"), "product_id", "y"
    ) == [(101, 10.5), (107, 51)]
    assert collect_sorted_tuples(store.scoring_rows([TARGET]), "product_id") == [
        (101,),
        (102,),
        (103,),
        (104,),
    ]


def test_training_on_pool_warns_of_label_leakage(spark):
    with pytest.warns(LabelLeakWarning):
        training_cohort(COMBINED_FEATURES)
