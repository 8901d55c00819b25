"""Tests comparing results on the worked example with hand-computed values."""

import pytest
from pytest import approx

from standin.feature_spec import FeatureSpec
from standin.inputs import Inputs
from standin.plans import features, growth, intake, panel, preparation
from standin.sources.schemas import SchemaError
from tests.support import assert_same_rows, make_df, collect_sorted_tuples
from tests.worked_example import MISSING_SUPPLIER, PERIOD


def test_held_out_rows_are_written_to_truth_partition(spark, example_data, tmp_path):
    split_df = preparation.holdout_split(spark, example_data, tmp_path)
    assert collect_sorted_tuples(split_df.groupBy("side").count()) == [
        ("observed", 25),
        ("truth", 4),
    ]
    header = (
        next((tmp_path / "holdout" / "side=truth").glob("*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header == "supplier_id,product_id,region_id,period,units"


def test_roster_assigns_supplier_roles(spark, example_data):
    roster_df = panel.supplier_roster(spark, example_data, anchors=[PERIOD])
    assert collect_sorted_tuples(
        roster_df, "supplier_id", "active_periods", "role"
    ) == [
        (1, 4, "pool"),
        (2, 4, "pool"),
        (3, 3, "dropped"),
        (MISSING_SUPPLIER, 3, "missing"),
    ]


def test_returns_are_netted_against_pool_sales(spark, example_data):
    pool_df = (
        panel.build_panel(spark, example_data)
        .where("supplier_id = -1")
        .orderBy("product_id", "period")
    )
    assert [row.units for row in pool_df.collect()] == [30, 30, 60, 60, 5, 8, 5, 8]


def test_growth_imputation_estimates(spark, example_data):
    estimates_df = growth.impute_by_growth(spark, example_data)
    assert collect_sorted_tuples(
        estimates_df, "product_id", "own_mean", "estimate"
    ) == [
        (101, 7, 10.5),
        (102, 1, 51),
        (103, 3, 0),
        (104, 2, 0),
    ]


def test_scoring_features(spark, example_data):
    rows = (
        features.scoring_features(spark, example_data).orderBy("product_id").collect()
    )
    assert [
        (row.product_id, row.category_code, row.launch_year, row.price) for row in rows
    ] == [
        (101, 0, 5, 2.5),
        (102, 2, 100, 4.0),
        (103, 0, 0, 0.0),
        (104, 1, 100, 1.0),
    ]
    assert [row.series_history for row in rows] == [
        approx([3.5, 7, 6, 4, 11, 13**0.5, 3, 11, 6, 4]),
        approx([0, 1, 0, 0, 3, 3**0.5, 1, 0, 3, 0]),
        approx([-1.5, 3, 3, 0, 6, 3, 2, 3, 0, 6]),
        approx([0, 2, 2, 2, 2, 0, 3, 2, 2, 2]),
    ]
    assert [
        (row.product_growth_est, row.category_growth_est, row.maker_growth_est)
        for row in rows
    ] == [
        approx((10.5, 7 * 60 / 47, 11.375)),
        approx((51, 51, 1.625)),
        approx((0, 3 * 60 / 47, 0)),
        (0, 0, 0),
    ]


def test_activity_growth_and_history_windows_are_independently_configurable(
    spark, example_data
):
    spec = FeatureSpec(constant_steps=1, growth_steps=2, windows=(1,))
    row = (
        features.scoring_features(spark, example_data, spec=spec)
        .where("product_id = 101")
        .first()
    )
    # Supplier 3 now qualifies for the pool, so quarterly pool sales are 30, 160 and 160.
    assert row.product_growth_est == approx((6 + 11) / 2 * 160 / 95)
    assert row.product_history == [0, 171, 171, 171, 171, 0, 1, 171]


def test_excluded_supplier_is_omitted_from_growth_but_kept_in_history(
    spark, example_data
):
    exclusions_df = make_df(spark, "supplier_id bigint", [(1,), (1,), (3,), (None,)])
    inputs = Inputs(spark, example_data, growth_exclusions=exclusions_df)
    features_df = features.growth_exclusion_features(spark, inputs).where(
        "product_id <= 102"
    )
    # Growth uses only supplier 2, which sold 20, 10, 30 and 20 units of product 101 and none of product 102.
    assert collect_sorted_tuples(
        features_df, "product_id", "role", "product_mean", "product_growth_est"
    ) == [
        (101, "missing", 47, 7),
        (102, "missing", 1, 0),
    ]


def test_region_id_and_received_at_are_required_only_by_jobs_that_use_them(
    spark, example_data
):
    inputs = Inputs(spark, example_data)
    minimal_inputs = inputs.replacing(
        unit_reports=inputs.table("unit_reports").drop("region_id", "received_at")
    )
    assert_same_rows(
        panel.build_panel(spark, minimal_inputs), panel.build_panel(spark, inputs)
    )
    for job, column in (
        (growth.region_level_estimates, "region_id"),
        (growth.estimate_revisions, "received_at"),
    ):
        with pytest.raises(SchemaError, match=f"{column} is absent"):
            job(spark, minimal_inputs)


def test_ingested_csv_line_can_qualify_supplier_for_pool(spark, example_data, tmp_path):
    csv_lines = [
        "header",
        "3,101,100,2016-12-01",
        "9,101,999,2017-06-01",
        "9,101,many,2017-03-01",
    ]
    numbered_lines = [("a", *line) for line in enumerate(csv_lines, start=1)]
    lines_df = make_df(
        spark, "file_name string, line_no bigint, line_text string", numbered_lines
    )
    for _ in range(2):
        estimates_df = intake.impute_from_deliveries(
            spark, Inputs(spark, example_data, report_csv_lines=lines_df), tmp_path
        )
        assert collect_sorted_tuples(
            estimates_df.where("product_id = 101"), *estimates_df.columns[2:]
        ) == [(PERIOD, 7, approx(7 * 160 / 140), 3, 1)]
