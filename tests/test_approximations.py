"""Tests for approximate aggregations against exact reference results."""

import numpy as np
import pytest

from standin.plans import growth, panel
from standin.plans.growth_sql import PANEL_GROWTH
from standin.plans.panel_sql import EXACT_PANEL_BREADTH
from tests.support import run_reference_sql, sample_folder


@pytest.fixture(params=["odd", "sample"])
def data(request, odd_data):
    return odd_data if request.param == "odd" else sample_folder("sf0.1")


def index_by_key(table, *keys):
    return {tuple(row[key] for key in keys): row for row in table.to_pylist()}


def assert_near_rank(value, values, quantile):
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), value, rtol=1e-9, atol=1e-12)) + 1
    )
    assert np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1


def test_growth_bounds_are_observed_values_within_rank_tolerance(spark, data):
    exact = index_by_key(
        run_reference_sql(
            data,
            f"SELECT anchor, level, list(growth) AS v FROM ({PANEL_GROWTH}) GROUP BY ALL",
        ),
        "anchor",
        "level",
    )
    bounds = index_by_key(
        growth.approx_growth_bounds(spark, data).toArrow(), "anchor", "level"
    )
    assert bounds.keys() == exact.keys()
    for key, row in bounds.items():
        assert row["n_keys"] == len(exact[key]["v"])
        for percentile in (10, 50, 90):
            assert_near_rank(row[f"p{percentile}"], exact[key]["v"], percentile / 100)


def test_approx_distinct_counts_are_within_ten_percent(spark, data):
    exact = index_by_key(
        run_reference_sql(data, EXACT_PANEL_BREADTH), "anchor", "category"
    )
    breadth = index_by_key(
        panel.approx_panel_breadth(spark, data).toArrow(), "anchor", "category"
    )
    assert breadth.keys() == exact.keys()
    for key, row in breadth.items():
        assert row["n_rows"] == exact[key]["n_rows"]
        for column in ("n_suppliers", "n_products", "n_series"):
            assert row[column] == pytest.approx(exact[key][column], rel=0.1, abs=3)
