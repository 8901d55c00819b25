import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from standin.functions import accuracy, dates, growth, history, values
from tests.odd_panel import INF, NAN
from tests.support import make_df


def assert_function_results(spark, arg_types, function, cases):
    """Check a column function against cases of the form ``(*arguments, expected)``."""
    columns = [f"c{index}" for index in range(len(arg_types))]
    df = make_df(
        spark,
        ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, arg_types, strict=True)
        ),
        [case[:-1] for case in cases],
    )
    assert [row[0] for row in df.select(function(*map(F.col, columns))).collect()] == [
        case[-1] for case in cases
    ]


def test_month_start_is_null_for_invalid_periods(spark):
    valid = [
        (2017, 6, date(2017, 6, 1)),
        (1, 1, date.min),
        (9999, 12, date(9999, 12, 1)),
    ]
    invalid = [
        (year, month, None)
        for year, month in [
            (0, 1),
            (10_000, 1),
            (2**40, 1),
            (2017, 0),
            (2017, 13),
            (None, 1),
        ]
    ]
    assert_function_results(
        spark, ["bigint", "int"], dates.month_start, valid + invalid
    )


def test_parse_period_accepts_only_valid_dates(spark):
    valid = [
        ("2016-02-29", date(2016, 2, 1)),
        ("2017-06-01 00:00:00", date(2017, 6, 1)),
    ]
    invalid = [
        (text, None)
        for text in [
            "2017-02-29",
            "0000-01-01",
            "2017-6-1",
            "2017-06-01\n",
            "2017-06-01 10:00:00",
            None,
        ]
    ]
    assert_function_results(spark, ["string"], dates.parse_period, valid + invalid)


def test_parse_file_period_requires_full_name_match(spark):
    invalid_names = [
        "a.b_2017_M6.txt",
        "a.b_2017_M13.txt",
        "axb_2017_M06.txt",
        "a.b_2017_M06.txt\n",
        "a.b_0000_M01.txt",
    ]
    cases = [
        ("a.b_2017_M06.txt", date(2017, 6, 1)),
        *((name, None) for name in invalid_names),
    ]
    assert_function_results(
        spark, ["string"], lambda name: dates.parse_file_period(name, "a.b_"), cases
    )


def test_period_closes_at_start_of_closing_day_in_utc(large_scale_spark):
    cutoff = datetime(2017, 7, 21, tzinfo=UTC)
    cases = [
        (cutoff - timedelta(microseconds=1), date(2017, 6, 1)),
        (cutoff, date(2017, 7, 1)),
        (None, None),
    ]
    assert_function_results(
        large_scale_spark,
        ["timestamp"],
        lambda time: dates.first_open_period(time, 21),
        cases,
    )


def test_period_label(spark):
    assert_function_results(
        spark,
        ["date"],
        dates.period_label,
        [(date(2017, 6, 1), "2017M6"), (date(2016, 12, 1), "2016M12")],
    )


def test_id_from_number_truncates_and_is_null_outside_bigint_range(spark):
    invalid = [(value, None) for value in (2.0**63, -1e19, NAN, INF, None)]
    assert_function_results(
        spark,
        ["double"],
        values.id_from_number,
        [(7.9, 7), (-7.9, -7), (-(2.0**63), -(2**63)), *invalid],
    )


def test_id_from_text_accepts_only_digits_and_trailing_spaces(spark):
    invalid = [(text, None) for text in (" 7", "7.0", "-7", "", "７", str(2**63), None)]
    assert_function_results(
        spark,
        ["string"],
        values.id_from_text,
        [("007  ", 7), ("0" * 30 + "1", 1), *invalid],
    )


def test_estimates_are_clamped_to_finite_non_negative_units(spark):
    assert_function_results(
        spark,
        ["double"],
        values.clamp_units,
        [(2.5, 2.5), *((value, 0.0) for value in (-1.0, NAN, INF, None))],
    )


def test_cap_launch_year_caps_values_and_preserves_null(spark):
    assert_function_results(
        spark,
        ["int"],
        values.cap_launch_year,
        [(5, 5), (100, 100), (118, 100), (None, None)],
    )


def test_maker_code_wraps_at_16_bits(spark):
    assert_function_results(
        spark,
        ["bigint"],
        values.maker_code,
        [(65_535, 65_535), (65_536, 0), (2**62 + 7, 7)],
    )


def test_growth_rate_from_zero_base_is_ten_times_units(spark):
    assert_function_results(
        spark,
        ["double"] * 2,
        growth.growth_rate,
        [(60.0, 40.0, 0.5), (5.0, 0.0, 50.0), (0.0, 7.0, -1.0), (0.0, 0.0, 0.0)],
    )


def test_growth_estimate_is_zero_for_null_growth(spark):
    assert_function_results(
        spark,
        ["double"] * 2,
        growth.growth_estimate,
        [(4.0, 0.5, 6.0), (4.0, None, 0.0)],
    )


def test_tolerance_band_bounds_are_inclusive_in_double_precision(spark):
    cases = [
        (8.0, 10.0, True),
        (12.0, 10.0, True),
        (12.01, 10.0, False),
        (0.0, 0.0, True),
        (-5.0, -5.0, False),
        (2.4, 3.0, False),
    ]
    assert_function_results(
        spark, ["double"] * 2, accuracy.ToleranceBand().holds, cases
    )
    assert_function_results(
        spark,
        ["double"] * 2,
        accuracy.ToleranceBand(slack=1e-9).holds,
        [(2.4, 3.0, True)],
    )


def test_zero_mismatch(spark):
    assert_function_results(
        spark,
        ["double"] * 2,
        accuracy.zero_mismatch,
        [(0.0, 1.0, 1), (1.0, 0.0, 0), (0.0, 0.0, None), (1.0, 2.0, None)],
    )


def test_explained_variance_ignores_bias_and_is_null_for_constant_labels(spark):
    df = make_df(
        spark,
        "part int, p double, y double",
        [(1, 6.0, 1.0), (1, 8.0, 3.0), (2, 1.0, 0.1), (2, 5.0, 0.1), (2, 2.0, 0.1)],
    )
    result_df = df.groupBy("part").agg(
        accuracy.explained_variance(F.col("p"), F.col("y"))
    )
    assert dict(result_df.collect()) == {1: 1.0, 2: None}


@pytest.mark.parametrize("window", [1, 2, 3, 4, 7])
def test_history_statistics_match_numpy(spark, window):
    rng = random.Random(window)
    series = [
        tuple(rng.choice([0.0, rng.uniform(0, 50)]) for _ in range(window))
        for _ in range(50)
    ]
    lags = [f"lag{step}" for step in range(1, window + 1)]
    rows = (
        make_df(spark, ", ".join(f"{lag} double" for lag in lags), series)
        .select(*history.statistics(lags))
        .collect()
    )
    for row, latest_first in zip(rows, series, strict=True):
        x = np.array(latest_first[::-1])
        expected_diff_and_std = (
            (np.diff(x).mean(), x.std(ddof=1)) if window > 1 else (0, 0)
        )
        assert (row.diff_mean, row.std) == pytest.approx(expected_diff_and_std)
        assert (row.mean, row.median, row.min, row.max, row.active) == pytest.approx(
            (x.mean(), np.median(x), x.min(), x.max(), (x > 0).sum())
        )


def test_std_of_equal_values_is_exactly_zero(spark):
    df = make_df(spark, "a double, b double, c double", [(0.1, 0.1, 0.1)])
    assert df.select(history.std(["a", "b", "c"])).first()[0] == 0
