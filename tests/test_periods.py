from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from standin.periods import (
    Lookback,
    as_period,
    normalize_periods,
    period_label,
    months_from,
    period_range,
    shift_period,
)


def test_parses_periods_from_strings_and_dates():
    assert (
        as_period("2017-06")
        == as_period("2017-06-30")
        == as_period(date(2017, 6, 9))
        == date(2017, 6, 1)
    )
    assert normalize_periods(["2017-06", "2016-12", "2017-06-02"]) == (
        date(2016, 12, 1),
        date(2017, 6, 1),
    )
    assert period_label(date(2017, 6, 1)) == "2017M6"
    with pytest.raises(ValueError):
        as_period("2017-13")


@given(
    st.dates(date(100, 1, 1), date(9000, 1, 1)).map(as_period), st.integers(-1000, 1000)
)
def test_months_from_recovers_shift_offset(period, months):
    assert months_from(period, shift_period(period, months)) == months


def test_quarterly_lookback_crosses_year_boundary():
    anchor = date(2017, 6, 1)
    assert Lookback("Q").before(anchor) == period_range("2016-09", "2017-03", 3)
    assert Lookback("M", 2).before(anchor) == period_range("2017-04", "2017-05")
    assert Lookback("Q").span([anchor, date(2017, 9, 1)]) == (
        date(2016, 9, 1),
        date(2017, 9, 1),
    )


def test_span_is_clamped_to_min_date():
    assert Lookback("Q").span([date(1, 2, 1)]) == (date.min, date(1, 2, 1))


@pytest.mark.parametrize("arguments", [("W", 3), ("Q", 0)])
def test_lookback_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Lookback(*arguments)
