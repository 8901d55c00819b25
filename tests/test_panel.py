"""Property-based test comparing panel slices with a per-anchor reference implementation."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from standin.operators.panel import POOL_ID, build_anchor_slices
from standin.operators.roster import get_panel_members
from standin.periods import Lookback, months_from, period_range, shift_period
from tests.support import make_df, collect_sorted_tuples

MONTHS = period_range("2016-08", "2017-09")
SUPPLIERS = range(1, 7)


def reference_panel_slices(sales, cutoffs, anchors, lookback):
    observed_sales = [
        row for row in sales if row[0] not in cutoffs or row[2] < cutoffs[row[0]]
    ]
    active = {
        (supplier, period) for supplier, _, period, units in observed_sales if units > 0
    }
    unit_totals = Counter()
    for anchor in anchors:
        for supplier, product, period, units in observed_sales:
            is_missing = supplier in cutoffs and cutoffs[supplier] <= anchor
            is_constant = all(
                (supplier, shift_period(anchor, -months)) in active
                for months in lookback.offsets
            )
            if (is_missing or is_constant) and 0 <= months_from(
                period, anchor
            ) <= lookback.months:
                unit_totals[
                    anchor,
                    supplier if supplier in cutoffs else POOL_ID,
                    product,
                    period,
                ] += units
    return sorted((*key, units) for key, units in unit_totals.items() if units > 0)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    draw=st.randoms(use_true_random=True),
    cutoffs=st.dictionaries(
        st.sampled_from(SUPPLIERS), st.sampled_from(MONTHS), max_size=3
    ),
    anchors=st.lists(st.sampled_from(MONTHS), min_size=3, unique=True),
    lookback=st.builds(Lookback, st.sampled_from("MQ"), st.integers(1, 3)),
)
def test_anchor_slices_match_reference_implementation(
    spark, draw, cutoffs, anchors, lookback
):
    sales = [
        (supplier, draw.randint(1, 3), month, float(draw.randint(-4, 6)))
        for supplier in SUPPLIERS
        for month in MONTHS * 2
    ]
    sales_df = make_df(
        spark, "supplier_id bigint, product_id bigint, period date, units double", sales
    )
    cutoffs_df = make_df(
        spark, "supplier_id bigint, cutoff date", list(cutoffs.items())
    )
    slices_df = build_anchor_slices(
        sales_df,
        get_panel_members(sales_df, cutoffs_df, anchors, lookback),
        anchors,
        lookback,
    )
    expected = reference_panel_slices(sales, cutoffs, anchors, lookback)
    assert (
        collect_sorted_tuples(
            slices_df, "anchor", "supplier_id", "product_id", "period", "units"
        )
        == expected
    )
