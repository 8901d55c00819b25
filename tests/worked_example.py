"""Synthetic panel data small enough to compute every expected result by hand."""

from __future__ import annotations

from datetime import date

MISSING_SUPPLIER = 9
PERIOD = date(2017, 6, 1)
QUARTERS = [(2016, 9), (2016, 12), (2017, 3), (2017, 6)]

# Units per quarter, keyed by (supplier, product); None means there is no row.
SALES = {
    (1, 101): (10, 20, 30, 40),
    (1, 102): (None, None, None, 5),  # The pool's growth baseline is 0.
    (1, 103): (None, -3, None, None),  # A return that is netted against pool sales.
    (2, 101): (20, 10, 30, 20),
    (2, 103): (8, 8, 8, None),  # Growth rate of -1.
    (3, 101): (100, None, 100, 100),  # Not active in every quarter, so dropped.
    (MISSING_SUPPLIER, 101): (4, 6, 11, 10),
    (MISSING_SUPPLIER, 102): (
        None,
        3,
        None,
        None,
    ),  # Has an estimate but no sales in the held-out month.
    (MISSING_SUPPLIER, 103): (6, None, 3, 2),
    (MISSING_SUPPLIER, 104): (2, 2, 2, 2),  # Never sold by the pool.
    (MISSING_SUPPLIER, 105): (None, None, None, 7),  # First sold in the held-out month.
}


def make_report_rows(sales: dict[tuple[int, int], tuple]) -> list[tuple]:
    return [
        (supplier, product, 1, year, month, float(units), None)
        for (supplier, product), quarterly_units in sales.items()
        for (year, month), units in zip(QUARTERS, quarterly_units, strict=True)
        if units is not None
    ]


def make_example_tables() -> dict[str, list[tuple]]:
    baseline = [(101, 8.0), (101, 5.0), (103, 2.0), (106, 4.0)]
    estimates = [(101, 10.5), (102, 51.0), (103, 0.0), (104, 0.0)]
    return {
        "unit_reports": make_report_rows(SALES),
        "supplier_cutoffs": [(MISSING_SUPPLIER, 2017, 6)],
        "product_info": [
            (101, 11, "A10B", 3, 5, "first"),
            (102, 11, "N02B", 7, 118, "second"),
            (103, 12, "A10B", 1, None, "third"),
            (104, 13, "C09A", 9, 100, "fourth"),
        ],
        "product_prices": [
            (101, 2017, 6, 2.5),
            (102, 2017, 6, 4.0),
            (104, 2017, 6, 1.0),
            (103, 2017, 3, 9.0),
        ],
        "baseline_estimates": [
            (MISSING_SUPPLIER, *row, "baseline_2017_M06.txt") for row in baseline
        ],
        "scenario_estimates": [
            (MISSING_SUPPLIER, product, "desk_a", 1, PERIOD, units)
            for product, units in estimates
        ],
    }
