"""A small synthetic panel dataset covering the edge cases that can occur in the input tables."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta

from standin.periods import period_range, shift_period

NAN, INF = float("nan"), float("inf")
MAX_BIGINT_ID = 2**63 - 1

SUPPLIERS = [*range(1, 24), 10_000, MAX_BIGINT_ID]
PRODUCTS = [*range(101, 116), 2**53 + 1, MAX_BIGINT_ID]
REGIONS = [None, *range(1, 14), 2**40]
CATEGORIES = [
    "A1",
    "a1",
    "A1 ",
    "",
    "0",
    "é",
    "￮",
    "\U0001f48a",
    'x,"y"\nz',
    " ",
    "#c",
    None,
]
MAKERS = [7, 7 + 65_536, 65_536, 12, 2**62, None]
NAMES = [
    "plain",
    "",
    " padded ",
    'a "quoted", name',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "颗粒",
    "x" * 9000,
    '"',
    None,
]
MONTHS = period_range("2015-01", "2018-05")

CUTOFFS = [
    *((supplier, 2017, 6) for supplier in (1, 2, MAX_BIGINT_ID)),
    (3, 2017, 9),
    (4, 2017, 12),
    (5, 2018, 3),
    (6, 2017, 5),
    (7, 2015, 11),
    (8, 9999, 12),
    (9, 1, 2),
    (999, 2017, 6),
]

RUNS = [
    ("desk_a", 1, ["2017-06", "2017-09", "2017-12"]),
    ("desk_a", 4, ["2017-06", "2017-08"]),
    ("Desk_A", 2, ["2017-06"]),
    ("desk_b", -1, ["2017-09", "2018-03"]),
    ("agency 3m", 2, ["2017-07", "2017-09", "2019-01"]),
    ("", 1, ["2017-06"]),
    ("a/b=é%20\n", 4, ["2017-12", "1500-01"]),
]

BASELINE_FILES = [
    *(
        f"baseline_{month.year}_M{month.month:02}.txt"
        for month in period_range("2017-05", "2018-03")
    ),
    "baseline_2017_M06.txt.bak",
    "baseline_2017_M06.txt\n",
    "baseline_2017_M6.txt",
    "baseline_2017_M13.txt",
    "baseline_0000_M01.txt",
    "baseline_0001_M01.txt",
    "Baseline_2017_M06.txt",
    "_baseline_2017_M06.txt",
    "old/baseline_2017_M06.txt",
    "baseline_２０１７_M06.txt",
    "baseline_2017_M06.txt.gz",
    "baseline_" * 40 + "2017_M06.txt",
    "",
]

DELIVERY_LINES = [
    "phcode,PFC,unit,date",
    "1,2,3,2017-06-01",
    "1,2,3,2017-06-01",
    " 007.9 , 2.0 , -0.25 , 2016-02-29 00:00:00 ",
    "999999999999999.99,2,3,0001-01-31",
    "1,2,3,1582-10-10",
    "",
    ",,,",
    "1,2,3",
    "1,2,3,5,2017-06-01",
    "phcode,PFC,unit,date",
    "1234567890123456,2,3,2017-06-01",
    "-1,2,3,2017-06-01",
    "1,\t2,3,2017-06-01",
    "1.,2,3,2017-06-01",
    "１,2,3,2017-06-01",
    "1,2,1e3,2017-06-01",
    "1,2,NaN,2017-06-01",
    "1,2,3\n,2017-06-01",
    "1,2,3,2017-02-29",
    "1,2,3,0000-01-01",
    "1,2,3,2017-6-1",
    "1,2,3,2017-06-01 00:00:01",
    "1,2,3,2017-06-01\r",
]

CORRECTIONS = [
    ("first.csv", 2, DELIVERY_LINES[:1]),
    (
        "first.csv",
        2**31 - 1,
        [DELIVERY_LINES[0], "1,2,3,2018-06-01", "1,2,x,2018-06-01"],
    ),
    ("First.csv", 1, DELIVERY_LINES),
    ("First.csv", 2, DELIVERY_LINES[:1]),
    ("new.csv", 7, DELIVERY_LINES[:4]),
    ("new.csv", 8, DELIVERY_LINES[:4]),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    return {
        "unit_reports": _random_reports(rng),
        "supplier_cutoffs": CUTOFFS,
        "product_info": [
            (
                product,
                MAKERS[index % len(MAKERS)],
                CATEGORIES[index % len(CATEGORIES)],
                rng.choice([1, 12, None]),
                rng.choice([3, 100, 999, None]),
                NAMES[index % len(NAMES)],
            )
            for index, product in enumerate(PRODUCTS[2:])
        ]
        + [(300, 12, "launched late", 5, 0, "late")],
        "product_prices": [
            (
                rng.choice([product] * 9 + [None]),
                month.year,
                rng.choice([month.month] * 9 + [13, None]),
                _random_amount(rng),
            )
            for product in PRODUCTS
            for month in [*MONTHS, *MONTHS[::2], date.min]
        ],
        "product_clusters": _random_cluster_map(rng, PRODUCTS),
        "region_clusters": _random_cluster_map(rng, REGIONS),
        "category_clusters": _random_cluster_map(rng, CATEGORIES),
        "baseline_estimates": [
            (
                rng.choice([*SUPPLIERS[:11], MAX_BIGINT_ID, None]),
                rng.choice([*PRODUCTS, None]),
                _random_amount(rng),
                file_name,
            )
            for file_name in BASELINE_FILES
            for _ in range(40)
        ],
        "scenario_estimates": [
            (
                rng.choice([*SUPPLIERS[:11], MAX_BIGINT_ID]),
                rng.choice(PRODUCTS),
                scenario,
                run,
                date.fromisoformat(f"{month}-01"),
                _random_amount(rng),
            )
            for scenario, run, months in RUNS
            for month in months
            for _ in range(60)
        ]
        + [(20, 101, "desk_b", 7, date(2018, 3, 1), 5.0)],
        "report_csv_lines": [
            (file_name, line_number, line)
            for file_name in ("first.csv", "")
            for line_number, line in enumerate(DELIVERY_LINES, start=1)
        ],
        "report_csv_corrections": [
            (file_name, revision, line_number, line)
            for file_name, revision, lines in CORRECTIONS
            for line_number, line in enumerate(lines, start=1)
        ],
    }


def _random_amount(rng: random.Random) -> float | None:
    if rng.random() < 0.2:
        return rng.choice([NAN, INF, -INF, None, 0.0, -0.0, -2.5, -60.0])
    return rng.randint(1, 120) / 4


def _random_cluster_map(rng: random.Random, keys: list) -> list[tuple]:
    return [
        (rng.choice([*keys, None]), rng.choice([0, 1, 2, 9, None]))
        for _ in range(2 * len(keys))
    ]


def _random_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for supplier in SUPPLIERS:
        supplier_products = rng.sample(PRODUCTS, 6)
        for month in MONTHS:
            if rng.random() < 0.06:
                continue
            month_end = datetime.combine(
                shift_period(month, 1), datetime.min.time(), UTC
            )
            for product in rng.choices(
                supplier_products + [300] * (month > date(2017, 3, 1)), k=6
            ):
                delay_days = rng.choice([2, 9, 19, 20, 20, 45, 300, None])
                received_at = (
                    None
                    if delay_days is None
                    else month_end + timedelta(days=delay_days)
                )
                rows.append(
                    (
                        supplier,
                        product,
                        rng.choice(REGIONS),
                        month.year,
                        month.month,
                        _random_amount(rng),
                        received_at,
                    )
                )
    rows += rng.sample(rows, 200)
    for row in rng.sample(rows, 200):
        column_index, invalid_value = rng.choice(
            [
                (0, None),
                (1, None),
                (3, None),
                (3, 0),
                (3, 10_000),
                (3, 2**31 - 1),
                (4, None),
                (4, 0),
                (4, 13),
            ]
        )
        rows.append((*row[:column_index], invalid_value, *row[column_index + 1 :]))
    rows += [
        (supplier, 101, 1, year, month, 4.0, None)
        for supplier in (8, 9, 12)
        for year, month in ((1, 1), (9999, 9), (9999, 12))
    ]
    rows += [(500, 101, 1, 2017, 3, -1.0, None), (None,) * 7, (None,) * 7]
    rng.shuffle(rows)
    return rows
