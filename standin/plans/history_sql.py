"""DuckDB reference queries for the history jobs, run against views named after the input tables."""

from standin.plans.panel_sql import panel
from standin.plans.preparation_sql import (
    POSITIVE_MONTHS,
    month_range_sql,
    with_attributes,
    with_groups,
)

LEVEL_KEYS = {
    "series": "supplier_id, product_id",
    "category": "category",
    "maker": "maker_id",
    "product": "product_id",
    "supplier_category": "supplier_id, category",
    "supplier_maker": "supplier_id, maker_id",
    "maker_category": "maker_id, category",
}

# Aggregate expressions over panel rows; null for groups with no pool rows.
POOL_CURRENT = "sum(CASE WHEN back = 0 THEN units ELSE 0 END) FILTER (role = 'pool')"
POOL_BASE = "(sum(CASE WHEN back IN (1, 2, 3) THEN units ELSE 0 END) FILTER (role = 'pool') / 3)"
POOL_GROWTH = f"({POOL_CURRENT} - {POOL_BASE}) / CASE WHEN {POOL_BASE} = 0 THEN 0.1 ELSE {POOL_BASE} END"


def lags(num_lags: int = 3) -> str:
    """Return SQL aggregates that pivot units into lag columns by ``back``, the period offset from the anchor."""
    return ", ".join(
        f"coalesce(sum(units) FILTER (back = {lag}), 0) AS lag{lag}"
        for lag in range(1, num_lags + 1)
    )


def statistics(window_size: int = 3, prefix: str = "") -> str:
    values = f"[{', '.join(f'lag{lag}' for lag in range(1, window_size + 1))}]"
    diffs = f"[{', '.join(f'lag{lag} - lag{lag + 1}' for lag in range(1, window_size))}]::DOUBLE[]"
    return f"""
        coalesce(list_avg({diffs}), 0) AS {prefix}diff_mean, list_avg({values}) AS {prefix}mean,
        list_median({values}) AS {prefix}median, list_min({values}) AS {prefix}min, list_max({values}) AS {prefix}max,
        coalesce(list_stddev_samp({values}), 0) AS {prefix}std,
        len([x FOR x IN {values} IF x > 0])::INT AS {prefix}active
    """


_TOTALS_BY_LEVEL = " UNION ALL BY NAME ".join(
    f"SELECT '{level}' AS level, {keys}, period, sum(units) AS units, count(*) AS n_series FROM sums GROUP BY ALL"
    for level, keys in (LEVEL_KEYS | {"supplier": "supplier_id"}).items()
)

LEVEL_TOTALS = f"""
    WITH sums AS ({with_attributes(POSITIVE_MONTHS)})
    SELECT level, supplier_id, product_id, maker_id, category, period, units, n_series FROM ({_TOTALS_BY_LEVEL})
"""

_LAGS_BY_LEVEL = " UNION ALL BY NAME ".join(
    f"SELECT anchor, '{level}' AS level, {keys}, {lags()} FROM panel GROUP BY ALL"
    for level, keys in LEVEL_KEYS.items()
)

LEVEL_HISTORY = f"""
    WITH panel AS ({panel()})
    SELECT anchor, level, supplier_id, product_id, maker_id, category, {statistics()}, lag1, lag2, lag3
    FROM ({_LAGS_BY_LEVEL})
"""

_LAGS_BY_CLUSTER = " UNION ALL ".join(
    f"SELECT anchor, '{level}' AS level, {level} AS group_id, {lags()}, {POOL_GROWTH} AS growth FROM panel GROUP BY ALL"
    for level in ("product_group", "region_group", "category_group")
)

CLUSTER_HISTORY = f"""
    WITH panel AS ({with_groups(panel(regional=True))})
    SELECT anchor, level, group_id, {statistics()}, lag1, lag2, lag3, growth FROM ({_LAGS_BY_CLUSTER})
"""

MONTHLY_WINDOWS = f"""
    WITH earlier AS (
        SELECT *, date_diff('month', period, anchor) AS back
        FROM ({POSITIVE_MONTHS}), ({month_range_sql("2015-08", "2018-03")}))
    SELECT *, {statistics(1, "w1_")}, {statistics(3, "w3_")}, {statistics(4, "w4_")}
    FROM (SELECT anchor, supplier_id, product_id, {lags(4)} FROM earlier WHERE back BETWEEN 1 AND 4 GROUP BY ALL)
"""
