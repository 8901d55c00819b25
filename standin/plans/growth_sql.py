"""DuckDB reference queries for the growth jobs, run against views named after the input tables."""

from standin.plans.history_sql import POOL_BASE, POOL_CURRENT, POOL_GROWTH
from standin.plans.panel_sql import QUARTERS, panel
from standin.plans.preparation_sql import CUTOFFS, OBSERVED, POSITIVE_MONTHS

OWN_MEAN = "sum(CASE WHEN back IN (1, 2, 3) THEN units ELSE 0 END) / 3"


def growth_by(group_key: str) -> str:
    """Return SQL for pool growth per anchor and ``group_key``, reading from a table named ``panel``."""
    return f"""
        SELECT anchor, {group_key}, {POOL_CURRENT} AS current_units, {POOL_BASE} AS base, {POOL_GROWTH} AS growth
        FROM panel WHERE role = 'pool' GROUP BY ALL
    """


def first_month_estimates(closing_predicate: str = "true") -> str:
    """Return SQL for each listed supplier's cutoff-month estimates, using rows that match ``closing_predicate``."""
    return f"""
        WITH known AS (
            SELECT *, date_diff('month', period, anchor) / 3 AS back
            FROM ({OBSERVED}), (SELECT DISTINCT cutoff AS anchor FROM ({CUTOFFS}))
            WHERE date_diff('month', period, anchor) BETWEEN 0 AND 9 AND {closing_predicate}),
        pool AS (
            SELECT anchor, supplier_id FROM known WHERE cutoff IS NULL AND units > 0 AND back IN (0, 1, 2, 3)
            GROUP BY ALL HAVING count(DISTINCT back) = 4),
        panel AS (
            SELECT anchor, product_id, back, 'pool' AS role, sum(units) AS units
            FROM known JOIN pool USING (anchor, supplier_id) GROUP BY ALL HAVING sum(units) > 0),
        own AS (
            SELECT anchor, supplier_id, product_id, {OWN_MEAN} AS own_mean
            FROM (SELECT anchor, supplier_id, product_id, back, sum(units) AS units FROM known
                  WHERE cutoff = anchor GROUP BY ALL HAVING sum(units) > 0)
            GROUP BY ALL)
        SELECT supplier_id, product_id, anchor AS period, own_mean, coalesce(own_mean * (1 + growth), 0) AS estimate,
               (SELECT count(*) FROM pool WHERE pool.anchor = own.anchor) AS n_pool_suppliers
        FROM own LEFT JOIN ({growth_by("product_id")}) USING (anchor, product_id)
    """


# The next two queries read from a table named ``panel``.
ESTIMATES_OF_PANEL = f"""
    SELECT anchor, supplier_id, product_id, role, own_mean,
           coalesce(own_mean * (1 + p.growth), 0) AS product_growth_est,
           coalesce(own_mean * (1 + c.growth), 0) AS category_growth_est,
           coalesce(own_mean * (1 + m.growth), 0) AS maker_growth_est
    FROM (SELECT anchor, supplier_id, product_id, role, category, maker_id, {OWN_MEAN} AS own_mean
          FROM panel GROUP BY ALL)
    LEFT JOIN ({growth_by("product_id")}) p USING (anchor, product_id)
    LEFT JOIN ({growth_by("category")}) c USING (anchor, category)
    LEFT JOIN ({growth_by("maker_id")}) m USING (anchor, maker_id)
"""

CLIPPED_GROWTH_OF_PANEL = f"""
    WITH regions AS ({growth_by("region_id")}),
    sorted AS (SELECT anchor, list(growth ORDER BY growth) AS ascending, count(*) AS n FROM regions GROUP BY ALL)
    SELECT anchor, region_id, growth, ascending[1 + ceil((n - 1) / 10)::INT] AS low,
           ascending[1 + floor(9 * (n - 1) / 10)::INT] AS high, least(greatest(growth, low), high) AS clipped_growth
    FROM regions JOIN sorted USING (anchor)
"""

_GROWTH_BY_LEVEL = " UNION ALL ".join(
    f"SELECT anchor, '{level}' AS level, {key}::VARCHAR AS level_key, current_units, base, growth"
    f" FROM ({growth_by(key)})"
    for level, key in (
        ("product", "product_id"),
        ("category", "category"),
        ("maker", "maker_id"),
    )
)

PANEL_GROWTH = f"WITH panel AS ({panel()}) {_GROWTH_BY_LEVEL}"

GROWTH_ESTIMATES = f"WITH panel AS ({panel()}) {ESTIMATES_OF_PANEL}"

CLIPPED_REGION_GROWTH = (
    f"WITH panel AS ({panel(regional=True)}) SELECT * FROM ({CLIPPED_GROWTH_OF_PANEL})"
)

REGIONAL_ESTIMATES = f"""
    WITH panel AS ({panel(regional=True)})
    SELECT anchor, supplier_id, region_id, product_id, own_mean,
           coalesce(own_mean * (1 + r.clipped_growth), 0) AS region_growth_est,
           coalesce(own_mean * (1 + p.growth), 0) AS product_growth_est
    FROM (SELECT anchor, supplier_id, region_id, product_id, {OWN_MEAN} AS own_mean
          FROM panel WHERE role = 'missing' GROUP BY ALL)
    LEFT JOIN ({CLIPPED_GROWTH_OF_PANEL}) r USING (anchor, region_id)
    LEFT JOIN ({growth_by("product_id")}) p USING (anchor, product_id)
"""

FIRST_MONTH_ESTIMATES = (
    f"SELECT * EXCLUDE (n_pool_suppliers) FROM ({first_month_estimates()})"
)

_BEFORE_CLOSING = (
    "epoch_us(received_at) < epoch_us(anchor + INTERVAL 1 MONTH + INTERVAL 20 DAY)"
)

ESTIMATE_REVISIONS = f"""
    SELECT supplier_id, product_id, period, e.estimate AS early_estimate, f.estimate AS final_estimate
    FROM ({first_month_estimates(_BEFORE_CLOSING)}) e
    FULL JOIN ({first_month_estimates()}) f USING (supplier_id, product_id, period)
"""

# Each CTE appends one quarter's estimates to the monthly values from the previous CTE.
_GAP_STEPS = ", ".join(
    f"""known_{step + 1} AS MATERIALIZED (
        SELECT * FROM known_{step} UNION ALL
        SELECT supplier_id, product_id, anchor, cutoff, coalesce(own_mean * (1 + growth), 0), own_mean
        FROM (SELECT anchor, supplier_id, product_id, cutoff, {OWN_MEAN} AS own_mean
              FROM (SELECT *, (DATE '2016-03-01' + INTERVAL {3 * step} MONTH)::DATE AS anchor,
                           date_diff('month', period, anchor) / 3 AS back FROM known_{step})
              WHERE cutoff <= anchor GROUP BY ALL)
        LEFT JOIN product_growth USING (anchor, product_id) WHERE own_mean > 0)"""
    for step in range(9)
)

GAP_ESTIMATES = f"""
    WITH panel AS ({panel()}), product_growth AS MATERIALIZED ({growth_by("product_id")}),
    known_0 AS (SELECT *, NULL::DOUBLE AS own_mean FROM ({POSITIVE_MONTHS}) WHERE cutoff IS NOT NULL), {_GAP_STEPS}
    SELECT period, supplier_id, product_id,
           (SELECT count(*) FROM ({QUARTERS}) WHERE anchor BETWEEN cutoff AND period)::INT AS gap_step,
           own_mean, units AS estimate
    FROM known_9 WHERE own_mean IS NOT NULL
"""
