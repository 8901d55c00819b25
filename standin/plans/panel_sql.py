"""Expected output of the panel jobs, as DuckDB SQL over views named after the input tables."""

from standin.plans.preparation_sql import (
    CUTOFFS,
    OBSERVED,
    PRICES,
    month_range_sql,
    with_attributes,
)

QUARTERS = month_range_sql("2016-03", "2018-03", 3)
NO_FEEDBACK = f"SELECT supplier_id, product_id, period, units FROM ({OBSERVED}) LIMIT 0"


def roster(anchors_sql: str = QUARTERS, step: int = 3) -> str:
    """Build a query for the role of every known supplier at each anchor period."""
    return f"""
        WITH seen AS ({OBSERVED}), anchors AS ({anchors_sql}),
        known AS (SELECT supplier_id FROM seen UNION SELECT supplier_id FROM supplier_cutoffs),
        counted AS (
            SELECT anchor, supplier_id, count(DISTINCT period) AS n FROM seen, anchors
            WHERE units > 0 AND date_diff('month', period, anchor) IN (0, {step}, {2 * step}, {3 * step})
            GROUP BY ALL)
        SELECT anchor, supplier_id, coalesce(n, 0)::INT AS active_periods,
               CASE WHEN cutoff <= anchor THEN 'missing' WHEN coalesce(n, 0) < 4 THEN 'dropped'
                    WHEN cutoff IS NOT NULL THEN 'kept' ELSE 'pool' END AS role
        FROM (SELECT * FROM known, anchors)
        LEFT JOIN counted USING (anchor, supplier_id) LEFT JOIN ({CUTOFFS}) USING (supplier_id)
    """


def panel(
    anchors_sql: str = QUARTERS,
    step: int = 3,
    regional: bool = False,
    feedback: str = NO_FEEDBACK,
    depth: int = 3,
) -> str:
    """Build a query for positive monthly totals per anchor; ``back`` is the lag from the anchor in steps."""
    return with_attributes(f"""
        SELECT anchor, CASE WHEN role = 'pool' THEN -1 ELSE s.supplier_id END AS supplier_id, product_id,
               {"coalesce(s.region_id, 0)" if regional else "0"} AS region_id, period, role,
               date_diff('month', period, anchor) / {step} AS back, sum(s.units) AS units
        FROM (({OBSERVED}) UNION ALL BY NAME ({feedback})) s JOIN ({roster(anchors_sql, step)}) USING (supplier_id)
        WHERE role <> 'dropped' AND date_diff('month', period, anchor) BETWEEN 0 AND {depth * step}
        GROUP BY ALL HAVING sum(s.units) > 0
    """)


SUPPLIER_ROSTER = roster()

ANCHOR_PANEL = f"SELECT anchor, supplier_id, product_id, period, role, maker_id, category, units FROM ({panel()})"

CONSTANT_SUPPLIERS = f"""
    WITH sold AS (
        SELECT supplier_id, cutoff, period, sum(units) AS units FROM ({OBSERVED}) WHERE units > 0 GROUP BY ALL)
    SELECT periodicity, anchor, supplier_id, min(units) AS min_units, cutoff IS NULL AS in_growth_panel
    FROM sold, ({month_range_sql("2015-04", "2018-03")}), (VALUES ('M', 1), ('Q', 3)) steps(periodicity, step)
    WHERE date_diff('month', period, anchor) IN (0, step, 2 * step, 3 * step)
    GROUP BY ALL HAVING count(*) = 4
"""

REPORTING_GAPS = f"""
    WITH sold AS (
        SELECT supplier_id, period, sum(units) AS units FROM ({OBSERVED})
        WHERE units > 0 AND period <= DATE '2018-03-01' GROUP BY ALL),
    resumed AS (
        SELECT *, coalesce((SELECT min(period) FROM sold later
                            WHERE later.supplier_id = sold.supplier_id AND later.period > sold.period),
                           DATE '2018-04-01') AS next_sale
        FROM sold)
    SELECT supplier_id, (period + INTERVAL 1 MONTH)::DATE AS gap_start, (next_sale - INTERVAL 1 MONTH)::DATE AS gap_end,
           (date_diff('month', period, next_sale) - 1)::INT AS gap_months,
           next_sale = DATE '2018-04-01' AS is_open, units AS units_before
    FROM resumed WHERE date_diff('month', period, next_sale) > 1
"""

POOLED_HISTORY = f"""
    SELECT CASE WHEN role = 'pool' THEN -1 ELSE s.supplier_id END AS supplier_id, product_id, period,
           sum(units) AS units
    FROM ({OBSERVED}) s JOIN ({roster(month_range_sql("2017-06", "2017-06"))}) USING (supplier_id)
    WHERE role <> 'dropped' GROUP BY ALL
"""

SERIES_LABELS = f"""
    WITH series AS (
        SELECT anchor, supplier_id, product_id, role, coalesce(sum(units) FILTER (back = 0), 0) AS y,
               bool_or(back IN (1, 2, 3)) AS has_history
        FROM ({panel()}) GROUP BY ALL)
    SELECT s.* REPLACE (CASE WHEN role <> 'missing' THEN y END AS y), coalesce(price, 0) AS price
    FROM series s LEFT JOIN ({PRICES}) p ON p.product_id = s.product_id AND p.period = s.anchor
"""

POOL_COVERAGE = f"""
    SELECT anchor, category, sum(units) AS all_units, count(DISTINCT s.supplier_id) AS n_suppliers,
           coalesce(sum(units) FILTER (role = 'pool'), 0) AS pool_units,
           count(DISTINCT s.supplier_id) FILTER (role = 'pool') AS n_pool_suppliers,
           pool_units / all_units AS pool_share
    FROM ({with_attributes(OBSERVED)}) s JOIN ({roster()}) r ON r.supplier_id = s.supplier_id AND anchor = period
    WHERE units > 0 GROUP BY anchor, category
"""

EXACT_PANEL_BREADTH = f"""
    SELECT anchor, category, count(*) AS n_rows, count(DISTINCT supplier_id) AS n_suppliers,
           count(DISTINCT product_id) AS n_products, count(DISTINCT (supplier_id, product_id)) AS n_series
    FROM ({with_attributes(OBSERVED)}), ({QUARTERS})
    WHERE units > 0 AND date_diff('month', period, anchor) BETWEEN 0 AND 9
    GROUP BY GROUPING SETS ((anchor, category), (anchor))
"""
