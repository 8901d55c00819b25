"""DuckDB reference queries for the stored-estimate jobs, over views named after the input tables."""

from standin.plans.preparation_sql import (
    CUTOFFS,
    OBSERVED,
    PRICES,
    USABLE,
    with_attributes,
)

RUN_TOTALS = """
    SELECT scenario, period_start AS period, supplier_id, product_id, run_no,
           sum(CASE WHEN isfinite(units) AND units > 0 THEN units ELSE 0 END) AS y_pred
    FROM scenario_estimates GROUP BY ALL
"""

CURRENT_ESTIMATES = f"SELECT * FROM ({RUN_TOTALS}) QUALIFY run_no = max(run_no) OVER (PARTITION BY scenario, period)"

FEEDBACK_ESTIMATES = f"""
    SELECT supplier_id, product_id, period, y_pred AS units
    FROM ({CURRENT_ESTIMATES}) JOIN ({CUTOFFS}) USING (supplier_id) WHERE scenario = 'desk_a' AND cutoff <= period
"""

COMPLETED_SALES = f"""
    SELECT supplier_id, product_id, period, sum(units) AS units, false AS is_imputed FROM ({OBSERVED}) GROUP BY ALL
    UNION ALL SELECT *, true FROM ({FEEDBACK_ESTIMATES})
"""

MARKET_TOTALS = f"""
    SELECT period, category, coalesce(sum(units) FILTER (NOT is_imputed), 0) AS reported_units,
           coalesce(sum(units) FILTER (is_imputed), 0) AS imputed_units,
           sum(units * coalesce(price, 0)) AS market_value,
           imputed_units / nullif(reported_units + imputed_units, 0) AS imputed_share
    FROM ({with_attributes(COMPLETED_SALES)}) LEFT JOIN ({PRICES}) USING (product_id, period)
    GROUP BY GROUPING SETS ((period, category), (period))
"""

ESTIMATES_AFTER_ACTUALS = f"""
    WITH estimates AS ({FEEDBACK_ESTIMATES}),
    actuals AS (
        SELECT supplier_id, product_id, period, sum(units) AS units FROM ({USABLE})
        WHERE period >= cutoff AND epoch_us(received_at) < epoch_us(TIMESTAMP '2018-01-15') GROUP BY ALL)
    SELECT a.*, false AS is_imputed, e.units AS replaced_estimate
    FROM actuals a LEFT JOIN estimates e USING (supplier_id, product_id, period)
    UNION ALL SELECT *, true, NULL FROM estimates ANTI JOIN actuals USING (supplier_id, period)
"""
