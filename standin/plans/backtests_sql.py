"""DuckDB reference queries for the model-free backtests, over views named after the input tables."""

from standin.plans.evaluation_sql import (
    ACTUALS,
    baseline_totals,
    scores,
    within_tolerance,
)
from standin.plans.growth_sql import GROWTH_ESTIMATES
from standin.plans.panel_sql import QUARTERS, SUPPLIER_ROSTER
from standin.plans.preparation_sql import CUTOFFS, USABLE

_PERIODS = f"SELECT anchor AS period FROM ({QUARTERS})"

_ALL_ESTIMATORS = f"""
    SELECT period, product_id, estimator, coalesce(y, 0) AS y, coalesce(p, 0) AS p
    FROM (SELECT * RENAME (y_baseline AS baseline)
          FROM (SELECT * RENAME (anchor AS period) FROM ({GROWTH_ESTIMATES}))
          FULL JOIN (SELECT * FROM ({ACTUALS}) JOIN ({_PERIODS}) USING (period)) USING (period, supplier_id, product_id)
          FULL JOIN ({baseline_totals(_PERIODS)}) USING (period, supplier_id, product_id)
          JOIN ({CUTOFFS}) USING (supplier_id)
          WHERE date_diff('month', cutoff, period) BETWEEN 0 AND 2)
    UNPIVOT INCLUDE NULLS
        (p FOR estimator IN (own_mean, product_growth_est, category_growth_est, maker_growth_est, baseline))
"""

FORMULA_SCORES = scores(_ALL_ESTIMATORS, "period, estimator", slack=1e-9)

LEAVE_ONE_OUT_SCORES = f"""
    WITH pooled AS MATERIALIZED (
        SELECT anchor, supplier_id, product_id, date_diff('month', period, anchor) AS back, sum(units) AS units
        FROM ({USABLE}) JOIN ({SUPPLIER_ROSTER}) USING (supplier_id)
        WHERE role = 'pool' AND date_diff('month', period, anchor) BETWEEN 0 AND 9 GROUP BY ALL),
    own AS MATERIALIZED (
        SELECT anchor, supplier_id, product_id, coalesce(sum(units) FILTER (back = 0), 0) AS y,
               coalesce(sum(units) FILTER (back IN (3, 6, 9) AND units > 0), 0) / 3 AS own_mean
        FROM pooled GROUP BY ALL HAVING bool_or(back = 0 OR units > 0)),
    others AS (
        SELECT anchor, supplier_id, product_id, coalesce(sum(units) FILTER (back = 0), 0) AS now,
               coalesce(sum(units) FILTER (back IN (3, 6, 9)), 0) / 3 AS base
        FROM (SELECT anchor, own.supplier_id, product_id, back, sum(units) AS units
              FROM own JOIN pooled USING (anchor, product_id) WHERE pooled.supplier_id <> own.supplier_id
              GROUP BY ALL HAVING sum(units) > 0)
        GROUP BY ALL)
    SELECT anchor AS period, supplier_id, count(*) AS n_rows, sum(y) AS total_market, sum(p) AS total_estimate,
           avg((y - p) * (y - p)) AS mse,
           coalesce(sum(y) FILTER ({within_tolerance("p", 1e-9)}), 0) / nullif(sum(y), 0) AS within_share,
           coalesce(sum(p) FILTER (y = 0), 0) / nullif(sum(p), 0) AS false_positive_share,
           coalesce(sum(y) FILTER (p = 0), 0) / nullif(sum(y), 0) AS missed_share,
           avg((y - own_mean) * (y - own_mean)) AS own_mean_mse
    FROM (SELECT *, coalesce(own_mean * (1 + (now - base) / CASE WHEN base = 0 THEN 0.1 ELSE base END), 0) AS p
          FROM own LEFT JOIN others USING (anchor, supplier_id, product_id))
    GROUP BY anchor, supplier_id
"""
