"""DuckDB reference queries for the evaluation jobs, over views named after the input tables."""

from standin.plans.estimates_sql import CURRENT_ESTIMATES, RUN_TOTALS
from standin.plans.features_sql import scoring_rows
from standin.plans.preparation_sql import CUTOFFS, USABLE

METRICS = "total_diff, mse, within_share, within_share_product, false_positive_share, missed_share"
_PERIOD_LABEL = "year(period) || 'M' || month(period) AS period_label"


def within_tolerance(estimate_col: str, slack: float = 0.0) -> str:
    return f"{estimate_col} BETWEEN 0.8::DOUBLE * y - {slack:e} AND 1.2::DOUBLE * y + {slack:e}"


def baseline_totals(periods_sql: str) -> str:
    """Build a query for the baseline totals in the periods selected by ``periods_sql``."""
    return f"""
        SELECT period, supplier_id, product_id, sum(units) AS y_baseline
        FROM baseline_estimates
        JOIN ({periods_sql}) ON file_name = printf('baseline_%04d_M%02d.txt', year(period), month(period))
        WHERE isfinite(units) AND product_id IS NOT NULL AND supplier_id IS NOT NULL GROUP BY ALL
    """


ACTUALS = f"SELECT period, supplier_id, product_id, sum(units) AS y FROM ({USABLE}) GROUP BY ALL"


def aligned_query(estimates_sql: str) -> str:
    return f"""
        WITH estimates AS ({estimates_sql}), cases AS (SELECT DISTINCT scenario, period, run_no FROM estimates)
        SELECT scenario, period, run_no, cutoff, supplier_id, product_id,
               coalesce(y, 0) AS y, coalesce(y_pred, 0) AS y_pred, coalesce(y_baseline, 0) AS y_baseline
        FROM estimates
        FULL JOIN (SELECT * FROM ({ACTUALS}) JOIN cases USING (period))
            USING (scenario, period, run_no, supplier_id, product_id)
        FULL JOIN (SELECT * FROM ({baseline_totals("SELECT DISTINCT period FROM cases")}) JOIN cases USING (period))
            USING (scenario, period, run_no, supplier_id, product_id)
        JOIN ({CUTOFFS}) USING (supplier_id) WHERE cutoff <= period
    """


def scores(source_sql: str, keys: str, slack: float = 0.0) -> str:
    """Build a query for the error metrics of estimates ``p`` against actuals ``y``, grouped by ``keys``."""
    within_share_sql = f"coalesce(sum(y) FILTER ({within_tolerance('p', slack)}), 0) / nullif(sum(y), 0)"
    return f"""
        WITH compared AS ({source_sql})
        SELECT {keys}, n_rows, total_market, {METRICS}
        FROM (SELECT {keys}, count(*) AS n_rows, sum(y) AS total_market,
                     abs(sum(p) / nullif(sum(y), 0) - 1) AS total_diff, avg((y - p) * (y - p)) AS mse,
                     {within_share_sql} AS within_share,
                     coalesce(sum(p) FILTER (y = 0), 0) / nullif(sum(p), 0) AS false_positive_share,
                     coalesce(sum(y) FILTER (p = 0), 0) / nullif(sum(y), 0) AS missed_share
              FROM compared GROUP BY ALL)
        JOIN (SELECT {keys}, {within_share_sql} AS within_share_product
              FROM (SELECT {keys}, product_id, sum(y) AS y, sum(p) AS p FROM compared GROUP BY ALL) GROUP BY ALL)
        USING ({keys})
    """


ALIGNED_ESTIMATES = (
    f"SELECT * EXCLUDE (run_no, cutoff) FROM ({aligned_query(CURRENT_ESTIMATES)})"
)

BOTH_ESTIMATORS = f"""
    SELECT *, CASE estimator WHEN 'model' THEN y_pred ELSE y_baseline END AS p
    FROM ({ALIGNED_ESTIMATES}), (VALUES ('model'), ('baseline')) estimators(estimator)
"""

SCENARIO_SCORES = f"""
    SELECT scenario, period, estimator, {_PERIOD_LABEL}, n_rows, total_market, {METRICS}
    FROM ({scores(BOTH_ESTIMATORS, "scenario, period, estimator")})
"""

SUPPLIER_SCORES = scores(BOTH_ESTIMATORS, "scenario, period, supplier_id, estimator")

ALIGNED_TO_PRODUCT_BASELINE = f"""
    WITH estimates AS ({CURRENT_ESTIMATES}), cases AS (SELECT DISTINCT scenario, period FROM estimates),
    series AS (
        SELECT * FROM estimates
        FULL JOIN (SELECT * FROM ({ACTUALS}) JOIN cases USING (period)) USING (scenario, period, supplier_id, product_id)
        JOIN ({CUTOFFS}) USING (supplier_id) WHERE cutoff <= period),
    products AS (
        SELECT scenario, period, product_id, sum(y_baseline) AS y_baseline
        FROM ({baseline_totals("SELECT DISTINCT period FROM cases")}) JOIN cases USING (period) GROUP BY ALL)
    SELECT scenario, period, supplier_id, product_id,
           coalesce(y, 0) AS y, coalesce(y_pred, 0) AS y_pred, coalesce(y_baseline, 0) AS y_baseline
    FROM series FULL JOIN products USING (scenario, period, product_id)
"""

_BOTH_GRAINS = f"""
    WITH series AS ({ALIGNED_TO_PRODUCT_BASELINE})
    SELECT *, CASE estimator WHEN 'model' THEN y_pred ELSE y_baseline END AS p
    FROM (SELECT scenario, period, 'series' AS grain, product_id, y, y_pred, y_baseline FROM series
          UNION ALL
          SELECT scenario, period, 'product', product_id, sum(y), sum(y_pred), any_value(y_baseline)
          FROM series GROUP BY scenario, period, product_id),
         (VALUES ('model'), ('baseline')) estimators(estimator)
"""

PRODUCT_BASELINE_SCORES = scores(_BOTH_GRAINS, "scenario, period, grain, estimator")

PRODUCT_COMPARISON = f"""
    SELECT *, {within_tolerance("y_pred")} AS model_within, {within_tolerance("y_baseline")} AS baseline_within
    FROM (SELECT scenario, period, product_id, count(*) AS n_suppliers, sum(y) AS y, sum(y_pred) AS y_pred,
                 sum(y_baseline) AS y_baseline FROM ({ALIGNED_ESTIMATES}) GROUP BY ALL)
"""

_FLAGS = ", ".join(
    f"""({within_tolerance(estimate_col)})::INT AS {name}_within,
        CASE WHEN y = 0 AND {estimate_col} <> 0 THEN 1 WHEN y <> 0 AND {estimate_col} = 0 THEN 0 END AS {name}_false_positive,
        CASE WHEN y = 0 AND {estimate_col} <> 0 THEN 0 WHEN y <> 0 AND {estimate_col} = 0 THEN 1 END AS {name}_missed"""
    for name, estimate_col in (("model", "y_pred"), ("baseline", "y_baseline"))
)

ERROR_DETAIL = f"""
    SELECT * FROM (SELECT *, {_FLAGS} FROM ({ALIGNED_ESTIMATES}))
    LEFT JOIN ({scoring_rows("SELECT DISTINCT period_start AS anchor FROM scenario_estimates")})
    USING (period, supplier_id, product_id)
"""

RUN_SCORECARD = f"""
    SELECT scenario, period, min(run_no) OVER runs AS first_run_no, run_no, n_rows, total_market, {METRICS}
    FROM ({scores(f"SELECT *, y_pred AS p FROM ({aligned_query(RUN_TOTALS)})", "scenario, period, run_no")})
    WINDOW runs AS (PARTITION BY scenario, period) QUALIFY run_no = max(run_no) OVER runs
"""

SCENARIO_COMPARISON = f"""
    WITH measured AS (
        SELECT *, list_position(['desk_a', 'desk_b', 'agency 3m'], scenario) AS place
        FROM ({SCENARIO_SCORES}) UNPIVOT INCLUDE NULLS (amount FOR metric IN ({METRICS})))
    SELECT period, metric, period_label,
           first(total_market ORDER BY place) FILTER (estimator = 'baseline') AS total_market,
           first(amount ORDER BY place) FILTER (estimator = 'baseline') AS baseline,
           max(amount) FILTER (estimator = 'model' AND place = 1) AS desk_a,
           max(amount) FILTER (estimator = 'model' AND place = 2) AS desk_b,
           max(amount) FILTER (estimator = 'model' AND place = 3) AS agency_3m
    FROM measured WHERE place > 0 GROUP BY ALL
"""

FIT_REPORTS = f"""
    SELECT run_no, scenario, period, {_PERIOD_LABEL}, count(*) AS n_rows, avg((y - y_pred) * (y - y_pred)) AS mse,
           CASE WHEN count(DISTINCT y) > 1 THEN 1 - var_pop(y - y_pred) / var_pop(y) END AS explained_variance
    FROM (SELECT * REPLACE (coalesce(y, 0) AS y)
          FROM ({RUN_TOTALS}) LEFT JOIN ({ACTUALS}) USING (period, supplier_id, product_id))
    GROUP BY ALL
"""

_ACCURACY = ", ".join(
    f"""avg((y - {estimate_col}) * (y - {estimate_col})) AS {name}_mse,
        coalesce(sum(y) FILTER ({within_tolerance(estimate_col)}), 0) / nullif(sum(y), 0) AS {name}_within_share"""
    for name, estimate_col in (("model", "y_pred"), ("baseline", "y_baseline"))
)

ACCURACY_BY_GAP_LENGTH = f"""
    SELECT scenario, date_diff('month', cutoff, period)::INT AS months_missing,
           count(DISTINCT supplier_id) AS n_suppliers, count(*) AS n_rows, sum(y) AS total_market, {_ACCURACY}
    FROM ({aligned_query(CURRENT_ESTIMATES)}) GROUP BY ALL
"""

LARGEST_ERRORS = f"""
    SELECT scenario, period, supplier_id,
           (row_number() OVER (PARTITION BY scenario, period, supplier_id ORDER BY abs_error DESC, product_id))::INT
               AS error_rank,
           product_id, y, y_pred, abs_error,
           abs_error / sum(abs_error) OVER (PARTITION BY scenario, period, supplier_id) AS error_share
    FROM (SELECT *, abs(y - y_pred) AS abs_error FROM ({ALIGNED_ESTIMATES}))
    WHERE abs_error > 0 QUALIFY error_rank <= 5
"""

UNREACHABLE_VOLUME = f"""
    WITH sums AS (SELECT * FROM ({ACTUALS}) WHERE y > 0),
    products AS (
        SELECT *, NOT EXISTS (SELECT 1 FROM sums old
                              WHERE old.supplier_id = sums.supplier_id AND old.product_id = sums.product_id
                                AND date_diff('month', old.period, sums.period) BETWEEN 1 AND 9) AS is_new
        FROM sums)
    SELECT supplier_id, period, count(y) AS n_products, coalesce(sum(y), 0) AS true_units,
           count(y) FILTER (is_new) AS n_new_products, coalesce(sum(y) FILTER (is_new), 0) AS new_units,
           new_units / nullif(true_units, 0) AS new_share
    FROM (SELECT supplier_id, cutoff AS period FROM ({CUTOFFS})) LEFT JOIN products USING (supplier_id, period)
    GROUP BY supplier_id, period
"""
