"""DuckDB reference queries for the feature jobs, run against views named after the input tables."""

from standin.plans.estimates_sql import FEEDBACK_ESTIMATES
from standin.plans.growth_sql import (
    CLIPPED_GROWTH_OF_PANEL,
    ESTIMATES_OF_PANEL,
    OWN_MEAN,
    growth_by,
)
from standin.plans.history_sql import LEVEL_KEYS, lags, statistics
from standin.plans.panel_sql import NO_FEEDBACK, panel
from standin.plans.preparation_sql import (
    CUTOFFS,
    OBSERVED,
    PRICES,
    month_range_sql,
    with_attributes,
    with_groups,
)

DICTIONARY = f"""
    SELECT category, row_number() OVER (ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT category FROM ({with_attributes(OBSERVED)}) WHERE period <= DATE '2017-03-01')
"""

_CATEGORY_CODE = (
    "coalesce(code, (SELECT count(*) FROM dictionary))::INT AS category_code"
)
_ANCHOR_PRICES = f"SELECT product_id, period AS anchor, price FROM ({PRICES})"
_SERIES = f"""
    SELECT anchor, supplier_id, region_id, product_id, role, maker_id, category, launch_month, launch_year,
           {OWN_MEAN} AS own_mean, coalesce(sum(units) FILTER (back = 0), 0) AS y
    FROM panel GROUP BY ALL
"""


def features(anchors_sql: str, step: int = 3, feedback: str = NO_FEEDBACK) -> str:
    """Return SQL for the standard features and label of every series, regardless of role."""
    history_joins = " ".join(f"""JOIN (SELECT anchor, {keys},
                         [diff_mean, mean, median, min, max, std, active, lag1, lag2, lag3] AS {level}_history
                  FROM (SELECT *, {statistics()} FROM (SELECT anchor, {keys}, {lags()} FROM panel GROUP BY ALL)))
            USING (anchor, {keys})""" for level, keys in LEVEL_KEYS.items())
    return f"""
        WITH panel AS MATERIALIZED ({panel(anchors_sql, step, feedback=feedback)}), dictionary AS ({DICTIONARY})
        SELECT anchor AS period, supplier_id, product_id, role, maker_id, {_CATEGORY_CODE}, launch_month, launch_year,
               {", ".join(f"{level}_history" for level in LEVEL_KEYS)},
               product_growth_est, category_growth_est, maker_growth_est, coalesce(price, 0) AS price, y
        FROM ({_SERIES}) {history_joins}
        JOIN ({ESTIMATES_OF_PANEL}) USING (anchor, supplier_id, product_id, role)
        LEFT JOIN dictionary USING (category) LEFT JOIN ({_ANCHOR_PRICES}) USING (anchor, product_id)
    """


def training_rows(anchors_sql: str, step: int = 3) -> str:
    return f"SELECT * EXCLUDE (role) FROM ({features(anchors_sql, step)}) WHERE role = 'kept'"


def scoring_rows(anchors_sql: str, feedback: str = NO_FEEDBACK) -> str:
    return f"SELECT * EXCLUDE (role, y) FROM ({features(anchors_sql, feedback=feedback)}) WHERE role = 'missing'"


def features_excluding(supplier_ids: str) -> str:
    """Return SQL for a subset of training and scoring features, computing growth without ``supplier_ids``."""
    anchors_sql = month_range_sql("2016-09", "2017-06", 3)
    return f"""
        WITH remaining AS MATERIALIZED (SELECT * FROM unit_reports WHERE supplier_id NOT IN ({supplier_ids}))
        SELECT period, supplier_id, product_id, role,
               series_history[2] AS series_mean, product_history[2] AS product_mean,
               e.product_growth_est, e.category_growth_est, e.maker_growth_est,
               CASE WHEN role = 'kept' THEN y END AS y
        FROM ({features(anchors_sql)})
        JOIN (WITH unit_reports AS (SELECT * FROM remaining), panel AS ({panel(anchors_sql)})
              SELECT * RENAME (anchor AS period) FROM ({ESTIMATES_OF_PANEL})) e
        USING (period, supplier_id, product_id, role)
        WHERE role = CASE WHEN period = DATE '2017-06-01' THEN 'missing' ELSE 'kept' END
    """


CODED_PRODUCTS = f"""
    WITH dictionary AS ({DICTIONARY})
    SELECT DISTINCT product_id, category, {_CATEGORY_CODE}, code IS NULL AS is_unseen
    FROM ({with_attributes(OBSERVED)}) LEFT JOIN dictionary USING (category)
"""

TRAINING_FEATURES = training_rows(month_range_sql("2016-09", "2017-03", 3))

SCORING_FEATURES = scoring_rows(month_range_sql("2017-06", "2017-06"))

_HISTORY_NAMES = "diff_mean mean median min max std active lag1 lag2 lag3".split()
_PREDICTOR_VALUES = ", ".join(
    [
        f"{name}::DOUBLE AS {name}"
        for name in "maker_id category_code launch_month launch_year price".split()
    ]
    + [f"{level}_growth_est" for level in ("product", "category", "maker")]
    + [
        f"{level}_history[{n}] AS {level}_{name}"
        for level in LEVEL_KEYS
        for n, name in enumerate(_HISTORY_NAMES, 1)
    ]
)

PREDICTOR_DRIFT = f"""
    WITH cells AS MATERIALIZED (
        UNPIVOT (SELECT true AS is_training, {_PREDICTOR_VALUES} FROM ({TRAINING_FEATURES})
                 UNION ALL SELECT false, {_PREDICTOR_VALUES} FROM ({SCORING_FEATURES}))
        ON COLUMNS(* EXCLUDE (is_training)) INTO NAME feature VALUE exact),
    placed AS (
        SELECT *, min(v) FILTER (is_training) OVER whole AS lowest, max(v) FILTER (is_training) OVER whole AS highest,
               abs(count(*) FILTER (is_training) OVER below / count(*) FILTER (is_training) OVER whole
                   - count(*) FILTER (NOT is_training) OVER below / count(*) FILTER (NOT is_training) OVER whole) AS gap
        FROM (SELECT *, round(exact, 6) AS v FROM cells)
        WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY v))
    SELECT feature, count(*) FILTER (is_training) AS n_train, count(*) FILTER (NOT is_training) AS n_score,
           avg(exact) FILTER (is_training) AS train_mean, avg(exact) FILTER (NOT is_training) AS score_mean,
           avg((v < lowest)::INT) FILTER (NOT is_training) AS below_share,
           avg((v > highest)::INT) FILTER (NOT is_training) AS above_share, max(gap) AS distance
    FROM placed GROUP BY feature HAVING n_train > 0 AND n_score > 0
"""

MONTHLY_TRAINING_FEATURES = training_rows(month_range_sql("2015-07", "2018-03"), step=1)

REFRESHED_FEATURES = f"""
    WITH early AS (SELECT * FROM unit_reports WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2017-04-21'))
    SELECT period, supplier_id, product_id, series_history[2] AS series_mean, product_history[2] AS product_mean,
           product_growth_est, price, y
    FROM ((WITH unit_reports AS (SELECT * FROM early) {training_rows(month_range_sql("2016-09", "2016-12", 3))})
          UNION ALL ({training_rows(month_range_sql("2017-03", "2017-03"))}))
"""

_FEEDBACK = f"SELECT * FROM ({FEEDBACK_ESTIMATES}) WHERE period < DATE '2017-12-01'"

COMBINED_TRAINING_FEATURES = f"""
    SELECT * FROM ({features(month_range_sql("2017-06", "2017-12", 3), feedback=_FEEDBACK)})
    WHERE NOT (role = 'missing' AND period = DATE '2017-12-01')
"""

MISSING_TRAINING_FEATURES = f"""
    SELECT * EXCLUDE (role) FROM ({features(month_range_sql("2017-06", "2017-12", 3), feedback=FEEDBACK_ESTIMATES)})
    WHERE role = 'missing'
"""

FEEDBACK_SCORING_FEATURES = f"""
    SELECT period, supplier_id, product_id, coalesce(n, 0)::INT AS imputed_lags,
           * EXCLUDE (period, supplier_id, product_id, n)
    FROM ({scoring_rows(month_range_sql("2017-12", "2017-12"), _FEEDBACK)})
    LEFT JOIN (SELECT supplier_id, product_id, count(*) AS n FROM ({_FEEDBACK})
               WHERE units > 0 AND date_diff('month', period, DATE '2017-12-01') IN (3, 6, 9) GROUP BY ALL)
    USING (supplier_id, product_id)
"""

CLUSTER_RECIPE_FEATURES = f"""
    WITH panel AS MATERIALIZED ({with_groups(panel(month_range_sql("2017-12", "2017-12"), feedback=_FEEDBACK))})
    SELECT period, supplier_id, product_id, series_history[8] AS series_lag1, product_group_mean,
           coalesce(own_mean * (1 + growth), 0) AS category_group_growth_est
    FROM ({FEEDBACK_SCORING_FEATURES}) JOIN ({with_groups(_SERIES)}) USING (supplier_id, product_id)
    JOIN (SELECT product_group, {OWN_MEAN} AS product_group_mean FROM panel GROUP BY ALL) USING (product_group)
    LEFT JOIN ({growth_by("category_group")}) USING (category_group)
"""

_REGIONAL_LEVELS = {
    "regional_series": "supplier_id, region_id, product_id",
    "series": "supplier_id, product_id",
    "product": "product_id",
    "region": "region_id",
    "product_group": "product_group",
    "region_group": "region_group",
    "category_group": "category_group",
}
_REGIONAL_HISTORIES = " ".join(
    f"""JOIN (SELECT anchor, {keys}, {statistics(2, f"{level}_w2_")}, {statistics(4, f"{level}_w4_")},
                     {", ".join(f"lag{lag} AS {level}_lag{lag}" for lag in range(1, 5))}
              FROM (SELECT anchor, {keys}, {lags(4)} FROM panel GROUP BY ALL)) USING (anchor, {keys})"""
    for level, keys in _REGIONAL_LEVELS.items()
)

REGIONAL_FEATURES = f"""
    WITH panel AS MATERIALIZED ({with_groups(panel(month_range_sql("2017-03", "2017-06"), 1, regional=True, depth=4))}),
    dictionary AS ({DICTIONARY})
    SELECT anchor AS period, supplier_id, region_id, product_id, role, cutoff, 0 AS imputed_lags,
           maker_id, {_CATEGORY_CODE}, launch_month, launch_year, COLUMNS('_w[24]_|_lag[1-4]$'),
           coalesce(own_mean * (1 + p.growth), 0) AS product_growth_est,
           coalesce(own_mean * (1 + r.clipped_growth), 0) AS region_growth_est,
           coalesce(own_mean * (1 + c.growth), 0) AS category_group_growth_est,
           coalesce(price, 0) AS price, CASE WHEN role = 'kept' THEN y END AS y
    FROM ({with_groups(_SERIES)}) {_REGIONAL_HISTORIES}
    JOIN ({CUTOFFS}) USING (supplier_id)
    LEFT JOIN ({growth_by("product_id")}) p USING (anchor, product_id)
    LEFT JOIN ({CLIPPED_GROWTH_OF_PANEL}) r USING (anchor, region_id)
    LEFT JOIN ({growth_by("category_group")}) c USING (anchor, category_group)
    LEFT JOIN dictionary USING (category) LEFT JOIN ({_ANCHOR_PRICES}) USING (anchor, product_id)
    WHERE role = CASE WHEN anchor = DATE '2017-06-01' THEN 'missing' ELSE 'kept' END
"""
