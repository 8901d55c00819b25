"""Expected output of the preparation jobs, as DuckDB SQL over views named after the input tables."""

USABLE = """
    SELECT supplier_id, product_id, region_id, units, received_at,
           try(make_date(report_year, report_month, 1)) AS period,
           make_date(cutoff_year, cutoff_month, 1) AS cutoff
    FROM unit_reports LEFT JOIN supplier_cutoffs USING (supplier_id)
    WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(units)
      AND report_year BETWEEN 1 AND 9999 AND report_month BETWEEN 1 AND 12
"""

OBSERVED = f"SELECT * FROM ({USABLE}) WHERE cutoff IS NULL OR period < cutoff"

CUTOFFS = "SELECT supplier_id, make_date(cutoff_year, cutoff_month, 1) AS cutoff FROM supplier_cutoffs"

PRICES = """
    SELECT product_id, try(make_date(price_year, price_month, 1)) AS period, max(price) AS price,
           count(*) AS n_quotes, count(DISTINCT price) > 1 AS is_conflict
    FROM product_prices
    WHERE product_id IS NOT NULL AND isfinite(price)
      AND price_year BETWEEN 1 AND 9999 AND price_month BETWEEN 1 AND 12
    GROUP BY ALL
"""

POSITIVE_MONTHS = f"""
    SELECT supplier_id, product_id, period, cutoff, sum(units) AS units
    FROM ({OBSERVED}) GROUP BY ALL HAVING sum(units) > 0
"""


def month_range_sql(first: str, last: str, step: int = 1) -> str:
    """Build a query that generates an ``anchor`` period every ``step`` months from ``first`` through ``last``."""
    return f"SELECT unnest(generate_series(DATE '{first}-01', DATE '{last}-01', INTERVAL {step} MONTH))::DATE AS anchor"


def with_attributes(query: str) -> str:
    return f"""
        SELECT r.*, coalesce(maker_id, 0) AS maker_id, coalesce(category, '0') AS category,
               coalesce(launch_month, 0) AS launch_month, least(coalesce(launch_year, 0), 100) AS launch_year
        FROM ({query}) r LEFT JOIN product_info USING (product_id)
    """


def with_groups(query: str) -> str:
    return f"""
        SELECT r.*,
            coalesce((SELECT min(product_group) FROM product_clusters c WHERE c.product_id = r.product_id), 9)
                AS product_group,
            coalesce((SELECT min(region_group) FROM region_clusters c WHERE c.region_id = r.region_id), 9)
                AS region_group,
            coalesce((SELECT min(category_group) FROM category_clusters c WHERE c.category = r.category), 99)
                AS category_group
        FROM ({query}) r
    """


FAULT_COUNTS = """
    SELECT supplier_id,
           CASE WHEN supplier_id IS NULL THEN 'no_supplier'
                WHEN product_id IS NULL THEN 'no_product'
                WHEN (report_year BETWEEN 1 AND 9999 AND report_month BETWEEN 1 AND 12) IS NOT TRUE THEN 'bad_period'
                WHEN isfinite(units) IS NOT TRUE THEN 'bad_units'
                ELSE 'usable' END AS status,
           count(*) AS n_rows,
           count(*) - count(DISTINCT (product_id, region_id, report_year, report_month, units, received_at))
               AS n_repeats,
           count(*) FILTER (isfinite(units) AND units < 0) AS n_returns
    FROM unit_reports GROUP BY ALL
"""

LOOKUP_AUDIT = f"""
    WITH matched AS (
        SELECT period, units,
            (SELECT count(*) FROM product_info l WHERE l.product_id = s.product_id) AS product_info,
            (SELECT count(*) FROM product_clusters l WHERE l.product_id = s.product_id) AS product_clusters,
            (SELECT count(*) FROM region_clusters l WHERE l.region_id = s.region_id) AS region_clusters,
            (SELECT count(*) FROM product_prices l
             WHERE l.product_id = s.product_id AND price_year = s.sale_year AND price_month = s.sale_month)
                AS product_prices
        FROM (SELECT *, year(period) AS sale_year, month(period) AS sale_month FROM ({USABLE})) s)
    SELECT period, lookup, count(*) AS n_rows, count(*) FILTER (matches = 0) AS n_unmatched,
           coalesce(sum(units) FILTER (matches = 0), 0) AS unmatched_units,
           count(*) FILTER (matches > 1) AS n_ambiguous
    FROM matched UNPIVOT (matches FOR lookup IN (product_info, product_clusters, region_clusters, product_prices))
    GROUP BY ALL
"""

HOLDOUT_SIDES = f"""
    SELECT CASE WHEN period >= cutoff THEN 'truth' ELSE 'observed' END AS side,
           supplier_id, product_id, region_id, period, units
    FROM ({USABLE})
"""

ENRICHED_SALES = with_groups(
    with_attributes(
        f"SELECT supplier_id, product_id, region_id, period, units FROM ({OBSERVED})"
    )
)

PERIOD_TOTALS = f"""
    SELECT supplier_id, product_id, period, sum(greatest(units, 0)) AS sold_units,
           sum(greatest(-units, 0)) AS returned_units, sum(units) AS net_units, count(*) AS n_rows
    FROM ({OBSERVED}) GROUP BY ALL
"""

_MONTH_COLUMNS = ", ".join(
    f"coalesce(max(units) FILTER (period = DATE '{year}-{month:02}-01'), 0) AS m_{year}_{month:02}"
    for year in range(2015, 2019)
    for month in range(1, 13)
    if (2015, 4) <= (year, month) <= (2018, 3)
)

WIDE_SALES = f"""
    SELECT supplier_id, product_id, {_MONTH_COLUMNS}
    FROM ({POSITIVE_MONTHS}) WHERE period BETWEEN DATE '2015-04-01' AND DATE '2018-03-01' GROUP BY ALL
"""

DENSE_SERIES = f"""
    WITH months AS (SELECT anchor AS period FROM ({month_range_sql("2015-04", "2018-03")})),
    sums AS (SELECT * FROM ({POSITIVE_MONTHS}) JOIN months USING (period)),
    grid AS (SELECT * FROM (SELECT DISTINCT supplier_id, product_id, cutoff FROM sums), months)
    SELECT supplier_id, product_id, period, coalesce(units, 0) AS units,
           coalesce(period >= grid.cutoff, false) AS is_hidden
    FROM grid LEFT JOIN sums USING (supplier_id, product_id, period)
"""
