"""Data quality reports for the input tables and the panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.values import is_finite, sum_where
from standin.operators.joins import join_lookup
from standin.operators.levels import PRODUCT, REGION, aggregate_levels
from standin.operators.roster import explode_anchors
from standin.operators.sales import SERIES_KEYS, aggregate_net_units
from standin.periods import Lookback
from standin.sources.scratch import materialize, materialize_partitions

# A HyperLogLog sketch with 2**12 registers estimates distinct counts with a standard error of about 1.6%.
SKETCH_PRECISION = 12


def count_quality_issues(validated_reports: DataFrame) -> DataFrame:
    """Count rows, exact duplicates and returns per supplier and ``status``."""
    distinct_rows = validated_reports.groupBy(*validated_reports.columns).agg(
        F.count("*").alias("copies")
    )
    is_return = is_finite(F.col("units")) & (F.col("units") < 0)
    return distinct_rows.groupBy("supplier_id", "status").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count("*")).alias("n_repeats"),
        F.sum(F.when(is_return, F.col("copies")).otherwise(0)).alias("n_returns"),
    )


def lookup_audit(sales: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Count sales rows with no match or multiple matches, per period and lookup table.

    Each lookup contains only its join keys: a product or a region, optionally with a period.
    Both sides are pre-aggregated by key, so duplicate keys cannot fan out the join.
    """
    measures = F.count("*").alias("n_rows"), F.sum("units").alias("units")
    key_totals = aggregate_levels(sales, [PRODUCT, REGION], "period", *measures)
    sales_by_level = materialize_partitions(
        key_totals, "level", [PRODUCT.name, REGION.name]
    )

    def join_match_counts(name: str, lookup: DataFrame) -> DataFrame:
        level_sales = sales_by_level[
            REGION.name if "region_id" in lookup.columns else PRODUCT.name
        ]
        match_counts = lookup.groupBy(*lookup.columns).agg(
            F.count("*").alias("matches")
        )
        return level_sales.join(match_counts, lookup.columns, "left").withColumn(
            "lookup", F.lit(name)
        )

    combined = reduce(
        DataFrame.unionByName,
        (join_match_counts(name, lookup) for name, lookup in lookups.items()),
    )
    return combined.groupBy("period", "lookup").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("sum(IF(matches IS NULL, n_rows, 0)) AS n_unmatched"),
        sum_where(F.col("matches").isNull(), "units").alias("unmatched_units"),
        F.expr("sum(IF(matches > 1, n_rows, 0)) AS n_ambiguous"),
    )


def compute_pool_coverage(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the pool's share of units sold in the anchor month, per anchor and category."""
    by_supplier = aggregate_net_units(
        sales, ["category", "supplier_id"]
    ).withColumnRenamed("period", "anchor")
    pool = materialize(
        members.where("cutoff IS NULL").selectExpr(
            "anchor", "supplier_id", "true AS in_pool"
        ),
        "pool",
    )
    coverage = (
        join_lookup(by_supplier, pool, ["anchor", "supplier_id"])
        .groupBy("anchor", "category")
        .agg(
            F.sum("units").alias("all_units"),
            F.count("*").alias("n_suppliers"),
            sum_where(F.col("in_pool"), "units").alias("pool_units"),
            F.count("in_pool").alias("n_pool_suppliers"),
        )
    )
    return coverage.withColumn("pool_share", F.col("pool_units") / F.col("all_units"))


def approx_window_cardinality(
    sales: DataFrame, anchors: Sequence[date], lookback: Lookback
) -> DataFrame:
    """Return row counts and approximate distinct counts per anchor, by category and overall (null category).

    HyperLogLog sketches are built once per category and month, then merged for the overlapping
    windows and overall totals, so no sales row is shuffled or read twice.
    """
    distinct_cols = {
        "n_suppliers": F.col("supplier_id"),
        "n_products": F.col("product_id"),
        "n_series": F.xxhash64(*SERIES_KEYS),
    }
    monthly_sketches = sales.groupBy("category", "period").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    windows = explode_anchors(monthly_sketches, anchors, range(lookback.months + 1))
    return windows.groupingSets(
        [["anchor", "category"], ["anchor"]], "anchor", "category"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    )
