"""Look up product attributes, prices and cluster groups. Lookups never add or drop rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.functions.dates import is_valid_period, month_start
from standin.functions.values import cap_launch_year, is_finite, maker_code
from standin.operators.joins import join_lookup

# Default values for attributes missing from the product master.
ATTRIBUTE_DEFAULTS = {
    "maker_id": 0,
    "category": "0",
    "launch_month": 0,
    "launch_year": 0,
}


@dataclass(frozen=True)
class ClusterMap:
    """An optional table that maps each ``key`` to a cluster, with a default for unmapped keys."""

    name: str
    key: str
    default: int

    @property
    def table(self) -> str:
        return f"{self.name}_clusters"

    @property
    def group(self) -> str:
        return f"{self.name}_group"


PRODUCT_CLUSTERS = ClusterMap("product", "product_id", 9)
REGION_CLUSTERS = ClusterMap("region", "region_id", 9)
CATEGORY_CLUSTERS = ClusterMap("category", "category", 99)
CLUSTER_MAPS = (PRODUCT_CLUSTERS, REGION_CLUSTERS, CATEGORY_CLUSTERS)

# Columns that are functionally dependent on ``product_id``.
PRODUCT_COLUMNS = (
    "product_id",
    *ATTRIBUTE_DEFAULTS,
    PRODUCT_CLUSTERS.group,
    CATEGORY_CLUSTERS.group,
)


def prepare_products(product_info: DataFrame) -> DataFrame:
    """Cap the launch year in the product master and fill null attributes with defaults."""
    return product_info.withColumn(
        "launch_year", cap_launch_year(F.col("launch_year"))
    ).fillna(ATTRIBUTE_DEFAULTS)


def with_maker_codes(products: DataFrame) -> DataFrame:
    """Add the 16-bit ``maker_code``, and ``code_is_shared`` to flag collisions between makers."""
    encoded = products.withColumn("maker_code", maker_code(F.col("maker_id")))
    collision_flags = encoded.groupBy("maker_code").agg(
        (F.min("maker_id") < F.max("maker_id")).alias("code_is_shared")
    )
    # Safe to broadcast: there are at most 65,536 codes.
    return encoded.join(F.broadcast(collision_flags), "maker_code")


def with_attributes(
    df: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = (*ATTRIBUTE_DEFAULTS,),
) -> DataFrame:
    """Add ``attributes`` from prepared ``products``, using the defaults for unknown products."""
    enriched = join_lookup(
        df, products.select("product_id", *attributes), ["product_id"]
    )
    return enriched.fillna({name: ATTRIBUTE_DEFAULTS[name] for name in attributes})


def deduplicate_clusters(df: DataFrame, cluster_map: ClusterMap) -> DataFrame:
    """Deduplicate cluster mappings by key, keeping the lowest group ID and flagging conflicts."""
    group_column = cluster_map.group
    return (
        df.dropna(subset=[cluster_map.key, group_column])
        .groupBy(cluster_map.key)
        .agg(
            F.min(group_column).alias(group_column),
            F.count("*").alias("n_rows"),
            (F.min(group_column) < F.max(group_column)).alias("is_conflict"),
        )
    )


def enrich(
    df: DataFrame, products: DataFrame, clusters: Mapping[ClusterMap, DataFrame]
) -> DataFrame:
    """Add all product attributes, and a group column for each cluster map in ``clusters``."""
    cluster_lookups = {
        cluster_map: deduplicate_clusters(table, cluster_map).select(
            cluster_map.key, cluster_map.group
        )
        for cluster_map, table in clusters.items()
    }
    product_lookup = products.select("product_id", *ATTRIBUTE_DEFAULTS)
    if PRODUCT_CLUSTERS in cluster_lookups:
        # Merging the two product-keyed lookups saves a shuffle of the much larger ``df``.
        unioned = product_lookup.unionByName(
            cluster_lookups.pop(PRODUCT_CLUSTERS), allowMissingColumns=True
        )
        product_lookup = unioned.groupBy("product_id").agg(
            *(F.max(name).alias(name) for name in unioned.columns[1:])
        )
    df = join_lookup(df, product_lookup, ["product_id"]).fillna(ATTRIBUTE_DEFAULTS)
    for cluster_map, table in cluster_lookups.items():
        df = join_lookup(df, table, [cluster_map.key])
    return (
        df.fillna({cluster_map.group: cluster_map.default for cluster_map in clusters})
        if clusters
        else df
    )


def is_valid_price() -> Column:
    """Check that a price list row has a product ID, a valid period and a finite price."""
    has_valid_period = is_valid_period(F.col("price_year"), F.col("price_month"))
    return (
        F.col("product_id").isNotNull() & has_valid_period & is_finite(F.col("price"))
    )


def get_monthly_prices(product_prices: DataFrame) -> DataFrame:
    """Return the highest valid price per product and month. Missing months are not forward-filled."""
    period = month_start(F.col("price_year"), F.col("price_month"))
    return (
        product_prices.where(is_valid_price())
        .groupBy("product_id", period.alias("period"))
        .agg(
            F.max("price").alias("price"),
            F.count("*").alias("n_quotes"),
            (F.min("price") < F.max("price")).alias("is_conflict"),
        )
    )


def with_price(
    df: DataFrame,
    prices: DataFrame,
    period_column: str = "period",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``price`` by exact match on product and ``period_column``, or 0. See ``join_lookup`` for ``key_counts``."""
    lookup = prices.select("product_id", F.col("period").alias(period_column), "price")
    return join_lookup(
        df, lookup, ["product_id", period_column], key_counts=key_counts
    ).fillna({"price": 0.0})
