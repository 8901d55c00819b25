"""Load the product master, price list and cluster maps from CSV.

Each load overwrites its table with exactly one row per key, so joins against it cannot fan out.
Files with a header may have extra columns and any column order. ``renames`` maps source column
names to the declared names.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.concurrency import run_concurrently
from standin.operators.lookups import (
    CLUSTER_MAPS,
    ClusterMap,
    is_valid_price,
    get_monthly_prices,
    prepare_products,
    deduplicate_clusters,
    with_maker_codes,
)
from standin.sources.csv import MALFORMED_LINE_COLUMN, read_headed, read_headerless
from standin.sources.files import Location
from standin.sources.schemas import (
    INPUT_SCHEMAS,
    OPTIONAL_COLUMNS,
    SchemaError,
    conform_to_schema,
)
from standin.sources.scratch import materialize
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace


def load_product_master(
    spark: SparkSession,
    path: str,
    out: WorkspaceLike = None,
    *,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the product master CSV (with header) into ``products``, preparing attributes for modelling.

    The entire file is rejected if it has a malformed line or a null or duplicate product id.
    """
    master = _read_master_csv(spark, path, "product_info", renames)
    counts_by_id = master.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.count(MALFORMED_LINE_COLUMN).alias("malformed")
    )
    if violation := counts_by_id.where(
        "product_id IS NULL OR lines > 1 OR malformed > 0"
    ).first():
        raise SchemaError(
            f"product {violation.product_id} has {violation.lines} lines in the master, {violation.malformed} of them malformed"
        )
    products = with_maker_codes(prepare_products(master)).select(
        "product_id",
        "maker_id",
        "maker_code",
        "code_is_shared",
        "category",
        "launch_month",
        "launch_year",
        "product_name",
    )
    return Workspace.of(spark, out).publish("products", products)


def load_price_list(
    spark: SparkSession,
    path: str,
    out: WorkspaceLike = None,
    *,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the price list CSV (with header) into ``prices``, with one row per product and month.

    Invalid rows are written to ``price_rejects``.
    """
    workspace = Workspace.of(spark, out)
    raw_prices = _read_master_csv(spark, path, "product_prices", renames)
    is_valid = (
        F.coalesce(is_valid_price(), F.lit(False))
        & F.col(MALFORMED_LINE_COLUMN).isNull()
    )
    workspace.publish("price_rejects", raw_prices.where(~is_valid))
    return workspace.publish(
        "prices", get_monthly_prices(raw_prices.where(is_valid)), BY_PERIOD
    )


def load_cluster_maps(
    spark: SparkSession, folder: str, out: WorkspaceLike = None
) -> DataFrame:
    """Load each headerless cluster map in ``folder``, such as ``region_clusters.csv``, into a table of the same name.

    Duplicate keys resolve to the smallest group id. Returns the union of all maps.
    """
    workspace = Workspace.of(spark, out)
    paths = {
        cluster_map: f"{folder}/{cluster_map.table}.csv" for cluster_map in CLUSTER_MAPS
    }
    available_maps = [
        cluster_map
        for cluster_map, path in paths.items()
        if Location(spark, path).exists()
    ]
    if not available_maps:
        raise FileNotFoundError(f"there is no cluster map in {folder}")

    def load_map(cluster_map: ClusterMap) -> DataFrame:
        key = F.col(cluster_map.key).cast("string")
        raw_df = read_headerless(
            spark, paths[cluster_map], INPUT_SCHEMAS[cluster_map.table]
        )
        deduplicated = deduplicate_clusters(
            raw_df.where((key != "") & F.col(MALFORMED_LINE_COLUMN).isNull()),
            cluster_map,
        )
        return workspace.publish(cluster_map.table, deduplicated).select(
            F.lit(cluster_map.name).alias("map_name"),
            key.alias("map_key"),
            F.col(cluster_map.group).alias("group_id"),
            "n_rows",
            "is_conflict",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(load_map, cluster_map) for cluster_map in available_maps]
        ),
    )


def _read_master_csv(
    spark: SparkSession, path: str, table_name: str, renames: Mapping[str, str] | None
) -> DataFrame:
    schema = INPUT_SCHEMAS[table_name]
    optional_columns = OPTIONAL_COLUMNS.get(table_name, ())
    raw_df = read_headed(spark, path, schema, renames, optional_columns)
    return materialize(
        conform_to_schema(
            raw_df, {**schema, MALFORMED_LINE_COLUMN: "string"}, path, optional_columns
        ),
        table_name,
    )
