"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = Mapping[str, str]

INPUT_SCHEMAS: dict[str, Schema] = {
    "unit_reports": {
        "supplier_id": "bigint",
        "product_id": "bigint",
        "region_id": "bigint",
        "report_year": "int",
        "report_month": "int",
        "units": "double",
        "received_at": "timestamp",
    },
    "supplier_cutoffs": {
        "supplier_id": "bigint",
        "cutoff_year": "int",
        "cutoff_month": "int",
    },
    "product_info": {
        "product_id": "bigint",
        "maker_id": "bigint",
        "category": "string",
        "launch_month": "int",
        "launch_year": "int",
        "product_name": "string",
    },
    "product_prices": {
        "product_id": "bigint",
        "price_year": "int",
        "price_month": "int",
        "price": "double",
    },
    "product_clusters": {"product_id": "bigint", "product_group": "int"},
    "region_clusters": {"region_id": "bigint", "region_group": "int"},
    "category_clusters": {"category": "string", "category_group": "int"},
    "baseline_estimates": {
        "supplier_id": "bigint",
        "product_id": "bigint",
        "units": "double",
        "file_name": "string",
    },
    "scenario_estimates": {
        "supplier_id": "bigint",
        "product_id": "bigint",
        "scenario": "string",
        "run_no": "int",
        "period_start": "date",
        "units": "double",
    },
    "report_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "report_csv_corrections": {
        "file_name": "string",
        "revision": "int",
        "line_no": "bigint",
        "line_text": "string",
    },
    "growth_exclusions": {"supplier_id": "bigint"},
}

# Columns that an input may omit. They are then read as null, and the few jobs that require them refuse to run.
OPTIONAL_COLUMNS = {
    "unit_reports": ("region_id", "received_at"),
    "product_info": ("product_name",),
}

SALES_SCHEMA: Schema = {
    "supplier_id": "bigint",
    "product_id": "bigint",
    "region_id": "bigint",
    "period": "date",
    "units": "double",
}

# Narrower types that can be losslessly upcast to each declared type.
_UPCAST_SOURCE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("tinyint", "smallint", "int", "float"),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def schema_to_arrow(schema: Schema) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_to_ddl(schema)))


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from run metadata records, such as a model's error curve."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), schema_to_arrow(schema))
    )


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    source_name: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Validate, select and cast the declared columns in schema order. Missing ``optional_columns`` become null."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors, select_exprs = [], []
    for column, expected_type in schema.items():
        actual_type = actual_types.get(column.lower())
        if actual_type is None and column not in optional_columns:
            errors.append(f"{column} is absent")
        elif actual_type not in (
            None,
            expected_type,
            *_UPCAST_SOURCE_TYPES.get(expected_type, ()),
        ):
            errors.append(f"{column} is {actual_type}, not {expected_type}")
        select_exprs.append(
            f"CAST({f'`{column}`' if actual_type else 'NULL'} AS {expected_type}) AS `{column}`"
        )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)
