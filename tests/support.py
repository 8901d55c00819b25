"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from standin.sources.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: Mapping[str, str], rows: Sequence[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[dtype])
            for (name, dtype), values in zip(schema.items(), columns, strict=True)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a ``name type, name type`` schema string and row tuples."""
    return spark.createDataFrame(
        arrow_table(dict(column.split() for column in schema.split(",")), rows)
    )


def write_inputs(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each available input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.drop_null(), right.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right.cast(left.type)), f"values differ in {name}"


def assert_matches_sql(
    job: Callable, sql: str, cases: Mapping[str, tuple[SparkSession, str]]
) -> None:
    def check_case(name: str) -> None:
        spark, data_dir = cases[name]
        try:
            assert_same_rows(job(spark, data_dir), run_reference_sql(data_dir, sql))
        except Exception as error:
            error.add_note(f"on {name}")
            raise

    with ThreadPoolExecutor(len(cases)) as pool:
        list(pool.map(check_case, cases))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def list_data_files(directory: Path) -> set[Path]:
    """List part files under a directory recursively. Each write generates new file names."""
    return set(directory.rglob("part-*"))


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
