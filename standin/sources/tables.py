"""Output tables stored as plain partitioned directories and written so that jobs are safe to rerun."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from standin.functions.dates import is_in_periods
from standin.sources import csv
from standin.sources.files import Location, TemporaryFolder
from standin.sources.schemas import Schema, conform_to_schema, schema_to_ddl, empty

# Scenario names are free text, so tables are partitioned by a derived key and keep the name as a data column.
SCENARIO = "scenario"
SCENARIO_KEY = "scenario_key"
_UNSAFE_CHARS_PATTERN = "[^a-z0-9_-]"
_MAX_SLUG_LENGTH = 40
_DIGEST_LENGTH = 16
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

# Maximum number of partitions each task can write to without causing a small files problem.
FEW_PARTITIONS = 4


def folder_key(text: str) -> str:
    """Return a readable directory name for ``text``, with a hash suffix to keep it unique on any file system."""
    digest = hashlib.sha256(text.encode()).hexdigest()
    return f"{re.sub(_UNSAFE_CHARS_PATTERN, '_', text)[:_MAX_SLUG_LENGTH]}-{digest[:_DIGEST_LENGTH]}"


def _folder_key_expr(text: Column) -> Column:
    slug = F.substring(
        F.regexp_replace(text, _UNSAFE_CHARS_PATTERN, "_"), 1, _MAX_SLUG_LENGTH
    )
    return F.concat_ws("-", slug, F.substring(F.sha2(text, 256), 1, _DIGEST_LENGTH))


@dataclass(frozen=True)
class Table:
    """A directory of Parquet or CSV (with header) files with a declared schema.

    With ``compact``, rows are rebalanced before writing, so that each partition gets a few
    well-sized files and a large partition is still written by many tasks.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    compact: bool = True

    def read(
        self, periods: Iterable[date] | None = None, scenario: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by periods or scenario. A missing table reads as empty."""
        predicate = F.lit(True) if periods is None else is_in_periods("period", periods)
        if scenario is not None:
            predicate &= F.col(SCENARIO_KEY) == folder_key(scenario)
        return self._load([self.path], predicate)

    def read_partitions(self, partitions: Iterable[tuple]) -> DataFrame:
        """Read the partitions with the given leading values, without listing any other partition."""
        return self._load([self._folder(values) for values in partitions], F.lit(True))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)

    def replace(self, rows: DataFrame, covering: Iterable[tuple] = ()) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving all others untouched.

        ``covering`` lists the values of partitions to overwrite even if they receive no rows.
        Existing files are removed only after all new files are written.
        """
        partition_paths = [self._folder(values) for values in covering]
        files_before = {
            path: Location(self.spark, path).names() for path in partition_paths
        }
        writer = self._writer(
            rows, few_partitions=0 < len(partition_paths) <= FEW_PARTITIONS
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )
        data_schema = {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in self._folder_columns
        }
        for path, files in files_before.items():
            if files and files == Location(self.spark, path).names():
                Table(self.spark, path, data_schema, (), self.file_format).overwrite(
                    empty(self.spark, data_schema)
                )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        self.finish_pending()
        self._writer(rows).mode("append").save(self.path)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not already in the table. Existing rows are never updated."""
        self.append(rows.join(self.read().select(*keys), list(keys), "left_anti"))

    def write_count(self, partition: tuple) -> int:
        """Count the distinct writes that produced a partition's files."""
        return len(
            set(
                _WRITE_ID_PATTERN.findall(
                    " ".join(Location(self.spark, self._folder(partition)).names())
                )
            )
        )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[tuple]:
        """Overwrite the partitions present in ``rows`` with ``merge_fn(existing, rows)`` and return their values.

        The result is staged and recorded as pending before any existing file is modified. If the
        job is interrupted after that, the next merge completes this one first, so no existing
        rows are lost.
        """
        self.finish_pending()
        partitions = [
            tuple(values)
            for values in rows.select(*self.partition_by).distinct().collect()
        ]
        if not partitions:
            return []
        merged = conform_to_schema(
            merge_fn(self.read_partitions(partitions), rows), self.schema, self.path
        )
        staging = TemporaryFolder(self.spark, self.path, "_staged")
        merged.write.parquet(f"{staging.path}/rows")
        partition_values = [[str(value) for value in values] for values in partitions]
        self._pending.write_json(
            {"rows": f"{staging.path}/rows", "covering": partition_values}
        )
        self.finish_pending()
        staging.remove()
        return partitions

    def finish_pending(self) -> None:
        """Commit the pending merge, if there is one."""
        if pending := self._pending.read_json():
            self.replace(
                self.spark.read.schema(schema_to_ddl(self.schema)).parquet(
                    pending["rows"]
                ),
                pending["covering"],
            )
            self._pending.write_json({})

    @property
    def _pending(self) -> Location:
        return Location(self.spark, f"{self.path}/_pending.json")

    @property
    def _folder_columns(self) -> list[str]:
        return [
            SCENARIO_KEY if name == SCENARIO else name for name in self.partition_by
        ]

    def _folder(self, values: tuple) -> str:
        pairs = zip(self._folder_columns, values, strict=False)
        parts = (
            f"{name}={folder_key(value) if name == SCENARIO_KEY else value}"
            for name, value in pairs
        )
        return "/".join([self.path, *parts])

    def _load(self, paths: Sequence[str], predicate: Column) -> DataFrame:
        paths = [path for path in paths if Location(self.spark, path).exists()]
        if not paths:
            return empty(self.spark, self.schema)
        read_schema = dict.fromkeys(self._folder_columns, "string") | dict(self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema_to_ddl(read_schema))
            .option("basePath", self.path)
        )
        if self.file_format == "csv":
            data_column_types = [
                dtype
                for name, dtype in read_schema.items()
                if name not in self._folder_columns
            ]
            reader = reader.options(
                **csv.read_options(free_text="string" in data_column_types)
            )
        return (
            reader.load(paths)
            .where(predicate)
            .selectExpr(*(f"`{name}`" for name in self.schema))
        )

    def _writer(self, rows: DataFrame, few_partitions: bool = False) -> DataFrameWriter:
        rows = conform_to_schema(rows, self.schema, self.path)
        if SCENARIO in self.partition_by:
            rows = rows.withColumn(SCENARIO_KEY, _folder_key_expr(F.col(SCENARIO)))
        if self.partition_by and self.compact and not few_partitions:
            rows = rows.hint("rebalance", *self._folder_columns)
        writer = rows.write.format(self.file_format).partitionBy(*self._folder_columns)
        return (
            writer.options(**csv.write_options())
            if self.file_format == "csv"
            else writer
        )
