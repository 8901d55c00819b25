"""Load and validate the input tables used by jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions.dates import is_in_periods, period_literal
from standin.operators.estimates import clean_runs, get_valid_baseline
from standin.operators.joins import fits_one_task
from standin.operators.lookups import (
    CLUSTER_MAPS,
    ClusterMap,
    get_monthly_prices,
    prepare_products,
)
from standin.operators.partitions import read_in_small_splits
from standin.operators.sales import (
    get_cutoff_periods,
    distinct_periods,
    observed,
    get_valid_sales,
)
from standin.periods import Span
from standin.sources import csv
from standin.sources.files import Location
from standin.sources.journal import content_hash
from standin.sources.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS, conform_to_schema


class Inputs:
    """Named input tables, each validated against its declared schema on first access.

    Tables are read from ``<name>.parquet`` or ``<name>.csv`` (with a header row) in ``folder``. To use
    any other source, pass a DataFrame as a keyword argument named after the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        **tables: DataFrame,
    ) -> None:
        if unknown_tables := sorted(set(tables) - set(INPUT_SCHEMAS)):
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = None if folder is None else fspath(folder).rstrip("/")
        self._given = tables
        self._checked: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: InputSource) -> Inputs:
        return source if isinstance(source, cls) else cls(spark, source)

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden."""
        return Inputs(self.spark, self.folder, **(self._given | tables))

    def has(self, name: str) -> bool:
        return name in self._given or self._path(name) is not None

    def table(self, name: str) -> DataFrame:
        if name not in self._checked:
            self._checked[name] = conform_to_schema(
                self._read(name),
                INPUT_SCHEMAS[name],
                name,
                OPTIONAL_COLUMNS.get(name, ()),
            )
        return self._checked[name]

    def requiring(self, column: str) -> Inputs:
        """Validate that ``unit_reports`` has an otherwise optional column that a job requires, and return ``self``."""
        conform_to_schema(
            self._read("unit_reports"),
            {column: INPUT_SCHEMAS["unit_reports"][column]},
            "unit_reports",
        )
        return self

    def sales(self, span: Span | None = None) -> DataFrame:
        """Return valid sales rows, including held-out rows, optionally filtered to ``span``."""
        return get_valid_sales(self.table("unit_reports"), span)

    def sales_in(self, periods: Sequence[date]) -> DataFrame:
        """Return valid sales rows for the given months only."""
        span = min(periods, default=date.max), max(periods, default=date.min)
        return self.sales(span).where(is_in_periods("period", periods))

    def observed(self, span: Span | None = None) -> DataFrame:
        """Return sales before each supplier's cutoff, optionally filtered to ``span``."""
        if fits_one_task(self.cutoffs):
            return observed(self.sales(span), self.cutoffs).drop("cutoff")
        # A cutoff table this large needs a shuffle join, so skip the join for months before the earliest cutoff.
        start, end = span or (date.min, date.max)
        min_cutoff = min(self.cutoff_months, default=date.max)
        pre_cutoff_df = self.sales((start, min(end, min_cutoff))).where(
            F.col("period") < period_literal(min_cutoff)
        )
        return pre_cutoff_df.unionByName(
            observed(self.sales((max(start, min_cutoff), end)), self.cutoffs).drop(
                "cutoff"
            )
        )

    @cached_property
    def cutoffs(self) -> DataFrame:
        return get_cutoff_periods(self.table("supplier_cutoffs"))

    @cached_property
    def cutoff_months(self) -> tuple[date, ...]:
        """The distinct months in which at least one supplier goes missing."""
        return distinct_periods(self.cutoffs, "cutoff")

    @cached_property
    def products(self) -> DataFrame:
        return prepare_products(self.table("product_info"))

    @cached_property
    def runs(self) -> DataFrame:
        """The estimates submitted by external teams, including superseded runs."""
        return clean_runs(self.table("scenario_estimates"))

    @cached_property
    def baseline(self) -> DataFrame:
        """The baseline estimates from the method currently in use."""
        return get_valid_baseline(self.table("baseline_estimates"))

    def prices(self, periods: Sequence[date] | None = None) -> DataFrame:
        """Return one price per product and month, optionally filtered to ``periods``."""
        prices_df = self.table("product_prices")
        if periods is None:
            return get_monthly_prices(prices_df)
        years = sorted({period.year for period in periods})
        return get_monthly_prices(
            prices_df.where(F.col("price_year").isin(years))
        ).where(is_in_periods("period", periods))

    def clusters(
        self, required: Iterable[ClusterMap] | None = None
    ) -> dict[ClusterMap, DataFrame]:
        """Return the tables for the ``required`` cluster maps, defaulting to all available ones."""
        cluster_maps = (
            [cluster_map for cluster_map in CLUSTER_MAPS if self.has(cluster_map.table)]
            if required is None
            else required
        )
        return {
            cluster_map: self.table(cluster_map.table) for cluster_map in cluster_maps
        }

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes when any of the named tables changes.

        File-based tables are hashed by file path, size and modification time, without reading
        their contents. Tables passed as DataFrames are hashed by their rows.
        """
        dfs_to_hash = [self.table(name) for name in names if name in self._given]
        if paths := [
            self._required_path(name) for name in names if name not in self._given
        ]:
            files_df = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(paths)
            )
            dfs_to_hash.append(files_df.drop("content"))
        return "/".join(map(content_hash, dfs_to_hash))

    def _path(self, name: str) -> str | None:
        candidates = (
            []
            if self.folder is None
            else [f"{self.folder}/{name}.{ext}" for ext in ("parquet", "csv")]
        )
        return next(
            (path for path in candidates if Location(self.spark, path).exists()), None
        )

    def _required_path(self, name: str) -> str:
        if path := self._path(name):
            return path
        raise FileNotFoundError(
            f"input table {name} was not passed and is not in {self.folder}"
        )

    def _read(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        path = self._required_path(name)
        if path.endswith(".parquet"):
            if name == "unit_reports":
                return read_in_small_splits(
                    self.spark, lambda session: session.read.parquet(path)
                )
            return self.spark.read.parquet(path)
        optional_columns = OPTIONAL_COLUMNS.get(name, ())
        return csv.read_headed(
            self.spark,
            path,
            INPUT_SCHEMAS[name],
            optional=optional_columns,
            mode="FAILFAST",
        )


InputSource = Inputs | str | PathLike
