"""Load the existing method's baseline estimates, delivered as one text file per period."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions.dates import parse_file_period
from standin.operators.estimates import BASELINE_FILE_PREFIX, validate_baseline
from standin.operators.sales import SERIES_KEYS, USABLE
from standin.sources.csv import (
    MALFORMED_LINE_COLUMN,
    SOURCE_FILE_COLUMN,
    scan_csv_with_headers,
)
from standin.sources.files import Location, is_marker_file
from standin.sources.schemas import from_records
from standin.sources.scratch import materialize
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace

BASELINE_LINE_SCHEMA = {
    "supplier_id": "bigint",
    "product_id": "bigint",
    "units": "double",
}
BASELINE_SCHEMA = BASELINE_LINE_SCHEMA | {"file_name": "string", "period": "date"}

# Maps baseline file headers to schema column names.
BASELINE_COLUMN_MAPPING = MappingProxyType(
    {"labcode": "supplier_id", "PFC": "product_id", "Units": "units"}
)

MISSING_COLUMN = "missing_column"


def load_baseline_files(
    spark: SparkSession,
    folder: str,
    out: WorkspaceLike = None,
    *,
    prefix: str = BASELINE_FILE_PREFIX,
    renames: Mapping[str, str] = BASELINE_COLUMN_MAPPING,
) -> DataFrame:
    """Load semicolon-delimited files with headers, named like ``baseline_2017_M06.txt``.

    Each file is parsed using its own header and overwrites its period partition in the ``baseline`` table.
    ``baseline_skipped`` lists files with invalid names or missing columns, and counts invalid lines.
    Returns the stored totals per period and product.
    """
    baseline, _ = _load(Workspace.of(spark, out), folder, prefix, renames)
    return baseline.groupBy("period", "product_id").agg(
        F.sum("units").alias("units"),
        F.count("*").alias("n_lines"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
    )


def load_baseline_series(
    spark: SparkSession,
    folder: str,
    out: WorkspaceLike = None,
    *,
    prefix: str = BASELINE_FILE_PREFIX,
    renames: Mapping[str, str] = BASELINE_COLUMN_MAPPING,
) -> DataFrame:
    """Load baseline files as ``load_baseline_files`` does, and return the stored totals per period and series.

    Totals have the status ``loaded``. A file with a missing column produces one row with only its period
    and the status ``missing_column``, so that missing baseline data is not mistaken for estimates of 0.
    """
    baseline, skipped = _load(Workspace.of(spark, out), folder, prefix, renames)
    by_series = baseline.groupBy(
        "period", *SERIES_KEYS, F.lit("loaded").alias("status")
    )
    totals = by_series.agg(F.sum("units").alias("units"), F.count("*").alias("n_lines"))
    missing_column_files = skipped.where(F.col("status") == MISSING_COLUMN)
    gaps = missing_column_files.select(
        parse_file_period(F.col("file_name"), prefix).alias("period"), "status"
    )
    return totals.unionByName(gaps, allowMissingColumns=True)


def _load(
    workspace: Workspace, folder: str, prefix: str, renames: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Load the folder and return the full baseline table and a report of what this load skipped.

    With one file per period, the directory listing is small enough to hold on the driver.
    """
    spark, status = workspace.spark, F.col("status")
    scan = scan_csv_with_headers(
        spark,
        folder,
        BASELINE_LINE_SCHEMA,
        renames,
        name_pattern=f"{prefix}*_M[0-9][0-9].txt",
        sep=";",
    )
    validated = validate_baseline(
        scan.lines.withColumnRenamed(SOURCE_FILE_COLUMN, "file_name"), prefix
    ).dropna(subset="period")
    is_malformed = (status == USABLE) & F.col(MALFORMED_LINE_COLUMN).isNotNull()
    validated = validated.withColumn(
        "status", F.when(is_malformed, "bad_shape").otherwise(status)
    )
    validated = materialize(validated, "baseline-lines")

    file_names = Location(spark, folder).names()
    read_files = set(scan.read)
    entries = (
        {"file_name": name, "is_read": name in read_files}
        for name in file_names
        if not is_marker_file(name)
    )
    listing = from_records(
        spark, entries, {"file_name": "string", "is_read": "boolean"}
    )
    listing = listing.withColumn(
        "period", parse_file_period(F.col("file_name"), prefix)
    )
    skip_reason = F.when(F.col("period").isNull(), "bad_file_name").when(
        ~F.col("is_read"), MISSING_COLUMN
    )
    bad_files = listing.select("file_name", skip_reason.alias("status")).dropna()
    bad_lines = (
        validated.where(status != USABLE)
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("n_lines"))
    )
    skipped = workspace.publish(
        "baseline_skipped", bad_lines.unionByName(bad_files, allowMissingColumns=True)
    )

    table = workspace.table("baseline", BASELINE_SCHEMA, BY_PERIOD)
    table.replace(
        validated.where(status == USABLE),
        covering=listing.where(skip_reason.isNull()).select("period").collect(),
    )
    return table.read(), skipped
