"""Read CSV files in parallel using each file's own header, with options that round-trip values losslessly."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.sources.csv_records import split_records
from standin.sources.files import Location
from standin.sources.schemas import Schema, SchemaError, schema_to_ddl, empty

logger = logging.getLogger(__name__)

SOURCE_FILE_COLUMN = "source_file"
MALFORMED_LINE_COLUMN = "malformed_line"

# Spark reads a quoted empty field as null if the null marker is also empty. A sentinel that never occurs
# in the data distinguishes them: an unquoted empty field is null, a quoted one is an empty string.
_UNUSED_NULL_MARKER = "\x00null\x00"
_MAX_HEADER_LENGTH = 1 << 16


class CsvScanResult(NamedTuple):
    """Parsed rows (``lines``), scanned file names (``read``) and missing columns per skipped file (``lacking``)."""

    lines: DataFrame
    read: list[str]
    lacking: dict[str, list[str]]


class _CsvFileInfo(NamedTuple):
    path: str
    name: str
    first_line: str
    has_quotes: bool


def write_options(header: bool = True, separator: str = ",") -> dict[str, str | bool]:
    return {
        "header": header,
        "sep": separator,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def read_options(
    free_text: bool, header: bool = True, separator: str = ","
) -> dict[str, str | bool]:
    """Return CSV reader options. ``free_text`` allows embedded newlines, which makes files non-splittable."""
    return write_options(header, separator) | {
        "multiLine": free_text,
        "nullValue": _UNUSED_NULL_MARKER,
    }


def read_headerless(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a file or folder, mapping columns by position. Malformed records are kept in ``malformed_line``."""
    options = read_options(free_text=False, header=False)
    files = _list_nonempty_files(spark, path)
    if "string" not in schema.values():
        return _read(spark, files, schema, options).drop(SOURCE_FILE_COLUMN)
    # Set the line separator explicitly: Spark infers it from the first line, where an embedded newline can
    # cause a wrong guess. This leaves any carriage return in the last field, and the cast below strips it.
    last_column = list(schema)[-1]
    df = _read(
        spark, files, {**schema, last_column: "string"}, options | {"lineSep": "\n"}
    )
    return df.withColumn(
        last_column, F.col(last_column).try_cast(schema[last_column])
    ).drop(SOURCE_FILE_COLUMN)


def read_headed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    renames: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    **options: str,
) -> DataFrame:
    """Read rows with ``scan_csv_with_headers``, raising ``SchemaError`` if any file is missing a required column."""
    scan = scan_csv_with_headers(spark, path, schema, renames, optional, **options)
    for file_name, missing_columns in scan.lacking.items():
        raise SchemaError(
            f"{file_name} in {path} has no column for {', '.join(missing_columns)}"
        )
    return scan.lines.drop(SOURCE_FILE_COLUMN)


def scan_csv_with_headers(
    spark: SparkSession,
    path: str,
    schema: Schema,
    renames: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    name_pattern: str = "*",
    **options: str,
) -> CsvScanResult:
    """Read a file or folder, resolving schema columns from each file's header and ignoring extra columns.

    Files with the same layout share a scan. Header matching is case-insensitive, and the first of any
    duplicate headers is used. ``renames`` maps source headers to schema column names, and ``optional``
    columns may be missing. Each row includes its ``source_file``, and malformed rows keep their raw
    text in ``malformed_line``. ``options`` are passed to Spark's CSV reader.
    """
    options = read_options(free_text=False) | options
    column_mapping = {name: name for name in schema} | {
        header.lower(): name for header, name in (renames or {}).items()
    }
    files_by_layout = defaultdict(list)
    missing_by_file = {}
    for file in _list_nonempty_files(spark, path, name_pattern):
        names = [
            column_mapping.get(header.lower())
            for header in _parse_header(spark, file, options)
        ]
        if missing_columns := [
            name for name in schema if name not in names and name not in optional
        ]:
            missing_by_file[file.name] = missing_columns
        else:
            layout = (
                name if name and names.index(name) == index else f"_{index}"
                for index, name in enumerate(names)
            )
            files_by_layout[tuple(layout)].append(file)

    def scan_files(layout: Sequence[str], files: Sequence[_CsvFileInfo]) -> DataFrame:
        return _read(
            spark, files, {name: schema.get(name, "string") for name in layout}, options
        )

    scans = [scan_files(*entry) for entry in files_by_layout.items()] or [
        scan_files(list(schema), [])
    ]
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)
    df = df.select(
        *(name for name in schema if name in df.columns),
        MALFORMED_LINE_COLUMN,
        SOURCE_FILE_COLUMN,
    )
    return CsvScanResult(
        df,
        [file.name for files in files_by_layout.values() for file in files],
        missing_by_file,
    )


def _list_nonempty_files(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> list[_CsvFileInfo]:
    """Collect metadata for non-empty files in one parallel pass.

    This holds one entry per file on the driver, as Spark's own file listing already does.
    """
    if hidden_files := Location(spark, path).hidden_files():
        logger.warning(
            "hidden files in %s are not read: %s", path, ", ".join(hidden_files)
        )
    text_df = spark.read.text(path, pathGlobFilter=name_pattern)
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines = text_df.select(
        "_metadata.file_path", "_metadata.file_name", position, "value"
    ).where(F.trim("value") != "")
    # Using collect_set rather than max on the flags lets Spark use hash aggregation and avoid sorting the lines.
    first_line = F.min_by("value", "place")
    quote_flags = F.collect_set(F.col("value").contains('"'))
    files = lines.groupBy("file_path", "file_name").agg(
        F.substring(first_line, 1, _MAX_HEADER_LENGTH), F.array_max(quote_flags)
    )
    return sorted(
        _CsvFileInfo(re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)), *metadata)
        for uri, *metadata in files.collect()
    )


def _parse_header(
    spark: SparkSession, file: _CsvFileInfo, options: Mapping[str, str | bool]
) -> list[str]:
    if file.first_line.count('"') % 2:
        return (
            spark.read.options(**{**options, "multiLine": True}).csv(file.path).columns
        )
    return next(csv.reader([file.first_line], delimiter=options["sep"]))


def _read(
    spark: SparkSession,
    files: Sequence[_CsvFileInfo],
    schema: Schema,
    options: Mapping[str, str | bool],
) -> DataFrame:
    """Read files with the same layout in splits, or whole if they have string columns and invalid quoting."""
    paths = [file.path for file in files]
    read_schema = {**schema, MALFORMED_LINE_COLUMN: "string"}
    if not paths:
        return empty(spark, read_schema | {SOURCE_FILE_COLUMN: "string"})
    options = {**options, "columnNameOfCorruptRecord": MALFORMED_LINE_COLUMN}
    may_be_multiline = "string" in schema.values() and any(
        file.has_quotes for file in files
    )
    if (
        may_be_multiline
        and (records := split_records(spark, paths, options["sep"])) is not None
    ):
        records = records.where(~F.col("is_first")) if options["header"] else records
        parsed = records.select(
            F.from_csv("record", schema_to_ddl(read_schema), options).alias("row"),
            "file_name",
        )
        return parsed.select("row.*", F.col("file_name").alias(SOURCE_FILE_COLUMN))
    df = (
        spark.read.schema(schema_to_ddl(read_schema))
        .options(**options | {"multiLine": may_be_multiline})
        .csv(paths)
    )
    return df.withColumn(SOURCE_FILE_COLUMN, F.col("_metadata.file_name"))
