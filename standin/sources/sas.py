"""Load a directory of SAS sales extracts.

Spark splits the files into byte ranges and distributes them across tasks by size, so one large
file uses all cores and many small files share a task. pandas decodes each range from a stream in
chunks. All further processing, from record numbering to validation, runs in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions.values import id_from_number, id_from_text
from standin.operators.joins import join_lookup
from standin.operators.ranking import with_prefix_sum
from standin.operators.sales import USABLE, report_period, report_status
from standin.shipping import ship_package
from standin.sources.files import Location, is_marker_file
from standin.sources.ledger import LOAD_NO_COLUMN, IngestionLedger
from standin.sources.sas_pages import PageRange
from standin.sources.schemas import SALES_SCHEMA, schema_to_arrow, schema_to_ddl
from standin.sources.scratch import materialize
from standin.sources.task_files import resolve
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace

# Maps extract column names (case-insensitive) to canonical names. Only the region is optional.
EXTRACT_COLUMNS = {
    "phcode": "supplier_id",
    "pfc": "product_id",
    "brick": "region_id",
    "year": "report_year",
    "month": "report_month",
    "unit": "units",
}
REQUIRED_COLUMNS = frozenset(EXTRACT_COLUMNS) - {"brick"}

EXTRACT_SALES_SCHEMA = {"file_name": "string", "record_no": "bigint", **SALES_SCHEMA}
CHUNK_BYTES = 16 << 20
RANGE_BYTES = 128 << 20
# Opening a range costs about as much as decoding this many bytes.
FILE_OPEN_COST_BYTES = 1 << 20

_RANGE_KEY_SCHEMA = {"file_name": "string", "start": "bigint"}
_RANGE_STATUS_SCHEMA = {
    "n_records": "bigint",
    "n_stated": "bigint",
    "problem": "string",
}
# A SAS column is either numeric or text, and its type can vary between files.
_RAW_VALUES_SCHEMA = {
    f"{name}_{suffix}": dtype
    for name in EXTRACT_COLUMNS
    for suffix, dtype in (("number", "double"), ("text", "binary"))
}
_DECODED_SCHEMA = (
    _RANGE_KEY_SCHEMA
    | _RANGE_STATUS_SCHEMA
    | {"record_no": "bigint"}
    | _RAW_VALUES_SCHEMA
)


def _list_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name, size, version`` for each file, listed in a task because Spark's listing skips hidden files."""
    uri = Location(spark, folder).uri()

    def list_files(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve(uri)
        entries = (
            entry
            for entry in filesystem.get_file_info(FileSelector(path))
            if entry.is_file
        )
        files = (entry for entry in entries if not is_marker_file(entry.base_name))
        for batch in batched(files, 10_000):
            versions = [f"{entry.size} bytes at {entry.mtime_ns}" for entry in batch]
            names = [entry.base_name for entry in batch]
            sizes = [entry.size for entry in batch]
            yield pa.record_batch(
                {"file_name": names, "size": sizes, "version": versions}
            )

    return spark.range(1, numPartitions=1).mapInArrow(
        list_files, "file_name string, size bigint, version string"
    )


def partition_file_ranges(
    files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split files by ``size`` into ``file_name, start, end`` byte ranges, balanced across partitions by cost."""
    size, start = F.col("size"), F.col("start")
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.greatest(size - 1, F.lit(0)), F.lit(range_bytes)
    )
    ranges = files.withColumn("start", F.explode(start_offsets)).withColumn(
        "end", F.least(start + range_bytes, size)
    )
    ranges = materialize(ranges.select(*_RANGE_KEY_SCHEMA, "end"), "byte-ranges")
    cost = F.col("end") - start + FILE_OPEN_COST_BYTES
    total_cost = ranges.agg(F.sum(cost)).first()[0] or 1
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_cost / (RANGE_BYTES + FILE_OPEN_COST_BYTES)),
    )
    partition_id = F.floor(
        F.col("work_before") / math.ceil(total_cost / num_partitions)
    ).cast("int")
    return (
        with_prefix_sum(ranges, "work_before", cost, list(_RANGE_KEY_SCHEMA))
        .repartitionById(num_partitions, partition_id)
        .drop("work_before")
    )


def decode_extracts(
    ranges: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Decode byte ranges of the files in ``folder`` into records, numbered from 1 within each range.

    Each range also emits a status row with a null ``record_no``. It holds either the range's record
    count and the file's declared count, or a decoding error in ``problem``. I/O errors fail the
    task instead, so that Spark retries it.
    """
    uri = Location(ranges.sparkSession, folder).uri()

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve(uri)
        for file_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(
                f"{path}/{file_range['file_name']}"
            ) as stream:
                for columns in decode_range(
                    stream, file_range["start"], file_range["end"], chunk_bytes
                ):
                    num_rows = len(next(iter(columns.values())))
                    constants = {
                        field.name: pa.scalar(file_range.get(field.name), field.type)
                        for field in schema
                    }
                    constant_columns = {
                        name: pa.repeat(value, num_rows)
                        for name, value in constants.items()
                        if name not in columns
                    }
                    yield pa.RecordBatch.from_pydict(constant_columns | columns, schema)

    schema = schema_to_arrow(_DECODED_SCHEMA)
    return ranges.mapInArrow(decode_partition, schema_to_ddl(_DECODED_SCHEMA))


def decode_range(
    stream: pa.NativeFile, start: int, end: int, chunk_bytes: int
) -> Iterator[dict[str, pa.Array]]:
    """Yield a byte range's records in chunks, followed by its status row."""
    try:
        yield from _iter_chunks(stream, start, end, chunk_bytes)
    except OSError:
        raise
    except Exception as error:
        # A corrupt file can make the decoder raise any exception, and must not block the other files.
        yield {"problem": pa.array([str(error) or type(error).__name__])}


def _iter_chunks(
    stream: pa.NativeFile, start: int, end: int, chunk_bytes: int
) -> Iterator[dict[str, pa.Array]]:
    if not (size := stream.size()):
        raise ValueError("the file is empty")
    with PageRange(stream, start, end) as reader:
        if missing_columns := sorted(
            REQUIRED_COLUMNS - {name.lower() for name in reader.column_names}
        ):
            raise ValueError(f"lacks the columns {', '.join(missing_columns)}")
        if not reader.compression and reader.row_count * reader.row_length > size:
            raise ValueError(f"is too short for its {reader.row_count} records")
        records_read = 0
        for chunk in reader.chunks(chunk_bytes):
            columns = {
                "record_no": pa.array(
                    np.arange(records_read + 1, records_read + len(chunk) + 1)
                )
            }
            for name, values in chunk.items():
                suffix, dtype = (
                    ("number", pa.float64())
                    if values.dtype == float
                    else ("text", pa.binary())
                )
                columns[f"{name.lower()}_{suffix}"] = pa.array(
                    values, dtype, from_pandas=True
                )
            records_read += len(chunk)
            yield columns
        yield {
            "n_records": pa.array([records_read]),
            "n_stated": pa.array([reader.row_count], pa.int64()),
        }


def normalize_records(decoded: DataFrame) -> DataFrame:
    """Apply canonical column names, parse ids as integers, and add ``period`` and ``status``."""

    def parse_integer(name: str) -> Column:
        text = F.decode(f"{name}_text", "ISO-8859-1")
        return F.coalesce(id_from_number(F.col(f"{name}_number")), id_from_text(text))

    integer_columns = (
        parse_integer(source).alias(name)
        for source, name in EXTRACT_COLUMNS.items()
        if name != "units"
    )
    typed = decoded.select(
        *_RANGE_KEY_SCHEMA,
        *_RANGE_STATUS_SCHEMA,
        "record_no",
        *integer_columns,
        F.col("unit_number").alias("units"),
    )
    return typed.withColumns({"period": report_period(), "status": report_status()})


def load_sas_extracts(
    spark: SparkSession,
    folder: str,
    out: WorkspaceLike = None,
    *,
    range_bytes: int = RANGE_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Incrementally load the extracts in ``folder`` into ``extract_sales`` and return that table.

    Invalid records go to ``extract_rejects`` and unreadable files to ``unreadable_extracts``. A
    previously loaded file is decoded again only if it has changed, in which case its existing
    rows are replaced. Unreadable files are retried on the next run.
    """
    ship_package(spark)
    workspace = Workspace.of(spark, out)
    ledger = IngestionLedger(workspace, "loaded_extracts")
    files = ledger.unloaded(_list_extracts(spark, folder))
    normalized = materialize(
        normalize_records(
            decode_extracts(
                partition_file_ranges(files, range_bytes), folder, chunk_bytes
            )
        ),
        "records",
    )
    range_statuses = materialize(
        normalized.where(F.col("record_no").isNull()).select(
            *_RANGE_KEY_SCHEMA, *_RANGE_STATUS_SCHEMA
        ),
        "range-outcomes",
    )
    unreadable_files = workspace.publish(
        "unreadable_extracts", _find_unreadable_files(range_statuses)
    )

    readable_ranges = materialize(
        join_lookup(range_statuses, unreadable_files, ["file_name"], "left_anti"),
        "readable-ranges",
    )
    offsets = with_prefix_sum(
        readable_ranges, "earlier", F.col("n_records"), ["start"], ["file_name"]
    )
    offsets = materialize(
        offsets.select(*_RANGE_KEY_SCHEMA, "earlier", "n_stated"), "record-offsets"
    )
    records = join_lookup(
        normalized.dropna(subset="record_no").drop(*_RANGE_STATUS_SCHEMA),
        offsets,
        list(_RANGE_KEY_SCHEMA),
        "inner",
    )
    records = records.withColumn("record_no", F.col("earlier") + F.col("record_no"))
    records = records.where(F.col("record_no") <= F.col("n_stated")).drop(
        "start", "earlier", "n_stated"
    )
    sales = ledger.table("extract_sales", EXTRACT_SALES_SCHEMA, BY_PERIOD)
    rejects = ledger.table("extract_rejects", dict(records.dtypes))
    is_usable = F.col("status") == USABLE
    outputs = [(sales, records.where(is_usable)), (rejects, records.where(~is_usable))]
    ledger.load(
        join_lookup(files, unreadable_files, ["file_name"], "left_anti"), outputs
    )
    return sales.read().drop("record_no", LOAD_NO_COLUMN)


def _find_unreadable_files(range_statuses: DataFrame) -> DataFrame:
    """Return files with a decoding error in any range, or with fewer records than they declare."""
    actual_count = F.sum("n_records")
    expected_count = F.max("n_stated")
    truncation_error = F.when(
        actual_count < expected_count,
        F.format_string("ends after %d of %d records", actual_count, expected_count),
    )
    return (
        range_statuses.groupBy("file_name")
        .agg(F.coalesce(F.min("problem"), truncation_error).alias("problem"))
        .dropna()
    )
