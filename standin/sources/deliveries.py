"""Ingest supplier CSV deliveries line by line, so that every rejected record is traceable to its file and line.

A delivery has a header line followed by rows of unquoted fields: supplier, product, units and date.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import copy_files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions.dates import parse_period
from standin.inputs import InputSource, Inputs
from standin.operators.joins import join_lookup
from standin.operators.ranking import with_position
from standin.shipping import ship_package
from standin.sources.files import Location, TemporaryFolder
from standin.sources.ledger import LOAD_NO_COLUMN, REVISION_COLUMN, IngestionLedger
from standin.sources.scratch import materialize, scratch_path, scratch_scope
from standin.sources.task_files import resolve
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace

OK = "ok"

_LINE_KEY_SCHEMA = {"file_name": "string", "line_no": "bigint"}
DELIVERED_SALES_SCHEMA = _LINE_KEY_SCHEMA | {
    "supplier_id": "bigint",
    "product_id": "bigint",
    "period": "date",
    "units": "double",
}
QUARANTINED_LINES_SCHEMA = _LINE_KEY_SCHEMA | {
    "status": "string",
    "line_text": "string",
}

# Allow at most 15 integer digits, the most that a double is guaranteed to preserve exactly.
_NUMBER_PATTERN = r"[0-9]{1,15}(\.[0-9]+)?"
_COPY_PREFIX = "copy"


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of deliveries as the ``report_csv_lines`` input table. Large files are still read in splits.

    Spark ignores files whose names start with ``_`` or ``.``, so these are read from staged copies.
    """

    def read_lines(path: str, prefix: str = "") -> DataFrame:
        return spark.read.text(path).select(
            F.substr("_metadata.file_name", F.lit(len(prefix) + 1)).alias("file_name"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )

    lines = read_lines(folder)
    if hidden_files := Location(spark, folder).hidden_files():
        lines = lines.union(
            read_lines(_stage_hidden_files(spark, folder, hidden_files), _COPY_PREFIX)
        )
    numbered = with_position(
        materialize(lines, "delivery-lines"),
        ["file_block_start", "read_order"],
        ["file_name"],
    )
    return numbered.select(
        "file_name", (F.col("position") + 1).alias("line_no"), "line_text"
    )


def load_deliveries(
    spark: SparkSession, folder: str, out: WorkspaceLike = None
) -> DataFrame:
    """Read a folder of delivery files and load their lines with ``ingest_report_csv``."""
    return ingest_report_csv(
        spark, Inputs(spark, report_csv_lines=read_delivery_lines(spark, folder)), out
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header, adding a validation ``status`` and, if it is ``ok``, the typed fields."""
    supplier, product, units, report_date = (
        F.trim(F.get("fields", index)) for index in range(4)
    )
    status = (
        F.when(F.size("fields") != 4, "bad_shape")
        .when(
            ~supplier.rlike(rf"\A{_NUMBER_PATTERN}\z")
            | ~product.rlike(rf"\A{_NUMBER_PATTERN}\z"),
            "bad_id",
        )
        .when(~units.rlike(rf"\A-?{_NUMBER_PATTERN}\z"), "bad_units")
        .when(F.col("period").isNull(), "bad_date")
        .otherwise(OK)
    )
    typed_columns = {
        "supplier_id": F.substring_index(supplier, ".", 1).try_cast("long"),
        "product_id": F.substring_index(product, ".", 1).try_cast("long"),
        "period": F.col("period"),
        "units": units.try_cast("double"),
    }
    return (
        lines.where(F.col("line_no") > 1)
        .withColumn("fields", F.split("line_text", ","))
        .withColumn("period", parse_period(report_date))
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == OK, value)
                for name, value in typed_columns.items()
            }
        )
        .drop("fields")
    )


def ingest_report_csv(
    spark: SparkSession, data: InputSource, out: WorkspaceLike = None
) -> DataFrame:
    """Load valid delivery lines into ``delivered_sales`` and invalid ones into ``quarantined_lines``.

    Reloading an unchanged file is a no-op. If a file has changed, its new lines replace the previous
    ones in both tables. Returns every stored line with its status.
    """
    store = _DeliveryStore(Workspace.of(spark, out))
    store.load(Inputs.of(spark, data).table("report_csv_lines"))
    return store.read()


def reload_corrected_delivery(
    spark: SparkSession, data: InputSource, out: WorkspaceLike = None
) -> DataFrame:
    """Load deliveries and then their corrections, keeping only the latest revision of each file.

    ``report_csv_lines`` is revision 0. Each revision in ``report_csv_corrections`` is a complete file
    that replaces all lines loaded or quarantined under its name. Each batch loads the next revision
    of every file, skipping revisions that are already loaded or stale. Returns every stored line.
    """
    inputs = Inputs.of(spark, data)
    store = _DeliveryStore(Workspace.of(spark, out))
    store.load(inputs.table("report_csv_lines").withColumn(REVISION_COLUMN, F.lit(0)))

    corrections = inputs.table("report_csv_corrections")
    revision_keys = ["file_name", REVISION_COLUMN]
    revisions = materialize(corrections.select(*revision_keys).distinct(), "revisions")
    revisions = materialize(
        with_position(revisions, [REVISION_COLUMN], ["file_name"]), "revision-order"
    )
    for position in range(revisions.agg(F.count_distinct("position")).first()[0]):
        store.load(
            join_lookup(
                corrections,
                revisions.where(F.col("position") == position),
                revision_keys,
                "left_semi",
            )
        )
    return store.read().select(
        *_LINE_KEY_SCHEMA, "status", "supplier_id", "product_id", "period", "units"
    )


class _DeliveryStore:
    """The delivered sales and quarantine tables, with the ingestion ledger that tracks their loaded files."""

    def __init__(self, workspace: Workspace) -> None:
        self._ledger = IngestionLedger(workspace, "loaded_deliveries")
        self._sales = self._ledger.table(
            "delivered_sales", DELIVERED_SALES_SCHEMA, BY_PERIOD
        )
        self._quarantine = self._ledger.table(
            "quarantined_lines", QUARANTINED_LINES_SCHEMA
        )

    def load(self, lines: DataFrame) -> None:
        """Load new or changed files. ``lines`` must hold one complete version per file; ``revision`` is optional."""
        checksum = (
            F.sum(F.xxhash64("line_no", "line_text").cast("decimal(28)"))
            .cast("string")
            .alias("version")
        )
        is_valid = F.col("status") == OK
        with scratch_scope(lines.sparkSession):
            pending_files = self._ledger.unloaded(
                lines.groupBy(*lines.drop("line_no", "line_text").columns).agg(checksum)
            )
            parsed = parse_lines(
                join_lookup(lines, pending_files, ["file_name"], "left_semi")
            )
            parsed = materialize(
                parsed.withColumn("line_text", F.when(~is_valid, F.col("line_text"))),
                "parsed-lines",
            )
            self._ledger.load(
                pending_files,
                [
                    (self._sales, parsed.where(is_valid)),
                    (self._quarantine, parsed.where(~is_valid)),
                ],
            )

    def read(self) -> DataFrame:
        sales = self._sales.read().withColumn("status", F.lit(OK))
        return (
            self._quarantine.read()
            .drop("line_text")
            .unionByName(sales, allowMissingColumns=True)
            .drop(LOAD_NO_COLUMN)
        )


def _stage_hidden_files(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> str:
    """Copy files to a staging folder under prefixed names using Spark tasks, and return the folder's path."""
    ship_package(spark)
    staging_dir = TemporaryFolder(
        spark, scratch_path(spark, "hidden-deliveries"), "files"
    )
    source_uri = Location(spark, folder).uri()
    target_uri = staging_dir.uri()

    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_dir), (target_fs, target_dir) = resolve(source_uri), resolve(
            target_uri
        )
        for batch in batches:
            for name in batch["name"].to_pylist():
                copy_files(
                    f"{source_dir}/{name}",
                    f"{target_dir}/{_COPY_PREFIX}{name}",
                    source_fs,
                    target_fs,
                )
            yield batch

    spark.createDataFrame(pa.table({"name": file_names})).mapInArrow(
        copy_partition, "name string"
    ).count()
    return staging_dir.path
