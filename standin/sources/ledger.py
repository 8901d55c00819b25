"""Incremental, exactly-once file ingestion whose cost scales with the new files rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.operators.joins import join_lookup
from standin.sources.files import Location
from standin.sources.schemas import Schema
from standin.sources.scratch import materialize
from standin.sources.tables import Table
from standin.workspace import Workspace

LOAD_NO_COLUMN = "load_no"
REVISION_COLUMN = "revision"

# Directories with one empty marker file per started or finished load. Table readers skip underscore-prefixed names.
_STARTED_MARKER = "_begun"
_FINISHED_MARKER = "_finished"


class IngestionLedger:
    """Tracks which version of each file was ingested, and by which load.

    Each load writes its own partition of every target table and of the ledger, using any number
    of tasks, and is then marked as finished. Entries from an interrupted load are ignored, so the
    next load reuses its number and overwrites its partial output.
    """

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._workspace = workspace
        self._entries = self.table(
            name, {"file_name": "string", "version": "string", REVISION_COLUMN: "int"}
        )

    def table(
        self, name: str, schema: Schema, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a target table partitioned by load number. Its rows must have a ``file_name``."""
        return self._workspace.table(
            name, {**schema, LOAD_NO_COLUMN: "int"}, [LOAD_NO_COLUMN, *partition_by]
        )

    def unloaded(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` that are new or have a changed ``version``, with ``earlier_load`` set for the latter.

        The ``revision`` column is optional. Files with a lower revision than the loaded one are stale and excluded.
        """
        if REVISION_COLUMN not in files.columns:
            files = files.withColumn(REVISION_COLUMN, F.lit(None).cast("int"))
        latest_aggs = F.max(LOAD_NO_COLUMN).alias("earlier_load"), F.max_by(
            F.struct("version", REVISION_COLUMN), LOAD_NO_COLUMN
        ).alias("loaded")
        joined = files.join(
            self._finished_entries().groupBy("file_name").agg(*latest_aggs),
            "file_name",
            "left",
        )
        is_new = f"NOT version <=> loaded.version AND ({REVISION_COLUMN} < loaded.{REVISION_COLUMN}) IS NOT TRUE"
        return materialize(joined.where(is_new).drop("loaded"), "unloaded-files")

    def load(
        self, files: DataFrame, outputs: Sequence[tuple[Table, DataFrame]]
    ) -> None:
        """Write the rows of ``unloaded`` files to their target tables, replacing rows from earlier versions."""
        previous_loads = [
            tuple(row) for row in files.select("earlier_load").distinct().collect()
        ]
        if not previous_loads:
            return
        if affected_loads := [load for load in previous_loads if load != (None,)]:
            file_names = files.select("file_name")
            for table, _ in outputs:
                table.finish_pending()
                stale_rows = join_lookup(
                    table.read_partitions(affected_loads),
                    file_names,
                    ["file_name"],
                    "left_semi",
                )
                table.merge(
                    stale_rows,
                    lambda existing, _: join_lookup(
                        existing, file_names, ["file_name"], "left_anti"
                    ),
                )

        load_no = (
            self._finished_entries().agg(F.max(LOAD_NO_COLUMN)).first()[0] or 0
        ) + 1
        self._marks(f"{_STARTED_MARKER}/{load_no}").write_bytes(b"")
        for table, df in [*outputs, (self._entries, files)]:
            schema = {
                name: dtype
                for name, dtype in table.schema.items()
                if name != LOAD_NO_COLUMN
            }
            partition_path = f"{table.path}/{LOAD_NO_COLUMN}={load_no}"
            replace(
                table,
                path=partition_path,
                schema=schema,
                partition_by=table.partition_by[1:],
            ).overwrite(df)
        self._marks(f"{_FINISHED_MARKER}/{load_no}").write_bytes(b"")

    def _finished_entries(self) -> DataFrame:
        incomplete_loads = (
            self._marks(_STARTED_MARKER).names() - self._marks(_FINISHED_MARKER).names()
        )
        return self._entries.read().where(
            ~F.col(LOAD_NO_COLUMN).isin(
                [int(name) for name in incomplete_loads if name.isdigit()]
            )
        )

    def _marks(self, name: str) -> Location:
        return Location(self._workspace.spark, f"{self._entries.path}/{name}")
