"""The root directory for job outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from standin.sources.files import Location
from standin.sources.journal import Journal
from standin.sources.schemas import Schema
from standin.sources.scratch import scratch_path
from standin.sources.tables import Table

BY_PERIOD = ("period",)
BY_SCENARIO_AND_PERIOD = ("scenario", "period")


class Workspace:
    """Stores tables, models and the journal of completed steps under one root directory.

    Jobs that use the same root share their results and can resume from them. Without a root,
    results go to a new scratch directory that lasts until the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike | None = None,
        run: int | None = None,
    ) -> None:
        self.spark = spark
        self.run = run
        self.root = (
            scratch_path(spark, "workspace")
            if root is None
            else fspath(root).rstrip("/")
        )

    @classmethod
    def of(cls, spark: SparkSession, out: WorkspaceLike) -> Workspace:
        return out if isinstance(out, cls) else cls(spark, out)

    def next_run(self) -> Workspace:
        """Register a new run and return its workspace. Run numbers start at 1 and are recorded with each journal step."""
        run_no = len(Location(self.spark, self.path("_runs")).names()) + 1
        Location(self.spark, self.path("_runs", f"{run_no}.json")).write_json(
            {"began": datetime.now(UTC).isoformat()}
        )
        return Workspace(self.spark, self.root, run_no)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(
        self,
        name: str,
        schema: Schema | DataFrame,
        partition_by: Sequence[str] = (),
        **options,
    ) -> Table:
        """Return the table ``name``, using an explicit schema or that of a DataFrame."""
        schema = dict(schema.dtypes) if isinstance(schema, DataFrame) else schema
        return Table(self.spark, self.path(name), schema, partition_by, **options)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, df, partition_by, **options)
        table.overwrite(df)
        return table.read()

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, self.path("_journal"), run=self.run)


WorkspaceLike = Workspace | str | PathLike | None
