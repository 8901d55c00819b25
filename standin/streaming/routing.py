"""Route incoming reports to observed sales, holdout ground truth or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from standin.operators.lookups import with_attributes
from standin.operators.sales import (
    USABLE,
    holdout_side,
    report_period,
    report_status,
    with_cutoff,
)
from standin.sources.schemas import INPUT_SCHEMAS, schema_to_ddl
from standin.streaming.job import StreamJob

QUARANTINE = "quarantine"
ROUTED_SCHEMA = {
    **INPUT_SCHEMAS["unit_reports"],
    "status": "string",
    "period": "date",
    "category": "string",
    "side": "string",
}


class HoldoutRouter(StreamJob):
    """Enriches each report row with its category and appends it to one of three ``side`` partitions.

    The job is stateless. Spark's file sink commits each micro-batch to all three partitions atomically.
    """

    name = "routed_reports"

    def rows(self) -> DataFrame:
        """Return all rows from committed micro-batches."""
        return self.workspace.spark.read.schema(schema_to_ddl(ROUTED_SCHEMA)).parquet(
            self.workspace.path(self.name)
        )

    def result(self) -> DataFrame:
        """Return row counts and net units by side, period and category."""
        net_units = F.sum(F.when(F.col("side") != QUARANTINE, F.col("units")))
        return (
            self.rows()
            .groupBy("side", "period", "category")
            .agg(F.count("*").alias("n_rows"), net_units.alias("units"))
        )

    def _writer(self, reports: DataFrame) -> DataStreamWriter:
        is_usable = F.col("status") == USABLE
        validated = reports.withColumn("status", report_status()).withColumn(
            "period", F.when(is_usable, report_period())
        )
        enriched = with_attributes(
            with_cutoff(validated, self.inputs.cutoffs),
            self.inputs.products,
            ["category"],
        )
        routed = enriched.withColumn(
            "side", F.when(is_usable, holdout_side()).otherwise(QUARANTINE)
        ).select(*ROUTED_SCHEMA)
        return (
            routed.writeStream.format("parquet")
            .partitionBy("side")
            .option("path", self.workspace.path(self.name))
        )
