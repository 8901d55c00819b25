"""End-to-end jobs that ingest delivered files and produce estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.concurrency import run_concurrently
from standin.inputs import InputSource, Inputs
from standin.operators.formula import first_gap_estimates, pool_sizes
from standin.operators.roster import get_panel_members
from standin.operators.sales import SERIES_KEYS, USABLE, report_status
from standin.periods import Lookback
from standin.plans.defaults import QUARTERLY
from standin.sources.deliveries import OK, ingest_report_csv
from standin.sources.sas import load_sas_extracts
from standin.sources.scratch import materialize
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace

HISTORY = "history"


def impute_from_deliveries(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    extracts: str | None = None,
    lookback: Lookback = QUARTERLY,
) -> DataFrame:
    """Impute each listed supplier's first missing month from historical sales, CSV deliveries and SAS extracts.

    ``extracts`` is an optional directory of SAS files. The union of all sources is written to ``combined_sales``,
    and invalid records are quarantined. ``n_new_pool_suppliers`` counts the pool members that would not
    qualify as constant suppliers from historical sales alone.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace.of(spark, out)
    combined_df = _load_combined_sales(inputs, workspace, extracts)
    table = workspace.table("combined_sales", combined_df, BY_PERIOD)
    table.overwrite(combined_df)

    anchors = inputs.cutoff_months
    sales_df = table.read(lookback.months_read(anchors))
    members_df = materialize(
        get_panel_members(sales_df, inputs.cutoffs, anchors, lookback), "members"
    )
    historical_members_df = get_panel_members(
        sales_df.where(F.col("source") == HISTORY), inputs.cutoffs, anchors, lookback
    )
    estimates_df = first_gap_estimates(sales_df, members_df, anchors, lookback)
    historical_pool_sizes_df = pool_sizes(historical_members_df).toDF("period", "n_old")
    joined_df = estimates_df.join(pool_sizes(members_df), "period").join(
        historical_pool_sizes_df, "period"
    )
    new_supplier_count = (F.col("n_pool_suppliers") - F.col("n_old")).alias(
        "n_new_pool_suppliers"
    )
    result_df = joined_df.select(
        *estimates_df.columns, "n_pool_suppliers", new_supplier_count
    )
    return workspace.publish("delivery_imputation", result_df, BY_PERIOD)


def _load_combined_sales(
    inputs: Inputs, workspace: Workspace, extracts_dir: str | None
) -> DataFrame:
    spark = workspace.spark

    def load_history() -> DataFrame:
        validated_df = inputs.table("unit_reports").withColumn(
            "status", report_status()
        )
        workspace.publish(
            "history_rejects", validated_df.where(F.col("status") != USABLE)
        )
        return inputs.sales()

    loaders = {HISTORY: load_history}
    if inputs.has("report_csv_lines"):
        loaders["delivery"] = lambda: ingest_report_csv(spark, inputs, workspace).where(
            F.col("status") == OK
        )
    if extracts_dir is not None:
        loaders["extract"] = lambda: load_sas_extracts(spark, extracts_dir, workspace)
    loaded_sources = zip(
        loaders, run_concurrently(spark, loaders.values()), strict=True
    )
    source_dfs = (
        df.select(*SERIES_KEYS, "period", "units", F.lit(source).alias("source"))
        for source, df in loaded_sources
    )
    return reduce(DataFrame.unionByName, source_dfs)
