"""Jobs that publish estimates, use them to impute sales and replace them when actuals arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.inputs import InputSource, Inputs
from standin.operators.estimates import (
    get_feedback_estimates,
    compute_market_totals,
    get_run_numbers,
    with_actuals,
    union_with_estimates,
)
from standin.operators.lookups import with_attributes, with_price
from standin.operators.sales import (
    SERIES_KEYS,
    held_out,
    aggregate_net_units,
    filter_received_before,
)
from standin.periods import Day
from standin.plans.defaults import FEEDBACK_SCENARIO
from standin.results import predictions_table, store_runs
from standin.sources.scratch import materialize, materialize_partitions
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace

IMPUTED_SALES_SCHEMA = {
    "supplier_id": "bigint",
    "product_id": "bigint",
    "period": "date",
    "units": "double",
    "is_imputed": "boolean",
    "replaced_estimate": "double",
}


def publish_estimates(
    spark: SparkSession, data: InputSource, out: WorkspaceLike = None
) -> DataFrame:
    """Write the submitted runs in order; each overwrites only the scenarios and periods it covers."""
    runs = Inputs.of(spark, data).runs
    workspace = Workspace.of(spark, out)
    for run in materialize_partitions(
        runs.withColumn("hand_in", F.col("run_no")), "hand_in", get_run_numbers(runs)
    ).values():
        store_runs(workspace, run)
    return predictions_table(workspace).read()


def append_estimates(
    spark: SparkSession, data: InputSource, *, scenario: str = FEEDBACK_SCENARIO
) -> DataFrame:
    """Append a scenario's estimates to the observed sales to fill in missing suppliers' history."""
    inputs = Inputs.of(spark, data)
    combined_sales = union_with_estimates(
        inputs.observed(), get_feedback_estimates(inputs.runs, scenario, inputs.cutoffs)
    )
    return aggregate_net_units(combined_sales, [*SERIES_KEYS, "is_imputed"]).select(
        *combined_sales.columns
    )


def completed_market_totals(
    spark: SparkSession, data: InputSource, *, scenario: str = FEEDBACK_SCENARIO
) -> DataFrame:
    """Report monthly units and value per category and overall, with estimates for the missing suppliers."""
    inputs = Inputs.of(spark, data)
    combined_sales = union_with_estimates(
        inputs.observed(), get_feedback_estimates(inputs.runs, scenario, inputs.cutoffs)
    )
    product_sales = with_attributes(
        aggregate_net_units(combined_sales, ["product_id", "is_imputed"]),
        inputs.products,
        ["category"],
    )
    return compute_market_totals(with_price(product_sales, inputs.prices()))


def replace_estimates_with_actuals(
    spark: SparkSession,
    data: InputSource,
    out: WorkspaceLike = None,
    *,
    as_of: Day = date(2018, 1, 15),
    scenario: str = FEEDBACK_SCENARIO,
) -> DataFrame:
    """Merge actuals received before ``as_of`` into the stored estimates.

    The ``stand_ins`` table is initialized with the scenario's estimates. Once a supplier reports any
    data for a period, its actuals are upserted and its remaining estimates for that period are deleted.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace.of(spark, out)
    table = workspace.table("stand_ins", IMPUTED_SALES_SCHEMA, BY_PERIOD)

    def store_estimates() -> None:
        estimates = aggregate_net_units(
            get_feedback_estimates(inputs.runs, scenario, inputs.cutoffs)
        )
        table.overwrite(
            estimates.selectExpr(
                "*", "true AS is_imputed", "CAST(NULL AS double) AS replaced_estimate"
            )
        )

    journal = workspace.journal.given(
        inputs.fingerprint("scenario_estimates", "supplier_cutoffs"), scenario
    )
    journal.step("stand_ins", store_estimates)
    sales_since_first_cutoff = inputs.requiring("received_at").sales(
        (min(inputs.cutoff_months, default=date.max), date.max)
    )
    actuals = materialize(
        aggregate_net_units(
            held_out(
                filter_received_before(sales_since_first_cutoff, as_of), inputs.cutoffs
            )
        ),
        "actuals",
    )
    table.merge(actuals, with_actuals)
    return table.read()
