"""Result tables shared by several jobs, each partitioned by scenario and period."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions.dates import period_label
from standin.operators.estimates import RUN_KEYS
from standin.operators.evaluation import (
    MODEL_AND_BASELINE,
    SCORES_SCHEMA,
    compute_scorecard,
)
from standin.operators.sales import SERIES_KEYS
from standin.sources.tables import Table
from standin.workspace import BY_SCENARIO_AND_PERIOD, Workspace

EvaluationKey = tuple[str, date]

_EVALUATION_KEY_SCHEMA = {"scenario": "string", "period": "date"}
_SERIES_KEY_SCHEMA = dict.fromkeys(SERIES_KEYS, "bigint")
PREDICTIONS_SCHEMA = (
    _EVALUATION_KEY_SCHEMA | _SERIES_KEY_SCHEMA | {"run_no": "int", "y_pred": "double"}
)
ALIGNED_SCHEMA = (
    _EVALUATION_KEY_SCHEMA
    | _SERIES_KEY_SCHEMA
    | {"y": "double", "y_pred": "double", "y_baseline": "double"}
)
SCORECARD_SCHEMA = (
    _EVALUATION_KEY_SCHEMA
    | {"estimator": "string", "period_label": "string"}
    | SCORES_SCHEMA
)


def predictions_table(workspace: Workspace) -> Table:
    """Return the table of current predictions. ``run_no`` is set for externally submitted runs."""
    return workspace.table("predictions", PREDICTIONS_SCHEMA, BY_SCENARIO_AND_PERIOD)


def store_predictions(
    workspace: Workspace, scenario: str, period: date, predictions: DataFrame
) -> None:
    """Overwrite the predictions for one scenario and period, summing across regions if present."""
    if "region_id" in predictions.columns:
        predictions = predictions.groupBy("period", *SERIES_KEYS).agg(
            F.sum("y_pred").alias("y_pred")
        )
    output_df = predictions.withColumns(
        {"scenario": F.lit(scenario), "run_no": F.lit(None).cast("int")}
    )
    predictions_table(workspace).replace(output_df, covering=[(scenario, period)])


def store_runs(workspace: Workspace, runs: DataFrame) -> None:
    """Sum submitted runs per series and overwrite the scenario and period partitions they cover."""
    predictions_table(workspace).replace(
        runs.groupBy(*RUN_KEYS, *SERIES_KEYS).agg(F.sum("units").alias("y_pred"))
    )


def read_predictions_as_sales(
    workspace: Workspace, scenario: str, periods: Iterable[date] | None = None
) -> DataFrame:
    """Read a scenario's stored predictions as sales rows for use as feedback, optionally filtered by period."""
    return (
        predictions_table(workspace)
        .read(periods, scenario)
        .select(*SERIES_KEYS, "period", F.col("y_pred").alias("units"))
    )


def read_predictions_as_runs(workspace: Workspace) -> DataFrame:
    """Read stored predictions as the ``scenario_estimates`` input table used by all evaluation jobs."""
    predictions = predictions_table(workspace).read().fillna({"run_no": 0})
    return predictions.withColumnsRenamed({"period": "period_start", "y_pred": "units"})


def store_evaluation(
    workspace: Workspace, aligned: DataFrame, partitions: Iterable[EvaluationKey]
) -> DataFrame:
    """Overwrite the aligned rows and scores for ``partitions`` only, and return those scores."""
    partitions = list(partitions)
    aligned_table = workspace.table("aligned", ALIGNED_SCHEMA, BY_SCENARIO_AND_PERIOD)
    aligned_table.replace(aligned, covering=partitions)
    scores = compute_scorecard(
        aligned_table.read_partitions(partitions),
        BY_SCENARIO_AND_PERIOD,
        MODEL_AND_BASELINE,
    )
    scorecard_table = workspace.table(
        "scorecard", SCORECARD_SCHEMA, BY_SCENARIO_AND_PERIOD, compact=False
    )
    scorecard_table.replace(
        scores.withColumn("period_label", period_label("period")), covering=partitions
    )
    return scorecard_table.read_partitions(partitions)


def store_error_detail(
    workspace: Workspace, error_detail: DataFrame, partitions: Iterable[EvaluationKey]
) -> DataFrame:
    """Write the error detail for ``partitions`` as CSV with headers for analysts, and read it back."""
    partitions = list(partitions)
    table = workspace.table(
        "error_detail", error_detail, BY_SCENARIO_AND_PERIOD, file_format="csv"
    )
    table.replace(error_detail, covering=partitions)
    return table.read_partitions(partitions)
