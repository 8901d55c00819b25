"""Fitted models and their ordered predictor columns."""

from __future__ import annotations

import io
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.feature_spec import LABEL
from standin.functions.accuracy import explained_variance, mean_squared_error
from standin.functions.values import clamp_units
from standin.models.boosting import Fit, boost
from standin.models.learner import BoostSettings
from standin.models.training_set import TrainingSet, to_bins
from standin.models.trees import Tree, heap_indices, is_split, route_to_leaves
from standin.shipping import ship_package
from standin.sources.files import Location
from standin.sources.schemas import SchemaError


class UnitModel(ABC):
    """Base class for fitted models. Selects ``predictors`` by name, so input column order does not matter."""

    predictors: Sequence[str]

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, model_dir: str) -> UnitModel:
        """Load a model written to ``model_dir`` by ``save``."""

    @abstractmethod
    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write all artifacts needed for scoring."""

    @abstractmethod
    def _with_value(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add the raw prediction column to a DataFrame that contains all predictors."""

    def fitted(self, features_df: DataFrame, output_col: str = "y_fit") -> DataFrame:
        """Add the raw prediction, which may be negative."""
        if missing_cols := sorted(set(self.predictors) - set(features_df.columns)):
            raise SchemaError(
                f"features lack the model's predictors {', '.join(missing_cols)}"
            )
        return self._with_value(features_df, output_col)

    def predict(self, features_df: DataFrame, output_col: str = "y_pred") -> DataFrame:
        """Add the predicted units, clamped to be finite and non-negative."""
        return self.fitted(features_df, output_col).withColumn(
            output_col, clamp_units(F.col(output_col))
        )

    def training_errors(self, training_df: DataFrame) -> dict[str, float | None]:
        """Return the mean squared error and explained variance on the labelled ``training_df``."""
        prediction, label = F.col("y_fit"), F.col(LABEL)
        metrics_df = self.fitted(training_df).agg(
            mean_squared_error(prediction, label).alias("train_mse"),
            explained_variance(prediction, label).alias("train_explained_variance"),
        )
        return metrics_df.first().asDict()


@dataclass(frozen=True, eq=False)
class BoostedTrees(UnitModel):
    """Boosted trees over predictors binned at ``cuts``. Predicts the mean label plus each tree's leaf value."""

    predictors: Sequence[str]
    cuts: Sequence[Sequence[float]]
    base: float
    trees: Sequence[Tree]

    @classmethod
    def of(cls, training: TrainingSet, trees: Sequence[Tree]) -> BoostedTrees:
        return cls(training.predictors, training.cuts, training.label_mean(), trees)

    @classmethod
    def fit(cls, training: TrainingSet, settings: BoostSettings) -> BoostedTrees:
        """Fit on the full training set."""
        fit = Fit(settings)
        boost(training, [fit])
        return cls.of(training, fit.trees)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BoostedTrees:
        arrays = np.load(
            io.BytesIO(Location(spark, f"{model_dir}/trees.npz").read_bytes())
        )
        trees = np.split(arrays["nodes"], arrays["sizes"].cumsum()[:-1])
        return cls(
            trees=trees, **Location(spark, f"{model_dir}/predictors.json").read_json()
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            nodes=np.concatenate(self.trees),
            sizes=[len(tree) for tree in self.trees],
        )
        Location(spark, f"{model_dir}/trees.npz").write_bytes(buffer.getvalue())
        metadata = {"predictors": self.predictors, "cuts": self.cuts, "base": self.base}
        Location(spark, f"{model_dir}/predictors.json").write_json(metadata)

    def split_counts(self) -> Counter[str]:
        """Count the splits on each predictor across all trees."""
        return Counter(
            self.predictors[index]
            for tree in self.trees
            for index in tree["predictor"][is_split(tree)]
        )

    def nodes(self) -> pa.Table:
        """Export all trees as a node table sufficient for scoring. Its size is bounded by the boosting settings.

        Node ``k`` sends rows whose ``feature`` is at most ``threshold`` to node ``2k`` and the others
        to ``2k + 1``. ``n_rows`` and ``residual_sum`` are aggregated over the rows sampled for the tree.
        """
        nodes = np.concatenate(self.trees)
        split_mask = np.concatenate([is_split(tree) for tree in self.trees])
        cut_offsets = np.cumsum([0, *map(len, self.cuts)])
        thresholds = np.concatenate(self.cuts)[
            np.where(split_mask, cut_offsets[nodes["predictor"]] + nodes["cut"], 0)
        ]
        return pa.table(
            {
                "tree_no": np.arange(1, len(self.trees) + 1, dtype=np.int32).repeat(
                    [*map(len, self.trees)]
                ),
                "node_no": pa.array(
                    np.concatenate([heap_indices(tree) for tree in self.trees]),
                    pa.int32(),
                ),
                "feature": pa.array(self.predictors).take(
                    pa.array(nodes["predictor"], mask=~split_mask)
                ),
                "threshold": pa.array(thresholds, mask=~split_mask),
                "n_rows": nodes["rows"],
                "residual_sum": nodes["residuals"],
                "leaf_value": pa.array(nodes["value"], mask=split_mask),
                "base_score": np.full(len(nodes), self.base),
            }
        )

    def values(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        bins = to_bins(columns, self.cuts)
        return sum(
            (tree["value"][route_to_leaves(tree, bins)] for tree in self.trees),
            np.full(len(bins), self.base),
        )

    def _with_value(self, features_df: DataFrame, output_col: str) -> DataFrame:
        ship_package(features_df.sparkSession)
        # Safe to broadcast: model size is bounded by the boosting settings, regardless of the training row count.
        broadcast_model = features_df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def predict_udf(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(broadcast_model.value.values(batch.to_numpy(float).T))

        return features_df.withColumn(
            output_col, predict_udf(F.expr(f"struct({', '.join(self.predictors)})"))
        )


@dataclass(frozen=True)
class SparkRegressor(UnitModel):
    """Wraps any Spark ML regressor that uses the default column names."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, training: TrainingSet, estimator: Estimator) -> SparkRegressor:
        assembler = VectorAssembler(inputCols=training.predictors, outputCol="features")
        return cls(
            Pipeline(stages=[assembler, estimator]).fit(
                training.rows.withColumnRenamed(LABEL, "label")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SparkRegressor:
        return cls(PipelineModel.load(f"{model_dir}/pipeline"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.pipeline.write().overwrite().save(f"{model_dir}/pipeline")

    @property
    def predictors(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    def _with_value(self, features_df: DataFrame, output_col: str) -> DataFrame:
        return (
            self.pipeline.transform(features_df)
            .drop("features")
            .withColumnRenamed("prediction", output_col)
        )


MODEL_KINDS: dict[str, type[UnitModel]] = {
    model_cls.__name__: model_cls for model_cls in (BoostedTrees, SparkRegressor)
}
