"""Model registry. Each model is saved in a self-contained folder with everything needed for later scoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from standin.models.unit_model import MODEL_KINDS, UnitModel
from standin.operators.encoding import DICTIONARY_SCHEMA, CategoryDictionary
from standin.periods import period_label
from standin.sources.files import Location
from standin.sources.tables import Table, folder_key
from standin.workspace import Workspace


class SavedModel:
    """A saved model, identified by feature set, scenario and training start ``period``.

    The folder contains the model with its ordered predictors, the category dictionary, and a model
    card with settings and error metrics. The card is written last and acts as the commit marker.
    """

    def __init__(
        self, workspace: Workspace, feature_set: str, scenario: str, period: date
    ) -> None:
        self.workspace = workspace
        self.name = (
            f"models/{feature_set}/{folder_key(scenario)}/{period_label(period)}"
        )

    def save(
        self, model: UnitModel, dictionary: CategoryDictionary, card: Mapping[str, Any]
    ) -> None:
        self._card_file.write_json({})
        model.save(self.workspace.spark, self.workspace.path(self.name))
        self._dictionary_table.overwrite(dictionary.codes)
        self._card_file.write_json({**card, "kind": type(model).__name__})
        self.model = model

    def predict(self, features: DataFrame, column: str = "y_pred") -> DataFrame:
        """Add a column of predicted units, encoding ``category`` with the dictionary used in training."""
        return self.model.predict(self.dictionary.encode(features), column)

    def exists(self) -> bool:
        return bool(self._card_file.read_json())

    @property
    def card(self) -> dict[str, Any]:
        if card := self._card_file.read_json():
            return card
        raise FileNotFoundError(
            f"no complete model is saved in {self.workspace.path(self.name)}"
        )

    @cached_property
    def model(self) -> UnitModel:
        model = MODEL_KINDS[self.card["kind"]].load(
            self.workspace.spark, self.workspace.path(self.name)
        )
        if model.predictors != self.card["features"]:
            raise ValueError(
                f"the model and the card of {self.name} list different predictors"
            )
        return model

    @property
    def dictionary(self) -> CategoryDictionary:
        return CategoryDictionary(self._dictionary_table.read())

    @property
    def _card_file(self) -> Location:
        return Location(
            self.workspace.spark, self.workspace.path(self.name, "card.json")
        )

    @property
    def _dictionary_table(self) -> Table:
        return self.workspace.table(f"{self.name}/dictionary", DICTIONARY_SCHEMA)
