"""Train models on stored features, then save and log them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import cached_property, partial
from typing import Any

from pyspark.ml import Estimator

from standin.concurrency import run_concurrently
from standin.feature_store import FeatureStore
from standin.models.importance import Ranking, rank_importance, select_predictors
from standin.models.learner import BoostSettings
from standin.models.registry import SavedModel
from standin.models.training_set import TrainingSet
from standin.models.tuning import SearchConfig, tune
from standin.models.unit_model import BoostedTrees, SparkRegressor, UnitModel
from standin.models.validation import CrossValidation
from standin.periods import period_label
from standin.sources.schemas import Schema, from_records

logger = logging.getLogger(__name__)

RAW = "raw"
TUNED = "tuned"

# How to train a model: RAW, TUNED, fixed boosting settings, or any Spark ML regressor.
ModelRecipe = str | BoostSettings | Estimator
ModelCard = dict[str, Any]

_BASE_LOG_SCHEMA = {
    "run_id": "string",
    "feature_set": "string",
    "period_label": "string",
    "model": "string",
}
IMPORTANCE_LOG_SCHEMA = _BASE_LOG_SCHEMA | {
    "feature": "string",
    "splits": "bigint",
    "importance_rank": "int",
    "selected": "boolean",
}
PARAMETER_LOG_SCHEMA = _BASE_LOG_SCHEMA | {
    "settings": "map<string,double>",
    "round_counts": "array<int>",
    "train_mses": "array<double>",
    "cv_mses": "array<double>",
}


class Trainer:
    """Trains models on the given anchor periods of a feature set.

    Each model is checkpointed as a step in the workspace journal. Requesting it again with the same
    settings returns the saved model without retraining, unless an input month of its anchors has changed.
    """

    def __init__(
        self,
        store: FeatureStore,
        anchors: Sequence[date],
        search: SearchConfig = SearchConfig(),
    ) -> None:
        self.store = store
        self.anchors = tuple(sorted(anchors))
        self.search = search

    @classmethod
    def for_period(
        cls, store: FeatureStore, period: date, search: SearchConfig = SearchConfig()
    ) -> Trainer:
        """Materialize the training and scoring features for ``period`` and return a trainer for the anchors before it."""
        anchors = store.spec.training_anchors(period)
        store.ensure(training=anchors, scoring=[period])
        return cls(store, anchors, search)

    @cached_property
    def journal(self) -> Journal:
        return self.store.journal_of(self.anchors).given(self.search.max_bins)

    @cached_property
    def training_set(self) -> TrainingSet:
        """The training set with all predictors. Features for missing anchors are built on demand."""
        return self._training_set(self.store.spec.predictors)

    def saved(self, scenario: str) -> SavedModel:
        """Return a handle to the scenario's saved model without training or loading it."""
        return SavedModel(
            self.store.workspace, self.store.spec.name, scenario, self.anchors[0]
        )

    def train(self, scenario: str, recipe: ModelRecipe) -> SavedModel:
        """Return the model specified by ``recipe``, training it if needed."""
        if recipe == RAW:
            return self.raw
        if recipe == TUNED:
            return self.tuned
        if scenario in (RAW, TUNED):
            raise ValueError(
                f"the name {scenario!r} is kept for the model that the search makes"
            )
        if isinstance(recipe, BoostSettings):
            return self._once(
                scenario,
                recipe,
                lambda: (BoostedTrees.fit(self.training_set, recipe), asdict(recipe)),
            )
        if isinstance(recipe, Estimator):
            params = {
                param.name: str(value)
                for param, value in recipe.extractParamMap().items()
            }
            card = {
                "estimator": type(recipe).__name__,
                "parameters": dict(sorted(params.items())),
            }
            return self._once(
                scenario,
                card,
                lambda: (SparkRegressor.fit(self.training_set, recipe), card),
            )
        raise ValueError(f"scenario {scenario!r} has no known recipe: {recipe!r}")

    def train_all(self, recipes: Mapping[str, ModelRecipe]) -> dict[str, SavedModel]:
        """Train several named models. Those that need no hyperparameter search are fitted concurrently with it."""
        self.store.ensure(training=self.anchors)
        self.store.dictionary(self.anchors)
        search_scenarios = [
            name for name, recipe in recipes.items() if recipe in (RAW, TUNED)
        ]
        groups = [
            search_scenarios,
            *([name] for name in recipes if name not in search_scenarios),
        ]

        def train_sequentially(names: Sequence[str]) -> dict[str, SavedModel]:
            return {name: self.train(name, recipes[name]) for name in names}

        results = run_concurrently(
            self.store.workspace.spark,
            [partial(train_sequentially, names) for names in groups],
        )
        return {
            name: saved_model
            for group in results
            for name, saved_model in group.items()
        }

    @cached_property
    def raw(self) -> SavedModel:
        """The untuned model: all predictors, the initial search settings and a cross-validated number of trees."""
        return self.stopped_early(RAW, self.search.start)

    def stopped_early(
        self, scenario: str, initial_settings: BoostSettings
    ) -> SavedModel:
        """Train on all predictors with the given settings, using cross-validated early stopping."""

        def fit_model() -> tuple[UnitModel, ModelCard]:
            cv = CrossValidation(self.training_set)
            curve = cv.error_curve(initial_settings, self.search.stopping)
            settings = replace(initial_settings, rounds=curve.best_rounds)
            model = cv.model(settings)
            ranking = self._log_importance(scenario, model)
            return model, asdict(settings) | {
                "cv_mse": curve.best_cv_mse,
                "fold_rmse": curve.fold_rmse,
                "importance": ranking,
                "selected_features": select_predictors(ranking, model.predictors),
            }

        return self._once(
            scenario,
            (initial_settings, self.search.stopping, self.search.folds),
            fit_model,
        )

    @cached_property
    def tuned(self) -> SavedModel:
        """The tuned model: the predictors selected by the raw model and the best settings from the search."""

        def fit_model() -> tuple[UnitModel, ModelCard]:
            training = self._training_set(self.raw.card["selected_features"])
            journal = self.journal.given(self.search, training.predictors)
            cv = CrossValidation(training)
            result = tune(cv, self.search, journal, self.saved(TUNED).name)
            model = cv.model(result.settings)
            settings = asdict(result.settings)
            final_trial = result.round_choices[-1]
            history = {
                "round_counts": [trial["rounds"] for trial in result.round_choices],
                "train_mses": [trial["train_mse"] for trial in result.round_choices],
                "cv_mses": [trial["cv_mse"] for trial in result.round_choices],
            }
            self._log(
                "parameters",
                PARAMETER_LOG_SCHEMA,
                TUNED,
                [history | {"settings": settings}],
            )
            cv_results = {
                "cv_mse": final_trial["cv_mse"],
                "fold_mse": final_trial["fold_mse"],
                "trials": result.trials,
            }
            return model, settings | history | cv_results | {
                "importance": self._log_importance(TUNED, model)
            }

        return self._once(TUNED, self.search, fit_model)

    def _training_set(self, predictors: Sequence[str]) -> TrainingSet:
        self.store.ensure(training=self.anchors)
        keys = ["period", *self.store.spec.grain]
        training_df = self.store.training_rows(self.anchors)
        return TrainingSet(
            training_df, predictors, keys, self.search.folds, self.search.max_bins
        )

    def _once(
        self,
        scenario: str,
        settings: object,
        fit_model: Callable[[], tuple[UnitModel, ModelCard]],
    ) -> SavedModel:
        saved_model = self.saved(scenario)
        journal = self.journal.given(settings)

        def train_and_save() -> None:
            model, details = fit_model()
            card = self._identity(scenario) | {
                "train_rows": self.training_set.size,
                "features": model.predictors,
            }
            metrics = model.training_errors(self.training_set.rows)
            logger.info("%s: %s", saved_model.name, metrics)
            card |= metrics | details | {"signature": journal.signature}
            saved_model.save(model, self.store.dictionary(self.anchors), card)

        journal.step(saved_model.name, train_and_save)
        return saved_model

    def _identity(self, scenario: str) -> ModelCard:
        return {
            "run_id": self.journal.given(self.search).signature,
            "feature_set": self.store.spec.name,
            "period_label": period_label(self.anchors[0]),
            "model": scenario,
        }

    def _log_importance(self, scenario: str, model: BoostedTrees) -> Ranking:
        ranking = rank_importance(model.split_counts())
        self._log("importance", IMPORTANCE_LOG_SCHEMA, scenario, ranking)
        return ranking

    def _log(
        self, name: str, schema: Schema, scenario: str, entries: Sequence[ModelCard]
    ) -> None:
        workspace = self.store.workspace
        run_metadata = self._identity(scenario)
        # There is at most one entry per predictor, so a single output file is enough.
        log_df = from_records(
            workspace.spark, [run_metadata | entry for entry in entries], schema
        ).coalesce(1)
        workspace.table(f"logs/{name}", schema).append_new(
            log_df, list(_BASE_LOG_SCHEMA)
        )
