"""Cross-validation with per-fold errors and early stopping."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from standin.models.boosting import Fit, boost, boost_concurrently
from standin.models.learner import BoostSettings
from standin.models.training_set import TrainingSet
from standin.models.unit_model import BoostedTrees


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` consecutive rounds without improvement, or at ``max_rounds``."""

    patience: int = 20
    max_rounds: int = 10_000

    def __post_init__(self) -> None:
        if min(self.patience, self.max_rounds) < 1:
            raise ValueError("patience and max_rounds must be at least 1")

    def end_of(self, errors: Sequence[float]) -> int | None:
        """Return the number of rounds after which to stop, or None if training should continue."""
        best_index = 0
        for index, error in enumerate(errors):
            if error < errors[best_index]:
                best_index = index
            if index - best_index == self.patience or index + 1 == self.max_rounds:
                return index + 1
        return None


@dataclass(frozen=True)
class ErrorCurve:
    """Per-fold validation RMSE after each boosting round, starting at round 1."""

    fold_rmse: list[list[float]]

    @property
    def cv_rmse(self) -> list[float]:
        return [fmean(errors) for errors in self.fold_rmse]

    @property
    def best_rounds(self) -> int:
        errors = self.cv_rmse
        return errors.index(min(errors)) + 1

    @property
    def best_cv_mse(self) -> float:
        return fmean(error**2 for error in self.fold_rmse[self.best_rounds - 1])


class CrossValidation:
    """Cross-validates settings on one training set, sharing data passes across all candidates and folds.

    A fit with n trees also gives the errors for every smaller tree count, so error curves are cached
    to avoid refitting.
    """

    def __init__(self, training: TrainingSet) -> None:
        if empty_folds := [
            str(fold) for fold in range(training.folds) if not training.size_of(fold)
        ]:
            raise ValueError(
                f"too few series to cross-validate: no training rows in fold {', '.join(empty_folds)}"
            )
        self.training = training
        self._curves: dict[BoostSettings, list[list[float]]] = {}
        self._refits: dict[BoostSettings, Fit] = {}

    def fold_mse(self, candidates: Sequence[BoostSettings]) -> list[list[float]]:
        """Return the per-fold validation MSE for each candidate."""
        uncached = [
            params
            for params in candidates
            if len(self._curves.get(params.without_rounds(), [])) < params.rounds
        ]
        longest_by_key = {
            params.without_rounds(): params
            for params in sorted(uncached, key=lambda params: params.rounds)
        }
        fits = {
            key: self._fold_fits(settings) for key, settings in longest_by_key.items()
        }
        if fits:
            boost_concurrently(
                self.training, [fit for fold_fits in fits.values() for fit in fold_fits]
            )
        self._curves |= {
            key: _errors_by_round(fold_fits) for key, fold_fits in fits.items()
        }
        return [
            self._curves[params.without_rounds()][params.rounds - 1]
            for params in candidates
        ]

    def error_curve(
        self, settings: BoostSettings, stopping: EarlyStopping
    ) -> ErrorCurve:
        """Return per-round validation errors up to early stopping. Also fits a model on all rows in the same passes."""
        settings = replace(settings, rounds=stopping.max_rounds)
        fold_fits = self._fold_fits(settings)
        refit = Fit(settings)
        cv_rmse = []

        def should_stop() -> bool:
            cv_rmse.extend(
                fmean(map(math.sqrt, errors))
                for errors in _errors_by_round(fold_fits, len(cv_rmse))
            )
            return stopping.end_of(cv_rmse) is not None

        boost(self.training, [*fold_fits, refit], should_stop)
        fold_mse = _errors_by_round(fold_fits)
        (
            self._curves[settings.without_rounds()],
            self._refits[settings.without_rounds()],
        ) = (fold_mse, refit)
        return ErrorCurve(
            [
                [math.sqrt(mse) for mse in errors]
                for errors in fold_mse[: stopping.end_of(cv_rmse)]
            ]
        )

    def train_mse(self, settings: BoostSettings) -> float:
        """Return the training MSE of the model fitted on all rows."""
        return self._refit(settings).errors[settings.rounds - 1]

    def model(self, settings: BoostSettings) -> BoostedTrees:
        """Return the model fitted on all rows, reusing the cached fit if ``error_curve`` ran with the same settings."""
        return BoostedTrees.of(
            self.training, self._refit(settings).trees[: settings.rounds]
        )

    def _refit(self, settings: BoostSettings) -> Fit:
        key = settings.without_rounds()
        if key not in self._refits or len(self._refits[key].errors) < settings.rounds:
            self._refits[key] = Fit(settings)
            boost(self.training, [self._refits[key]])
        return self._refits[key]

    def _fold_fits(self, settings: BoostSettings) -> list[Fit]:
        return [Fit(settings, fold) for fold in range(self.training.folds)]


def _errors_by_round(
    fold_fits: Sequence[Fit], start_index: int = 0
) -> list[list[float]]:
    return [
        list(errors)
        for errors in zip(*(fit.errors[start_index:] for fit in fold_fits), strict=True)
    ]
