"""Staged grid search: each stage tunes one or two hyperparameters and passes the best values to the next."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from statistics import fmean
from typing import Any

from standin.models.learner import MAX_BINS, BoostSettings
from standin.models.training_set import NUM_FOLDS
from standin.models.validation import CrossValidation, EarlyStopping
from standin.sources.journal import Journal

logger = logging.getLogger(__name__)

Trial = dict[str, Any]


def is_valid_value(parameter: str, value: float) -> bool:
    if parameter in ("row_sample", "column_sample", "learning_rate"):
        return 0 < value <= 1
    return value >= (1 if parameter == "max_depth" else 0)


@dataclass(frozen=True)
class SearchStage:
    """A search grid over ``parameters``.

    A coarse stage tries all ``values`` for each parameter. A fine stage tries the current value
    and one ``step`` on either side. If ``choose_rounds`` is set, the number of trees is retuned first.
    """

    parameters: tuple[str, ...]
    values: tuple[float, ...] = ()
    step: float = 0
    choose_rounds: bool = False

    def __post_init__(self) -> None:
        if bool(self.values) == bool(self.step):
            raise ValueError("a stage takes either values or a step")

    def candidates(self, settings: BoostSettings) -> list[dict[str, float]]:
        """Return the parameter combinations to evaluate, in ascending order."""
        axes = []
        for parameter in self.parameters:
            neighbours = (
                round(getattr(settings, parameter) + offset * self.step, 10)
                for offset in (-1, 0, 1)
            )
            axes.append(
                sorted(
                    {
                        value
                        for value in self.values or neighbours
                        if is_valid_value(parameter, value)
                    }
                )
            )
        return [
            dict(zip(self.parameters, values, strict=True))
            for values in itertools.product(*axes)
        ]


# Candidate values for the coarse stages.
TREE_SIZES = (1, 3, 5, 7, 9, 11)
SPLIT_GAINS = (0.0, 0.1, 0.2, 0.3, 0.4)
SAMPLE_FRACTIONS = (0.6, 0.7, 0.8, 0.9)
PENALTY_STRENGTHS = (0.00001, 0.01, 0.1, 1, 3, 10, 30, 100, 300, 1000, 3000)

TREE_SHAPE_GRID = SearchStage(
    ("max_depth", "min_leaf_weight"), TREE_SIZES, choose_rounds=True
)
ALL_STAGES = (
    TREE_SHAPE_GRID,
    SearchStage(("max_depth", "min_leaf_weight"), step=1),
    SearchStage(("min_split_gain",), SPLIT_GAINS),
    SearchStage(("min_split_gain",), step=0.05),
    SearchStage(("row_sample", "column_sample"), SAMPLE_FRACTIONS, choose_rounds=True),
    SearchStage(("row_sample", "column_sample"), step=0.05),
    SearchStage(("l1_penalty",), PENALTY_STRENGTHS),
    SearchStage(("l2_penalty",), PENALTY_STRENGTHS),
)


@dataclass(frozen=True)
class SearchConfig:
    """Validation and tuning configuration, including the initial settings, search stages and final learning rate."""

    start: BoostSettings = BoostSettings()
    stages: tuple[SearchStage, ...] = ALL_STAGES
    final_learning_rate: float = 0.01
    stopping: EarlyStopping = EarlyStopping()
    folds: int = NUM_FOLDS
    max_bins: int = MAX_BINS


# Tunes only the tree shape, which has the largest effect, in about a third of the passes.
QUICK_SEARCH = SearchConfig(
    stages=(replace(TREE_SHAPE_GRID, values=(3, 5, 9)), ALL_STAGES[1]),
    final_learning_rate=0.05,
)


@dataclass
class TuningResult:
    """The best settings and search history. ``round_choices`` holds the tree-count trials, ending with the best settings."""

    settings: BoostSettings
    trials: list[Trial] = field(default_factory=list)
    round_choices: list[Trial] = field(default_factory=list)


def search_grid(
    cv: CrossValidation, settings: BoostSettings, grid: Sequence[dict[str, float]]
) -> list[Trial]:
    """Cross-validate ``settings`` with each set of overrides in ``grid`` and flag the best trial. Ties go to the first.

    Each trial holds the overridden ``values``, the full settings, a 1-based candidate number and its errors.
    """
    candidates = [replace(settings, **overrides) for overrides in grid]
    trials = [
        asdict(candidate)
        | {"values": overrides, "fold_mse": errors, "cv_mse": fmean(errors)}
        for candidate, overrides, errors in zip(
            candidates, grid, cv.fold_mse(candidates), strict=True
        )
    ]
    best_trial = min(trials, key=lambda trial: trial["cv_mse"])
    return [
        trial | {"candidate": number, "is_best": trial is best_trial}
        for number, trial in enumerate(trials, start=1)
    ]


def tune(
    cv: CrossValidation, search: SearchConfig, journal: Journal, name: str
) -> TuningResult:
    """Run all search stages, then retune the number of trees at the final learning rate.

    Each stage is checkpointed in ``journal`` under ``name``, so a resumed search skips completed stages.
    """
    result = TuningResult(search.start)

    def run_early_stopping_trial() -> Trial:
        best_settings = replace(
            result.settings,
            rounds=cv.error_curve(result.settings, search.stopping).best_rounds,
        )
        return search_grid(cv, best_settings, [{}])[0] | {
            "train_mse": cv.train_mse(best_settings)
        }

    def tune_rounds(step_name: str) -> None:
        rounds_trial = journal.step(f"{name}/{step_name}", run_early_stopping_trial)
        result.settings = replace(result.settings, rounds=rounds_trial["rounds"])
        result.round_choices.append(rounds_trial)
        logger.info("%s: %d trees", step_name, rounds_trial["rounds"])

    for stage_number, stage in enumerate(search.stages, start=1):
        if stage.choose_rounds:
            tune_rounds(f"trees-for-stage-{stage_number}")
        grid = stage.candidates(result.settings)
        trials = journal.step(
            f"{name}/stage-{stage_number}",
            partial(search_grid, cv, result.settings, grid),
        )
        best_trial = next(trial for trial in trials if trial["is_best"])
        result.settings = replace(result.settings, **best_trial["values"])
        result.trials += [trial | {"stage": stage_number} for trial in trials]
        logger.info(
            "stage %d: %s wins with error %.6g",
            stage_number,
            best_trial["values"],
            best_trial["cv_mse"],
        )

    result.settings = replace(result.settings, learning_rate=search.final_learning_rate)
    tune_rounds("final-trees")
    return result
