"""Tests for hyperparameter search on a synthetic error surface with a known optimum."""

from dataclasses import replace

import pytest

from standin.models.importance import rank_importance, select_predictors
from standin.models.learner import BoostSettings
from standin.models.tuning import ALL_STAGES, SearchConfig, SearchStage, tune
from standin.models.validation import EarlyStopping, ErrorCurve
from standin.workspace import Workspace

BEST_PARAMS = {
    "max_depth": 4,
    "min_leaf_weight": 0,
    "min_split_gain": 0.25,
    "row_sample": 0.95,
    "l1_penalty": 30,
}


class FakeCrossValidator:
    """Fake cross-validator that scores candidates by their L1 distance from ``BEST_PARAMS``."""

    def __init__(self, failing_call=None):
        self.calls = 0
        self.failing_call = failing_call

    def fold_mse(self, candidates):
        self._count()
        return [
            [
                round(
                    sum(
                        abs(getattr(candidate, name) - best_value)
                        for name, best_value in BEST_PARAMS.items()
                    ),
                    9,
                )
            ]
            for candidate in candidates
        ]

    def error_curve(self, settings, stopping):
        self._count()
        best_round = round(settings.max_depth / settings.learning_rate)
        return ErrorCurve(
            [
                [1.0 + abs(round_number - best_round)]
                for round_number in range(1, best_round + stopping.patience + 1)
            ]
        )

    def train_mse(self, settings):
        return 0.0

    def _count(self):
        self.calls += 1
        if self.calls == self.failing_call:
            raise RuntimeError("stopped")


@pytest.fixture
def journal(spark, tmp_path):
    return Workspace(spark, tmp_path).journal


def test_each_stage_keeps_best_params_and_breaks_ties_by_smaller_value(journal):
    result = tune(FakeCrossValidator(), SearchConfig(), journal, "model")
    assert result.settings == BoostSettings(
        rounds=400,
        learning_rate=0.01,
        column_sample=0.55,
        l2_penalty=0.00001,
        **BEST_PARAMS
    )
    trials_by_stage = [
        [trial for trial in result.trials if trial["stage"] == stage]
        for stage in range(1, 9)
    ]
    assert [len(trials) for trials in trials_by_stage] == [36, 9, 5, 3, 16, 9, 11, 11]
    assert [
        sum(trial["is_best"] for trial in trials) for trials in trials_by_stage
    ] == [1] * 8
    assert [trials[0]["rounds"] for trials in trials_by_stage] == [50] * 4 + [40] * 4


def test_resumed_search_skips_completed_stages(journal):
    baseline_validator = FakeCrossValidator()
    expected = tune(baseline_validator, SearchConfig(), journal, "unbroken")
    with pytest.raises(RuntimeError):
        tune(FakeCrossValidator(failing_call=5), SearchConfig(), journal, "model")
    resumed_validator = FakeCrossValidator()
    assert tune(resumed_validator, SearchConfig(), journal, "model") == expected
    assert resumed_validator.calls == baseline_validator.calls - 4


def test_refinement_candidates_stay_within_valid_bounds():
    boundary_settings = BoostSettings(
        max_depth=1, min_leaf_weight=1, row_sample=1.0, column_sample=0.05
    )

    def get_candidate_values(stage, param_name):
        return sorted(
            {
                params[param_name]
                for params in ALL_STAGES[stage - 1].candidates(boundary_settings)
            }
        )

    assert (
        get_candidate_values(2, "max_depth"),
        get_candidate_values(2, "min_leaf_weight"),
    ) == ([1, 2], [0, 1, 2])
    assert get_candidate_values(4, "min_split_gain") == [0, 0.05]
    assert (
        get_candidate_values(6, "row_sample"),
        get_candidate_values(6, "column_sample"),
    ) == ([0.95, 1], [0.05, 0.1])
    with pytest.raises(ValueError):
        SearchStage(("max_depth",))


def test_early_stopping_respects_patience_and_max_rounds():
    stopping = EarlyStopping(patience=2, max_rounds=6)
    assert stopping.end_of([5, 4, 4]) is None
    assert stopping.end_of([5, 4, 4, 4, 1]) == 4
    assert stopping.end_of([5, 6, 4, 6, 6]) == 5
    assert stopping.end_of([9, 8, 7, 6, 5, 4, 3]) == 6
    assert ErrorCurve([[5], [4], [4]]).best_rounds == 2
    with pytest.raises(ValueError):
        replace(stopping, patience=0)


def test_feature_selection_threshold_is_mean_nonzero_importance():
    ranking = rank_importance({"c": 6, "b": 3, "a": 3, "unused": 0, "d": 4})
    assert [entry["feature"] for entry in ranking] == ["c", "d", "a", "b"]
    assert [entry["selected"] for entry in ranking] == [True, False, False, False]
    assert select_predictors(ranking, ["a", "b", "c"]) == ["c"]
    assert select_predictors(rank_importance({"a": 2, "b": 2}), ["a", "b", "c"]) == [
        "a",
        "b",
        "c",
    ]
