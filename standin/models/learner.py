"""Hyperparameters and the predictor bin limit for gradient-boosted regression trees."""

from __future__ import annotations

from dataclasses import dataclass, replace

MAX_BINS = 64


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for boosting with squared-error loss. The defaults define the general-purpose model."""

    rounds: int = 200
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_weight: int = 1
    min_split_gain: float = 0.0
    row_sample: float = 0.8
    column_sample: float = 0.8
    l1_penalty: float = 1.0
    l2_penalty: float = 1.0
    seed: int = 27

    @property
    def least_leaf_rows(self) -> int:
        """The minimum rows per leaf, which is at least 1 regardless of ``min_leaf_weight``."""
        return max(self.min_leaf_weight, 1)

    def without_rounds(self) -> BoostSettings:
        """Return normalized per-tree settings, used to deduplicate equivalent models before fitting."""
        return replace(self, rounds=0, min_leaf_weight=self.least_leaf_rows)
