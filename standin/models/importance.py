"""Feature importance ranking and feature selection based on split counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

Ranking = list[dict[str, Any]]


def rank_importance(split_counts: Mapping[str, int]) -> Ranking:
    """Rank the used predictors by descending split count, marking those above the mean as ``selected``."""
    used = sorted(
        (name for name in split_counts if split_counts[name] > 0),
        key=lambda name: (-split_counts[name], name),
    )
    total = sum(split_counts.values())
    return [
        {
            "feature": name,
            "splits": split_counts[name],
            "importance_rank": rank,
            "selected": split_counts[name] * len(used) > total,
        }
        for rank, name in enumerate(used, start=1)
    ]


def select_predictors(ranking: Ranking, predictors: Sequence[str]) -> list[str]:
    """Return the selected ``predictors`` in their original order, or all of them if none is selected."""
    selected = {entry["feature"] for entry in ranking if entry["selected"]}
    return [name for name in predictors if name in selected] or list(predictors)
