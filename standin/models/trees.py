"""A regression tree over binned predictors, grown level-wise (Chen and Guestrin, 2016)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from standin.models.learner import BoostSettings

# Nodes are stored in level order. A row goes to node ``left`` if its bin for ``predictor`` is at most ``cut``, otherwise
# to ``left + 1``. A leaf points to itself and is ``open`` while it can still be split. ``rows`` and ``residuals`` are the
# count and residual sum of the sampled rows that reach a node, and ``value`` is its contribution to a prediction as a leaf.
NODE_DTYPE = np.dtype(
    [
        ("left", "<i4"),
        ("predictor", "<i4"),
        ("rows", "<i8"),
        ("residuals", "<f8"),
        ("value", "<f8"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("open", "?"),
    ],
    align=True,
)
Tree = np.ndarray

# An open leaf's best split over a subset of predictors, with totals for both children. The score is 0 if there is no split.
SPLIT_DTYPE = np.dtype(
    [
        ("score", "<f8"),
        ("predictor", "<i4"),
        ("cut", "<i4"),
        ("rows", "<i8", 2),
        ("residuals", "<f8", 2),
    ]
)
Splits = np.ndarray

# From this row count, a full-column comparison per split is faster than per-row split lookups in the top levels.
COMPARED_ROWS = 5000
COMPARED_LEVELS = 5

_NO_CUT = 255
# A split's gain must exceed this fraction of its children's score, as smaller gains can be floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def leaves(count: int) -> Tree:
    """Create ``count`` open leaves. A new tree is a single open leaf."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["left"], nodes["cut"], nodes["open"] = np.arange(count), _NO_CUT, True
    return nodes


def is_split(tree: Tree) -> np.ndarray:
    return tree["left"] != np.arange(len(tree))


def heap_indices(tree: Tree) -> np.ndarray:
    """Return each node's binary heap index: the root is 1 and the children of ``k`` are ``2k`` and ``2k + 1``."""
    indices = np.ones(len(tree), np.int64)
    for parent in np.flatnonzero(is_split(tree)):
        left = tree["left"][parent]
        indices[left : left + 2] = 2 * indices[parent], 2 * indices[parent] + 1
    return indices


def tree_depth(tree: Tree) -> int:
    return int(tree["depth"][-1])


def route_to_leaves(
    tree: Tree, bins: np.ndarray, nodes: np.ndarray | None = None, depth: int = 0
) -> np.ndarray:
    """Return the leaf index for each row of ``bins``, starting at the root or resuming from ``nodes`` at ``depth``."""
    nodes = np.zeros(len(bins), np.uint8) if nodes is None else nodes
    if len(bins) >= COMPARED_ROWS and depth < COMPARED_LEVELS:
        nodes = _route_top_levels(tree, bins, nodes.astype(np.uint8), depth)
        depth = COMPARED_LEVELS
    nodes = nodes.astype(np.intp)
    if depth >= tree_depth(tree):
        return nodes
    flat_bins = bins.ravel("F")
    row_indices = np.arange(len(bins))
    offsets = tree["predictor"] * np.intp(len(bins))
    left_children = tree["left"].astype(np.intp)
    cuts = tree["cut"].copy()
    for _ in range(depth, tree_depth(tree)):
        flat_indices = offsets.take(nodes)
        flat_indices += row_indices
        goes_right = flat_bins.take(flat_indices) > cuts.take(nodes)
        nodes = left_children.take(nodes)
        nodes += goes_right
    return nodes


def leaf_score(
    rows: np.ndarray, residuals: np.ndarray, settings: BoostSettings
) -> np.ndarray:
    """Return the reduction in regularized squared error for leaves with these row counts and residual sums."""
    score = _soft_threshold(residuals, settings)
    score *= score
    score /= _regularized_weight(rows, settings)
    return score


def grow_tree(
    tree: Tree, candidate_splits: Sequence[Splits], settings: BoostSettings
) -> Tree:
    """Close each open leaf, applying its best split across all predictor ranges if the gain is large enough.

    Ties go to the first range. Each leaf's value is its regularized mean residual times the learning rate.
    """
    best = candidate_splits[0]
    for candidate in candidate_splits[1:]:
        best = np.where(candidate["score"] > best["score"], candidate, best)
    rows = best["rows"].sum(axis=1)
    residuals = best["residuals"].sum(axis=1)
    should_split = (
        best["score"] * (1 - _ROUNDING_TOLERANCE)
        - leaf_score(rows, residuals, settings)
        > settings.min_split_gain
    )
    open_leaves = tree["open"].nonzero()[0]
    parents = open_leaves[should_split]
    best = best[should_split]

    nodes = leaves(len(tree) + 2 * len(parents))
    old, new = nodes[: len(tree)], nodes[len(tree) :]
    old[:] = tree
    old["open"], old["rows"][open_leaves], old["residuals"][open_leaves] = (
        False,
        rows,
        residuals,
    )
    old["left"][parents] = new["left"][::2]
    old["predictor"][parents], old["cut"][parents] = best["predictor"], best["cut"]
    new["rows"], new["residuals"], new["depth"] = (
        best["rows"].ravel(),
        best["residuals"].ravel(),
        old["depth"][-1] + 1,
    )
    new["open"] = (new["depth"] < settings.max_depth) & (
        new["rows"] >= 2 * settings.least_leaf_rows
    )
    mean = (
        np.sign(nodes["residuals"])
        * _soft_threshold(nodes["residuals"], settings)
        / _regularized_weight(nodes["rows"], settings)
    )
    nodes["value"] = settings.learning_rate * mean
    return nodes


def _route_top_levels(
    tree: Tree, bins: np.ndarray, nodes: np.ndarray, depth: int
) -> np.ndarray:
    """Advance ``nodes`` through the top levels in place. Parents precede children, so one pass covers every level."""
    parents = (
        is_split(tree) & (tree["depth"] >= depth) & (tree["depth"] < COMPARED_LEVELS)
    ).nonzero()[0]
    for parent, (left, predictor, cut) in zip(
        parents.tolist(), tree[["left", "predictor", "cut"]][parents].tolist()
    ):
        offsets = (bins[:, predictor] > cut).view(np.uint8)
        offsets += left - parent
        offsets *= (nodes == parent).view(np.uint8)
        nodes += offsets
    return nodes


def _soft_threshold(residuals: np.ndarray, settings: BoostSettings) -> np.ndarray:
    magnitudes = np.abs(residuals)
    magnitudes -= settings.l1_penalty
    return np.maximum(magnitudes, 0, out=magnitudes)


def _regularized_weight(rows: np.ndarray, settings: BoostSettings) -> np.ndarray:
    return np.maximum(rows, 1) + settings.l2_penalty
