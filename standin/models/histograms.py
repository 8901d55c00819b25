"""Build histograms by leaf, predictor and bin for one tree level, and find the best splits.

Only the sibling leaf with fewer rows is aggregated. The other's histogram is derived by subtraction
from the parent's. Residuals are multiples of a fixed power of two, so all sums and differences are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from standin.models.learner import BoostSettings
from standin.models.trees import SPLIT_DTYPE, Splits, Tree, leaf_score

# Below this many rows per bin, a leaf's raw rows take less space than its histogram.
ROWS_PER_BIN = 8
# At or above this row count, predictors are aggregated one at a time so the working set stays in the CPU cache.
MANY_ROWS = 1000
# Minimum rows per slot and bin pair for predictors to be aggregated in pairs.
ROWS_PER_BIN_PAIR = 4

# The left and right child sums for every cut.
_ChildArrays = tuple[np.ndarray, np.ndarray]


class LevelPlan(NamedTuple):
    """The aggregation plan for a tree's open leaves, which are indexed from 0 in node order.

    A *slot* is a node whose histogram is built directly from rows. For each slot, ``leaves`` holds its
    open-leaf index and its sibling's, or -1 if closed. ``parent_slots`` maps each open leaf of the
    previous level to the slot among its children, or -1 if there is none.
    """

    slot_of_node: np.ndarray
    leaves: np.ndarray
    parent_slots: np.ndarray | None

    @classmethod
    def of(cls, tree: Tree, before: Tree | None = None) -> LevelPlan:
        """Build the plan for a root-only tree, or for a tree just grown from ``before``."""
        if before is None:
            return cls(np.zeros(1, np.intp), np.array([[0], [-1]]), None)
        is_open = tree["open"]
        parents = before["open"].nonzero()[0]
        lefts = tree["left"][parents]
        has_slot = (lefts != parents) & (is_open[lefts] | is_open[lefts + 1])
        lefts = lefts[has_slot]
        right_is_smaller = tree["rows"][lefts + 1] < tree["rows"][lefts]
        nodes = np.array([lefts + right_is_smaller, lefts + ~right_is_smaller])
        slot_of_node = np.full(len(tree), -1)
        slot_of_node[nodes[0]] = np.arange(len(lefts))
        return cls(
            slot_of_node, _index_selected(is_open)[nodes], _index_selected(has_slot)
        )

    @property
    def n_slots(self) -> int:
        return self.leaves.shape[1]


class BinnedRows(NamedTuple):
    """Slots, residuals and bins for a set of rows. ``bins`` has shape (predictors, rows)."""

    slots: np.ndarray
    residuals: np.ndarray
    bins: np.ndarray

    def where(self, mask: np.ndarray) -> BinnedRows:
        indexes = mask.nonzero()[0]
        return BinnedRows(
            self.slots.take(indexes),
            self.residuals.take(indexes),
            self.bins.take(indexes, axis=1),
        )

    def cells(self, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat cell index and residual for every (predictor, row) pair."""
        cells = np.add.outer(
            np.arange(len(self.bins)) * max_bins,
            self.slots * np.intp(len(self.bins) * max_bins),
        )
        cells += self.bins
        return cells.ravel(), np.broadcast_to(self.residuals, cells.shape).ravel()


class SparseHistogram(NamedTuple):
    """Row counts and residual sums for non-empty cells, sorted by leaf or slot, then predictor, then bin."""

    cells: np.ndarray
    counts: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, rows: BinnedRows, max_bins: int) -> SparseHistogram:
        if len(rows.slots) < MANY_ROWS:
            cells, residuals = rows.cells(max_bins)
            return cls.filled(np.bincount(cells), np.bincount(cells, residuals))
        dense = _build_dense_histogram(rows, rows.slots.max() + 1, max_bins).ravel()
        return cls.filled(dense.imag.astype(np.int64), dense.real)

    @classmethod
    def filled(cls, counts: np.ndarray, residuals: np.ndarray) -> SparseHistogram:
        cells = counts.astype(bool).nonzero()[0]
        return cls(
            cells, counts.take(cells), residuals.take(cells).astype(float, copy=False)
        )

    def take(self, indexes: np.ndarray) -> SparseHistogram:
        return SparseHistogram(
            self.cells.take(indexes),
            self.counts.take(indexes),
            self.residuals.take(indexes),
        )

    def narrowed(self) -> SparseHistogram:
        """Downcast cells and counts to the smallest integer dtypes to reduce transfer size."""
        return SparseHistogram(
            _downcast(self.cells), _downcast(self.counts), self.residuals
        )

    def widened(self) -> SparseHistogram:
        """Upcast cells and counts back to the dtypes used for computation."""
        return SparseHistogram(
            self.cells.astype(np.intp), self.counts.astype(np.int64), self.residuals
        )

    def renumbered(self, new_indexes: np.ndarray, stride: int) -> SparseHistogram:
        """Reindex each leaf or slot of ``stride`` cells, dropping those mapped to -1 and any empty cells."""
        offsets = (
            np.where(
                new_indexes < 0,
                -len(new_indexes),
                new_indexes - np.arange(len(new_indexes)),
            )
            * stride
        )
        cells = self.cells + offsets.take(self.cells // stride)
        return self._replace(cells=cells).take(
            ((cells >= 0) & (self.counts > 0)).nonzero()[0]
        )


class CumulativeHistogram(NamedTuple):
    """Row counts and residual sums to the left of every cut, indexed by leaf or slot, predictor and cut.

    A shallow tree has few leaves and most cells are populated, so dense arrays are cheaper than sparse ones.
    """

    counts: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, rows: BinnedRows, n_slots: int, max_bins: int) -> CumulativeHistogram:
        left_sums = _build_dense_histogram(rows, n_slots, max_bins).cumsum(axis=2)
        return cls(
            left_sums.imag.astype(np.min_scalar_type(len(rows.slots)), "C"),
            np.ascontiguousarray(left_sums.real),
        )

    @classmethod
    def total(cls, histograms: Sequence[CumulativeHistogram]) -> CumulativeHistogram:
        return cls(
            *(sum(arrays[1:], arrays[0].astype(float)) for arrays in zip(*histograms))
        )

    def with_siblings(
        self, before: CumulativeHistogram | None, level: LevelPlan
    ) -> CumulativeHistogram:
        """Return histograms for all open leaves, deriving siblings by subtraction from the parents in ``before``."""
        if level.parent_slots is None:
            return self

        def derive_leaf_sums(slot_sums: np.ndarray, parents: np.ndarray) -> np.ndarray:
            # Closed leaves have index -1, so they are written to an extra trailing entry that is dropped.
            leaf_sums = np.empty((level.leaves.max() + 2, *slot_sums.shape[1:]))
            leaf_sums[level.leaves[0]], leaf_sums[level.leaves[1]] = (
                slot_sums,
                parents[level.parent_slots >= 0] - slot_sums,
            )
            return leaf_sums[:-1]

        return CumulativeHistogram(*map(derive_leaf_sums, self, before))

    def best_splits(self, predictors: np.ndarray, settings: BoostSettings) -> Splits:
        """Return the best split for each leaf.

        Matches the sparse ``best_splits``, since the cut at an empty bin can only tie with a lower cut.
        """
        n_leaves, _, max_bins = self.counts.shape
        rows, residuals = (
            (left, left[:, -1:] - left)
            for left in (array.reshape(n_leaves, -1) for array in self)
        )
        scores = _score_cuts(rows, residuals, settings)
        cells = scores.argmax(axis=1)
        best_indexes = np.arange(n_leaves), cells
        return _build_splits(
            scores,
            rows,
            residuals,
            best_indexes,
            predictors[cells // max_bins],
            cells % max_bins,
        )


class PartialHistogram(NamedTuple):
    """A block's shuffle output for one predictor range: histograms for large leaves and raw rows for small ones."""

    sums: SparseHistogram
    rows: BinnedRows


def build_partial_histograms(
    rows: BinnedRows, widths: Sequence[int], max_bins: int
) -> Iterator[PartialHistogram]:
    """Yield a partial histogram for each predictor range, with range sizes given by ``widths``.

    A partial histogram is never larger than the rows it summarizes, regardless of tree depth.
    """
    is_large = np.bincount(rows.slots) >= ROWS_PER_BIN * max_bins
    small_rows = rows.where(~is_large.take(rows.slots))
    start = 0
    # Aggregate small leaves into one extra slot and then drop it, which is cheaper than copying all the other rows.
    original_slots = np.append(is_large.nonzero()[0], -1)
    slots = np.where(is_large, _index_selected(is_large), len(original_slots) - 1).take(
        rows.slots
    )
    for width in widths:
        histogram = SparseHistogram.of(
            BinnedRows(slots, rows.residuals, rows.bins[start : start + width]),
            max_bins,
        )
        raw_rows = BinnedRows(
            _downcast(small_rows.slots),
            small_rows.residuals,
            small_rows.bins[start : start + width],
        )
        yield PartialHistogram(
            histogram.renumbered(original_slots, width * max_bins).narrowed(), raw_rows
        )
        start += width


class HistogramAccumulator:
    """Incrementally merges the partial histograms from all blocks for one predictor range."""

    def __init__(self, n_slots: int, width: int, max_bins: int) -> None:
        size = n_slots * width * max_bins
        self._max_bins = max_bins
        self._counts = np.zeros(size, np.int64)
        self._residuals = np.zeros(size)

    def add(self, share: PartialHistogram) -> None:
        cells = share.sums.cells.astype(np.intp)
        self._counts[cells] += share.sums.counts
        self._residuals[cells] += share.sums.residuals
        cells, residuals = share.rows.cells(self._max_bins)
        np.add.at(self._counts, cells, 1)
        # The ``add.at`` fast path requires NumPy's built-in dtype instance, but an unpickled array holds a copy.
        np.add.at(self._residuals, cells, residuals.view(float))

    def sums(self) -> SparseHistogram:
        return SparseHistogram.filled(self._counts, self._residuals)


def with_siblings(
    slot_sums: SparseHistogram,
    before: SparseHistogram | None,
    level: LevelPlan,
    stride: int,
) -> SparseHistogram:
    """Return histograms for all open leaves, deriving siblings by subtraction from the parents in ``before``."""
    if level.parent_slots is None:
        return slot_sums
    siblings = before.renumbered(level.parent_slots, stride)
    index_by_cell = np.empty(level.n_slots * stride, np.int32)
    index_by_cell[siblings.cells] = np.arange(len(siblings.cells), dtype=np.int32)
    indexes = index_by_cell.take(slot_sums.cells).astype(np.intp)
    siblings.counts[indexes] -= slot_sums.counts
    siblings.residuals[indexes] -= slot_sums.residuals
    parts = slot_sums.renumbered(level.leaves[0], stride), siblings.renumbered(
        level.leaves[1], stride
    )
    merged = SparseHistogram(*map(np.concatenate, zip(*parts)))
    return merged.take(merged.cells.argsort(kind="stable"))


def best_splits(
    histogram: SparseHistogram,
    predictors: np.ndarray,
    max_bins: int,
    settings: BoostSettings,
) -> Splits:
    """Return the best split for each leaf over ``predictors``, which are in ascending order.

    Ties are broken by first predictor, then lowest cut.
    """
    if not len(histogram.cells):
        return np.zeros(1, SPLIT_DTYPE)
    # Cells for each (leaf, predictor) are contiguous, so cumulative sums give the left side of every cut.
    segments = histogram.cells // max_bins
    offsets = np.searchsorted(segments, np.arange(segments[-1] + 2))
    leaf_starts = offsets[: -1 : len(predictors)]
    leaf_sizes = np.diff(offsets[:: len(predictors)])

    def compute_child_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        increments = values.astype(float)
        totals = np.add.reduceat(increments, offsets[:-1])
        increments[offsets[1:-1]] -= totals[:-1]
        left = increments.cumsum()
        return left, totals[:: len(predictors)].repeat(leaf_sizes) - left

    rows = compute_child_sums(histogram.counts)
    residuals = compute_child_sums(histogram.residuals)
    scores = _score_cuts(rows, residuals, settings)
    max_scores = np.maximum.reduceat(scores, leaf_starts)
    tied = (scores == max_scores.repeat(leaf_sizes)).nonzero()[0]
    best_indexes = tied[np.searchsorted(tied, leaf_starts)]
    split_predictors = predictors[segments[best_indexes] % len(predictors)]
    cuts = histogram.cells[best_indexes] % max_bins
    return _build_splits(scores, rows, residuals, best_indexes, split_predictors, cuts)


def _score_cuts(
    rows: _ChildArrays, residuals: _ChildArrays, settings: BoostSettings
) -> np.ndarray:
    scores = leaf_score(rows[0], residuals[0], settings)
    scores += leaf_score(rows[1], residuals[1], settings)
    scores *= np.minimum(*rows) >= settings.least_leaf_rows
    return scores


def _build_splits(
    scores: np.ndarray,
    rows: _ChildArrays,
    residuals: _ChildArrays,
    indexes: np.ndarray | tuple,
    predictors: np.ndarray,
    cuts: np.ndarray,
) -> Splits:
    splits = np.empty(len(cuts), SPLIT_DTYPE)
    splits["score"], splits["predictor"], splits["cut"] = (
        scores[indexes],
        predictors,
        cuts,
    )
    for side in (0, 1):
        splits["rows"][:, side], splits["residuals"][:, side] = (
            rows[side][indexes],
            residuals[side][indexes],
        )
    return splits


def _build_dense_histogram(rows: BinnedRows, n_slots: int, max_bins: int) -> np.ndarray:
    """Sum residuals by slot, predictor and bin. Counts are stored in the imaginary part so one addition updates both."""
    values = rows.residuals + 1j
    offsets = rows.slots * np.intp(max_bins)
    width = len(rows.bins)
    totals = np.zeros((width, n_slots * max_bins), complex)
    cells = np.empty_like(offsets)
    n_paired = (
        width - width % 2
        if len(offsets) >= ROWS_PER_BIN_PAIR * totals.shape[1] * max_bins
        else 0
    )
    if n_paired:
        _add_in_pairs(totals[:n_paired], offsets, rows.bins, values, max_bins)
    for total, bins in zip(totals[n_paired:], rows.bins[n_paired:]):
        np.add.at(total, np.add(offsets, bins, out=cells), values)
    return totals.reshape(width, n_slots, max_bins).swapaxes(0, 1)


def _add_in_pairs(
    totals: np.ndarray,
    offsets: np.ndarray,
    bins: np.ndarray,
    values: np.ndarray,
    max_bins: int,
) -> None:
    """Build a joint histogram per predictor pair, adding each row once, and write its marginals to ``totals``."""
    joint = np.empty((totals.shape[1] // max_bins, max_bins, max_bins), complex)
    cells = np.empty_like(offsets)
    index_dtype = np.min_scalar_type(joint.size)
    joint_offsets = (offsets * max_bins).astype(index_dtype)
    for i in range(0, len(totals), 2):
        joint_cells = np.multiply(bins[i], max_bins, dtype=index_dtype)
        joint_cells += bins[i + 1]
        joint_cells += joint_offsets
        cells[:], joint[:] = joint_cells, 0
        np.add.at(joint.ravel(), cells, values)
        totals[i], totals[i + 1] = joint.sum(axis=2).ravel(), joint.sum(axis=1).ravel()


def _index_selected(mask: np.ndarray) -> np.ndarray:
    return np.where(mask, mask.cumsum() - 1, -1)


def _downcast(array: np.ndarray) -> np.ndarray:
    return array.astype(np.min_scalar_type(array.max(initial=0)))
