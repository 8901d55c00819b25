"""Task logic for one pass over the training data, which adds a level to every growing tree."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from typing import NamedTuple

import numpy as np

from standin.functions.hashing import mix64
from standin.models.histograms import (
    CumulativeHistogram,
    LevelPlan,
    BinnedRows,
    PartialHistogram,
    SparseHistogram,
    HistogramAccumulator,
    best_splits,
    build_partial_histograms,
    with_siblings,
)
from standin.models.learner import BoostSettings
from standin.models.training_set import Block
from standin.models.trees import Splits, Tree, tree_depth, route_to_leaves

# Results are keyed by (model index, predictor range). A model's squared error uses the sentinel range ERROR.
Key = tuple[int, int]
ERROR = -1


class ModelSpec(NamedTuple):
    settings: BoostSettings
    held_out: int | None
    base: float


@dataclass(frozen=True)
class BoostSetup:
    """The models and their shared configuration: residual quantization ``unit``, binning and predictor ranges."""

    models: Sequence[ModelSpec]
    unit: float
    width: int
    max_bins: int
    n_ranges: int

    def ranges(self, index: int, round_no: int) -> list[np.ndarray]:
        """Return the predictors sampled for a model's tree, sorted and split into independently reduced ranges."""
        settings = self.models[index].settings
        return _sample_predictor_ranges(
            self.width, self.n_ranges, settings.seed, round_no, settings.column_sample
        )


class ModelProgress(NamedTuple):
    """A model's per-row state in a block: the prediction from finished trees and the node in the current tree.

    ``nodes`` holds the node each row reaches within ``depth`` levels.
    """

    predictions: np.ndarray
    nodes: np.ndarray
    depth: int = 0

    @classmethod
    def at_root(cls, predictions: np.ndarray) -> ModelProgress:
        return cls(predictions, np.zeros(len(predictions), np.uint8))


class BlockState(NamedTuple):
    """A block and the progress of its assigned models, keyed by model index."""

    block: Block
    progress: Mapping[int, ModelProgress]


class GrowingTree(NamedTuple):
    tree: Tree
    level: LevelPlan


class LeafHistograms(NamedTuple):
    """Histograms of all open leaves for one predictor range, cached by the reducer for the next level."""

    sums: SparseHistogram

    def widened(self) -> LeafHistograms:
        return LeafHistograms(self.sums.widened())


ReducerOutput = LeafHistograms | Splits | float


@dataclass(frozen=True)
class TrainingPass:
    """One pass over the training data.

    ``growing`` holds this round's unfinished trees. ``ended`` holds trees from the previous round
    that have not yet been added to the predictions.
    """

    setup: BoostSetup
    round_no: int
    growing: Mapping[int, GrowingTree]
    ended: Mapping[int, Tree]

    def advance(self, state: BlockState) -> BlockState:
        """Route each row to its current leaf and update its predictions with the finished trees."""
        bins = state.block.bins
        progress = dict(state.progress)
        for index, (predictions, nodes, depth) in state.progress.items():
            if (tree := self.ended.get(index)) is not None:
                progress[index] = ModelProgress.at_root(
                    predictions
                    + tree["value"].take(route_to_leaves(tree, bins, nodes, depth))
                )
            elif (
                index in self.growing
                and tree_depth(tree := self.growing[index].tree) > depth
            ):
                nodes = route_to_leaves(tree, bins, nodes, depth).astype(
                    np.min_scalar_type(len(tree))
                )
                progress[index] = ModelProgress(predictions, nodes, tree_depth(tree))
        return BlockState(state.block, progress)

    def share_out(
        self, state: BlockState
    ) -> Iterator[tuple[Key, PartialHistogram | float]]:
        """Yield a block's squared errors and partial histograms to be shuffled to the reducers."""
        yield from self._errors(state)
        for index, ranges, rows in self._slot_rows(state):
            for range_no, histogram in enumerate(
                build_partial_histograms(rows, [*map(len, ranges)], self.setup.max_bins)
            ):
                yield (index, range_no), histogram

    def add_up(
        self, records: Iterable[tuple[Key, PartialHistogram | float]]
    ) -> Iterator[tuple[Key, SparseHistogram | float]]:
        """Aggregate the squared errors and partial histograms from all blocks by key on a reducer."""
        accumulators, errors = {}, defaultdict(list)
        for key, value in records:
            if key[1] == ERROR:
                errors[key].append(value)
                continue
            if key not in accumulators:
                accumulators[key] = HistogramAccumulator(
                    self.growing[key[0]].level.n_slots,
                    len(self._range(key)),
                    self.setup.max_bins,
                )
            accumulators[key].add(value)
        yield from (
            (key, math.fsum(block_errors)) for key, block_errors in errors.items()
        )
        yield from ((key, acc.sums()) for key, acc in accumulators.items())

    def add_up_alone(
        self, state: BlockState
    ) -> Iterator[tuple[Key, SparseHistogram | float]]:
        """Compute the same totals as ``add_up`` for a single block with all predictors in one range."""
        yield from self._errors(state)
        yield from (
            ((index, 0), SparseHistogram.of(rows, self.setup.max_bins))
            for index, _, rows in self._slot_rows(state)
        )

    def sum_up(
        self, state: BlockState
    ) -> Iterator[tuple[Key, CumulativeHistogram | float]]:
        """Yield a block's squared errors and cumulative histograms (never rows) to be collected without a shuffle."""
        yield from self._errors(state)
        for index, _, rows in self._slot_rows(state):
            yield (index, 0), CumulativeHistogram.of(
                rows, self.growing[index].level.n_slots, self.setup.max_bins
            )

    def decide(
        self,
        records: Iterable[tuple[Key, CumulativeHistogram | float]],
        parents: Mapping[Key, CumulativeHistogram],
    ) -> tuple[dict[Key, Splits | float], dict[Key, CumulativeHistogram]]:
        """Merge the collected block outputs and return the results and the histograms for the next level.

        ``parents`` holds the histograms from the previous pass.
        """
        by_key = defaultdict(list)
        results = {}
        histograms = {}
        for key, value in records:
            by_key[key].append(value)
        for key, block_values in by_key.items():
            if key[1] == ERROR:
                results[key] = math.fsum(block_values)
                continue
            histograms[key] = CumulativeHistogram.total(block_values).with_siblings(
                parents.get(key), self.growing[key[0]].level
            )
            results[key] = histograms[key].best_splits(
                self._range(key), self.setup.models[key[0]].settings
            )
        return results, histograms

    def complete(
        self, records: Iterable[tuple[Key, LeafHistograms | SparseHistogram | float]]
    ) -> Iterator[tuple[Key, LeafHistograms | float]]:
        """Yield histograms for all open leaves, along with this pass's squared errors.

        In ``records``, the previous pass's cached histograms must precede this pass's totals.
        """
        parents = {}
        for key, value in records:
            if isinstance(value, LeafHistograms):
                parents[key] = value.sums
            elif key[1] != ERROR:
                stride = len(self._range(key)) * self.setup.max_bins
                yield key, LeafHistograms(
                    with_siblings(
                        value,
                        parents.pop(key, None),
                        self.growing[key[0]].level,
                        stride,
                    )
                )
            elif self.ended:
                yield key, value

    def choose(
        self, record: tuple[Key, LeafHistograms | float]
    ) -> tuple[Key, Splits | float]:
        """Return the best splits for a predictor range. Squared errors pass through unchanged."""
        key, value = record
        if key[1] == ERROR:
            return record
        return key, best_splits(
            value.sums,
            self._range(key),
            self.setup.max_bins,
            self.setup.models[key[0]].settings,
        )

    def hand_on(
        self, records: Iterable[tuple[Key, PartialHistogram | float]]
    ) -> Iterator[tuple[Key, SparseHistogram | float]]:
        """Aggregate a reducer's input and downcast the totals for the union with its cached histograms."""
        return (
            (key, total if key[1] == ERROR else total.narrowed())
            for key, total in self.add_up(records)
        )

    def settle(
        self, records: Iterable[tuple[Key, ReducerOutput | SparseHistogram]]
    ) -> Iterator[tuple[Key, ReducerOutput]]:
        """Yield a reducer's results and histograms to cache, given its previous output and the totals from ``hand_on``.

        Cached histograms dominate data transfer for deep trees, so they are downcast, and omitted at a tree's last level.
        """
        widened = (
            (key, value if key[1] == ERROR else value.widened())
            for key, value in records
            if not isinstance(value, Splits)
        )
        for key, value in self.complete(widened):
            yield self.choose((key, value))
            if key[1] != ERROR and not self._is_last_level(key[0]):
                yield key, LeafHistograms(value.sums.narrowed())

    @property
    def needs_parents(self) -> bool:
        return any(
            growing_tree.level.parent_slots is not None
            for growing_tree in self.growing.values()
        )

    def _is_last_level(self, index: int) -> bool:
        return (
            tree_depth(self.growing[index].tree) + 1
            >= self.setup.models[index].settings.max_depth
        )

    def _range(self, key: Key) -> np.ndarray:
        return self.setup.ranges(key[0], self.round_no)[key[1]]

    def _errors(self, state: BlockState) -> Iterator[tuple[Key, float]]:
        for index in state.progress.keys() & self.ended.keys():
            held_out = self.setup.models[index].held_out
            errors = state.block.labels - state.progress[index].predictions
            eval_errors = (
                errors if held_out is None else errors[state.block.folds == held_out]
            )
            yield (index, ERROR), float(np.square(eval_errors).sum())

    def _slot_rows(
        self, state: BlockState
    ) -> Iterator[tuple[int, list[np.ndarray], BinnedRows]]:
        """For each growing tree, yield its model index, predictor ranges and the sampled rows that belong to a slot."""
        block = state.block
        unit = self.setup.unit
        draw_uniform = cache(partial(_hash_uniform, state.block.keys))

        @cache
        def is_sampled(seed: int, fraction: float, held_out: int | None) -> np.ndarray:
            mask = (
                draw_uniform(seed, self.round_no) < fraction
                if fraction < 1
                else np.ones(len(block.keys), bool)
            )
            return mask if held_out is None else mask & (block.folds != held_out)

        for index in state.progress.keys() & self.growing.keys():
            (settings, held_out, _), (predictions, nodes, _) = (
                self.setup.models[index],
                state.progress[index],
            )
            slot_of_node = self.growing[index].level.slot_of_node
            ranges = self.setup.ranges(index, self.round_no)
            is_used = (slot_of_node >= 0).take(nodes) & is_sampled(
                settings.seed, settings.row_sample, held_out
            )
            rows = is_used.nonzero()[0]
            predictors = np.concatenate(ranges)
            residuals = (
                np.rint((block.labels.take(rows) - predictions.take(rows)) / unit)
                * unit
            )
            bins = np.empty((len(predictors), len(rows)), block.bins.dtype)
            for predictor, predictor_bins in zip(predictors, bins):
                block.bins[:, predictor].take(rows, out=predictor_bins, mode="clip")
            yield index, ranges, BinnedRows(
                slot_of_node.take(nodes.take(rows)), residuals, bins
            )


def _hash_uniform(keys: np.ndarray, seed: int, round_no: int) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1) that depends only on the key, seed and round."""
    return (
        mix64(keys ^ mix64(np.array([(seed << 32) + round_no]).view(np.uint64)))
        >> np.uint64(11)
    ) / 2**53


@lru_cache(maxsize=64)
def _sample_predictor_ranges(
    width: int, n_ranges: int, seed: int, round_no: int, fraction: float
) -> list[np.ndarray]:
    sampled = np.argsort(
        _hash_uniform(np.arange(width, dtype=np.uint64), seed, round_no)
    )[: max(1, round(fraction * width))]
    return np.array_split(np.sort(sampled), min(n_ranges, len(sampled)))
