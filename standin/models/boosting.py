"""Train many gradient-boosted models together so that they share each pass over the training data.

Rows stay partitioned on the executors, along with each model's predictions and each row's node in
the current tree. In each pass, every block builds histograms for one level of every tree, across all
candidates and folds. The histograms are shuffled by tree and predictor range, and each reducer
returns only the best splits for its ranges. Histograms too small to justify a shuffle are collected
to the driver instead. Predictions are updated with each tree before the next one is started.

Sampling is hash-based and residual sums are exact, so the trees are deterministic regardless of
partitioning or task retries.
"""

from __future__ import annotations

import gc
import math
from collections import ChainMap
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import batched, chain, zip_longest

import numpy as np
from pyspark import RDD, StorageLevel

from standin.concurrency import run_concurrently
from standin.models.block_files import mapped_copies
from standin.models.histograms import LevelPlan
from standin.models.learner import BoostSettings
from standin.models.passes import (
    ERROR,
    GrowingTree,
    Key,
    LeafHistograms,
    ModelSpec,
    TrainingPass,
    ModelProgress,
    BoostSetup,
    BlockState,
)
from standin.models.training_set import Block, TrainingSet, block_count
from standin.models.trees import Splits, Tree, grow_tree, leaves

# Maximum predictions held by one task (rows in its block times number of models).
MAX_PREDICTIONS_PER_TASK = 1 << 23
# A histogram cell holds the sums for one (leaf, predictor, bin) in at most 16 bytes. These are the approximate limit
# on cells per reducer, and the limit on cells collected from all blocks in a pass that skips the shuffle.
MAX_CELLS_PER_REDUCER = 1 << 23
COLLECTED_CELLS = 1 << 22
# Recomputing a few levels is cheaper than persisting a block's state. Persist once the models on a core have grown
# this many levels in total, subject to a minimum number of passes in between.
LEVELS_PER_STATE = 24
MIN_PASSES_PER_STATE = 3
# Maximum models per batch when they do not need to train in lockstep.
BATCH_MODELS = 30
# For single-block training: the maximum models whose histograms a task holds, and the rounds run per task.
MAX_MODELS_PER_TASK = 8
TASK_ROUNDS = 50
JOBS_PER_CHECKPOINT = 24

# Maps each model index to the tree added in a round and the resulting sum of squared errors.
_RoundResult = Mapping[int, tuple[Tree | None, float]]


@dataclass
class Fit:
    """A model trained on every fold except ``held_out``, or on all rows if that is None.

    ``errors`` records the mean squared error after each round, on the held-out fold if there is one
    and on all rows otherwise. ``trees`` is only populated for models trained on all rows.
    """

    settings: BoostSettings
    held_out: int | None = None
    errors: list[float] = field(default_factory=list)
    trees: list[Tree] = field(default_factory=list)


def boost(
    training: TrainingSet, fits: Sequence[Fit], should_stop: Callable[[], bool] = bool
) -> None:
    """Train all ``fits`` for their configured rounds, stopping early if ``should_stop`` returns True after a round."""
    models = [
        ModelSpec(fit.settings, fit.held_out, training.label_mean(fit.held_out))
        for fit in fits
    ]
    run = (
        _across_blocks
        if training.blocks.getNumPartitions() > 1
        else _boost_single_block
    )
    with closing(run(training, models)) as rounds:
        for round_result in rounds:
            for index, (tree, error) in round_result.items():
                fits[index].errors.append(
                    error / training.size_of(fits[index].held_out)
                )
                fits[index].trees += [] if tree is None else [tree]
            if should_stop():
                return


def boost_concurrently(training: TrainingSet, fits: Sequence[Fit]) -> None:
    """Like ``boost``, but for fits that do not need to train in lockstep.

    With multiple blocks, fits are batched by maximum depth. This way no pass carries predictions for
    shallower trees that have already finished, shallow batches avoid the shuffle, and one batch's
    tasks run while another's splits are being selected.
    """
    if training.blocks.getNumPartitions() == 1:
        boost(training, fits)
        return
    batches = []
    for depth in sorted({fit.settings.max_depth for fit in fits}, reverse=True):
        depth_fits = [fit for fit in fits if fit.settings.max_depth == depth]
        batches += batched(
            depth_fits,
            math.ceil(len(depth_fits) / math.ceil(len(depth_fits) / BATCH_MODELS)),
        )
    run_concurrently(
        training.rows.sparkSession,
        [partial(boost, training, batch) for batch in batches],
    )


def _run_rounds(
    setup: BoostSetup,
    model_indexes: Collection[int],
    rounds: range,
    run: Callable[[TrainingPass], Mapping[Key, Splits | float]],
) -> Iterator[_RoundResult]:
    """Train the given models for ``rounds``, calling ``run`` to execute each pass.

    A round's errors are computed in the pass that follows it.
    """
    ended, root = {}, leaves(1)
    for round_no in range(rounds.start, rounds.stop + 1):
        active = (
            index
            for index in model_indexes
            if round_no < min(setup.models[index].settings.rounds, rounds.stop)
        )
        growing = dict.fromkeys(active, GrowingTree(root, LevelPlan.of(root)))
        finished = {}
        while growing or ended:
            results = run(TrainingPass(setup, round_no, growing, ended))
            if ended:
                output_trees = {
                    index: tree
                    for index, tree in ended.items()
                    if setup.models[index].held_out is None
                }
                yield {
                    index: (output_trees.get(index), results[index, ERROR])
                    for index in ended
                }
            previous, growing, ended = growing, {}, {}
            for index, (tree, _) in previous.items():
                candidate_splits = [
                    results[index, range_no]
                    for range_no in range(len(setup.ranges(index, round_no)))
                ]
                grown = grow_tree(tree, candidate_splits, setup.models[index].settings)
                if grown["open"].any():
                    growing[index] = GrowingTree(grown, LevelPlan.of(grown, tree))
                else:
                    finished[index] = grown
        ended = finished


def _across_blocks(
    training: TrainingSet, models: Sequence[ModelSpec]
) -> Iterator[_RoundResult]:
    """Train across multiple blocks, running one Spark job per pass.

    Each block emits its own histograms, so work is parallelized over models first and blocks second.
    """
    cores = training.blocks.context.defaultParallelism
    n_blocks = min(
        block_count(training.size, math.ceil(cores / len(models))),
        training.blocks.getNumPartitions(),
    )
    cells = [_max_histogram_cells(training, model.settings) for model in models]
    use_collect = sum(cells) * n_blocks <= COLLECTED_CELLS
    n_ranges = (
        1
        if use_collect
        else max(2, math.ceil(max(cells) / MAX_CELLS_PER_REDUCER), cores // len(models))
    )
    setup = _build_setup(training, models, min(n_ranges, len(training.predictors)))
    n_reducers = min(
        len(models) * setup.n_ranges,
        cores * math.ceil(sum(cells) / MAX_CELLS_PER_REDUCER / cores),
    )
    n_groups = _group_count(training, models, n_blocks, 1)
    aggregator = (
        _CollectAggregator()
        if use_collect
        else _ShuffleAggregator(setup.n_ranges, n_reducers)
    )
    persist_interval = max(
        MIN_PASSES_PER_STATE,
        LEVELS_PER_STATE // math.ceil(len(models) / max(cores // n_blocks, 1)),
    )
    uncached_steps: list[TrainingPass] = []

    def run(step: TrainingPass) -> Mapping[Key, Splits | float]:
        steps = [
            *(
                replace(previous, growing={})
                for previous in uncached_steps
                if previous.ended
            ),
            step,
        ]
        next_states = states.present.map(partial(_advance_state, steps))
        uncached_steps.append(step)
        if len(uncached_steps) == persist_interval or not states.present.is_cached:
            states.follow(next_states)
            uncached_steps.clear()
        return aggregator.results(step, next_states)

    with mapped_copies(
        training.rows.sparkSession,
        _replicate_blocks(training.blocks, n_blocks, 1),
        n_groups,
    ) as mapped:
        blocks = mapped or _replicate_blocks(training.blocks, n_blocks, n_groups)
        with closing(
            _CacheChain(_initial_states(blocks, models, n_groups), JOBS_PER_CHECKPOINT)
        ) as states, closing(aggregator):
            yield from _run_rounds(
                setup,
                range(len(models)),
                range(max(model.settings.rounds for model in models)),
                run,
            )


@cache
def _freeze_imports() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Workers run the collector after every task, and scanning all imported libraries would take
    longer than building a pass's histograms.
    """
    gc.freeze()


def _advance_state(steps: Iterable[TrainingPass], state: BlockState) -> BlockState:
    _freeze_imports()
    for step in steps:
        state = step.advance(state)
    return state


def _max_histogram_cells(training: TrainingSet, settings: BoostSettings) -> int:
    """Return the cell count for the last level of a full tree, where one leaf per sibling pair is aggregated."""
    return (
        min(2 ** max(settings.max_depth - 2, 0), training.size)
        * len(training.predictors)
        * training.max_bins
    )


class _ShuffleAggregator:
    """Aggregates each level's histograms on reducers and caches them for subtraction at the next level."""

    def __init__(self, n_ranges: int, n_reducers: int) -> None:
        self._kept = _CacheChain()
        self._partitioner = (n_reducers, lambda key: key[0] * n_ranges + key[1])

    def results(
        self, step: TrainingPass, states: RDD[BlockState]
    ) -> Mapping[Key, Splits | float]:
        shuffled = states.flatMap(step.share_out).partitionBy(*self._partitioner)
        totals = shuffled.mapPartitions(step.hand_on, preservesPartitioning=True)
        # Both RDDs have the same partitioner, so the union combines matching partitions without a shuffle.
        totals = self._kept.present.union(totals) if step.needs_parents else totals
        reduced = self._kept.follow(
            totals.mapPartitions(step.settle, preservesPartitioning=True)
        )
        return dict(
            reduced.filter(
                lambda record: not isinstance(record[1], LeafHistograms)
            ).collect()
        )

    def close(self) -> None:
        self._kept.close()


class _CollectAggregator:
    """Collects per-block histograms (never rows) to the driver, so each pass is a single stage."""

    def __init__(self) -> None:
        self._kept = {}

    def results(
        self, step: TrainingPass, states: RDD[BlockState]
    ) -> Mapping[Key, Splits | float]:
        results, self._kept = step.decide(
            states.flatMap(step.sum_up).collect(), self._kept
        )
        return results

    def close(self) -> None:
        self._kept = {}


def _boost_single_block(
    training: TrainingSet, models: Sequence[ModelSpec]
) -> Iterator[_RoundResult]:
    """Train on a single block. No shuffle is needed, so each job runs the passes for many rounds."""
    setup = _build_setup(training, models, 1)
    n_groups = _group_count(
        training, models, 1, math.ceil(len(models) / MAX_MODELS_PER_TASK)
    )
    initial = _initial_states(
        _replicate_blocks(training.blocks, 1, n_groups), models, n_groups
    )
    with closing(
        _CacheChain(initial.map(lambda state: (state, [])), JOBS_PER_CHECKPOINT)
    ) as states:
        for start in range(
            0, max(model.settings.rounds for model in models), TASK_ROUNDS
        ):
            rounds = range(start, start + TASK_ROUNDS)
            results = states.follow(
                states.present.keys().map(partial(_run_local_rounds, setup, rounds))
            )
            yield from (
                ChainMap(*groups)
                for groups in zip_longest(*results.values().collect(), fillvalue={})
            )


def _run_local_rounds(
    setup: BoostSetup, rounds: range, state: BlockState
) -> tuple[BlockState, list[_RoundResult]]:
    histograms = []

    def run(step: TrainingPass) -> Mapping[Key, Splits | float]:
        nonlocal state, histograms
        state = step.advance(state)
        histograms = list(
            step.complete(
                chain(
                    histograms if step.needs_parents else [], step.add_up_alone(state)
                )
            )
        )
        return dict(map(step.choose, histograms))

    round_results = list(_run_rounds(setup, list(state.progress), rounds, run))
    return state, round_results


def _build_setup(
    training: TrainingSet, models: Sequence[ModelSpec], n_ranges: int
) -> BoostSetup:
    return BoostSetup(
        models,
        training.residual_unit,
        len(training.predictors),
        training.max_bins,
        n_ranges,
    )


def _group_count(
    training: TrainingSet, models: Sequence[ModelSpec], n_blocks: int, min_groups: int
) -> int:
    """Return the number of model groups needed to bound task memory and use the available cores."""
    groups_for_memory = math.ceil(
        len(models) * training.size / n_blocks / MAX_PREDICTIONS_PER_TASK
    )
    return min(
        len(models),
        max(
            min_groups,
            groups_for_memory,
            training.blocks.context.defaultParallelism // n_blocks,
        ),
    )


def _replicate_blocks(blocks: RDD[Block], n_blocks: int, n_groups: int) -> RDD[Block]:
    """Repartition ``blocks`` into ``n_blocks`` partitions, replicated for each model group."""

    def assign_partitions(
        partition: int, partition_blocks: Iterable[Block]
    ) -> Iterator[tuple[int, Block]]:
        return (
            (group * n_blocks + partition % n_blocks, block)
            for block in partition_blocks
            for group in range(n_groups)
        )

    if n_blocks == blocks.getNumPartitions():
        return blocks.context.union([blocks] * n_groups)
    return (
        blocks.mapPartitionsWithIndex(assign_partitions)
        .partitionBy(n_groups * n_blocks, int)
        .values()
    )


def _initial_states(
    replicas: RDD[Block], models: Sequence[ModelSpec], n_groups: int
) -> RDD[BlockState]:
    """Merge each partition into one block and initialize the state of the models in its group."""
    n_blocks = replicas.getNumPartitions() // n_groups

    def init_partition(
        partition: int, partition_blocks: Iterable[Block]
    ) -> Iterator[BlockState]:
        bases = {
            index: models[index].base
            for index in range(partition // n_blocks, len(models), n_groups)
        }
        if parts := list(partition_blocks):
            block = parts[0] if len(parts) == 1 else Block.joined(parts)
            progress = {
                index: ModelProgress.at_root(np.full(len(block.labels), base))
                for index, base in bases.items()
            }
            yield BlockState(block, progress)

    return replicas.mapPartitionsWithIndex(init_partition)


class _CacheChain:
    """A sequence of RDDs, each persisted on the executors until its successor has been computed."""

    def __init__(
        self, initial_rdd: RDD | None = None, checkpoint_interval: int | None = None
    ) -> None:
        self.present, self._previous = initial_rdd, None
        self._interval = checkpoint_interval
        self._count = 0

    def follow(self, next_rdd: RDD) -> RDD:
        if self._previous is not None:
            self._previous.unpersist()
        self._previous, self.present = self.present, next_rdd.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._count += 1
        if self._interval and self._count % self._interval == 0:
            next_rdd.checkpoint()
        return next_rdd

    def close(self) -> None:
        for rdd in (self._previous, self.present):
            if rdd is not None:
                rdd.unpersist()
