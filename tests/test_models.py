"""Tests for gradient boosting and cross-validation on synthetic data with a known signal."""

import gc
import math
import pickle
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from standin.models import (
    block_files,
    boosting,
    histograms,
    passes,
    training_set,
    trees,
)
from standin.models.learner import BoostSettings
from standin.models.training_set import (
    MAX_BLOCK_ROWS,
    Block,
    TrainingSet,
    block_count,
    assign_fold,
)
from standin.models.trees import is_split, route_to_leaves
from standin.models.tuning import SearchConfig
from standin.models.unit_model import BoostedTrees
from standin.models.validation import CrossValidation, EarlyStopping
from standin.sources.schemas import SchemaError
from tests.support import make_df, collect_sorted_tuples

KEYS = ["supplier_id", "product_id"]
PREDICTORS = ["noise", "signal", "constant"]
SMALL_BOOST_SETTINGS = BoostSettings(
    rounds=6, learning_rate=0.5, max_depth=2, column_sample=1
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    signals = [rng.uniform(-5, 20) for _ in range(400)]
    data = [
        (2**40 + n % 7, n, rng.random(), signal, 1, 3 * signal + rng.random())
        for n, signal in enumerate(signals)
    ]
    return make_df(
        spark,
        "supplier_id bigint, product_id bigint, noise double, signal double, constant int, y double",
        data,
    )


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(rows, PREDICTORS, KEYS, folds=3)


@pytest.fixture(scope="module")
def model(training):
    return BoostedTrees.fit(training, SMALL_BOOST_SETTINGS)


def reference_tree_predictions(columns, cuts, residuals, settings, depth):
    """Return each row's leaf value, using an exhaustive split search over the unbinned rows."""

    def soft_threshold_sum(node_residuals):
        return np.sign(node_residuals.sum()) * max(
            abs(node_residuals.sum()) - settings.l1_penalty, 0
        )

    def score_node(node_residuals):
        return soft_threshold_sum(node_residuals) ** 2 / (
            len(node_residuals) + settings.l2_penalty
        )

    def compute_gain(left_mask):
        return (
            score_node(residuals[left_mask])
            + score_node(residuals[~left_mask])
            - score_node(residuals)
        )

    values = np.full(
        len(residuals),
        soft_threshold_sum(residuals) / (len(residuals) + settings.l2_penalty),
    )
    left_masks = (
        column <= edge for column, edges in zip(columns, cuts) for edge in edges
    )
    valid_masks = [
        mask
        for mask in left_masks
        if depth and min(mask.sum(), (~mask).sum()) >= settings.min_leaf_weight
    ]
    if (
        valid_masks
        and compute_gain(best_mask := max(valid_masks, key=compute_gain))
        > settings.min_split_gain
    ):
        for child_mask in (best_mask, ~best_mask):
            values[child_mask] = reference_tree_predictions(
                columns[:, child_mask], cuts, residuals[child_mask], settings, depth - 1
            )
    return values


@pytest.mark.parametrize(
    "settings",
    [
        replace(
            SMALL_BOOST_SETTINGS,
            rounds=3,
            max_depth=3,
            row_sample=1,
            min_leaf_weight=25,
            min_split_gain=150,
            l1_penalty=9,
        ),
        replace(
            SearchConfig().start,
            rounds=12,
            learning_rate=SearchConfig().final_learning_rate,
            row_sample=1,
            column_sample=1,
        ),
    ],
    ids=["penalised", "final rate"],
)
def test_boosting_matches_reference_implementation(training, rows, settings):
    *columns, labels = np.array(rows.select(*PREDICTORS, "y").collect()).T
    expected = np.full(len(labels), labels.mean())
    for _ in range(settings.rounds):
        values = reference_tree_predictions(
            np.array(columns),
            training.cuts,
            labels - expected,
            settings,
            settings.max_depth,
        )
        expected += settings.learning_rate * values
    assert BoostedTrees.fit(training, settings).values(columns) == pytest.approx(
        expected, abs=1e-6
    )


def test_each_tree_fits_residuals_of_previous_trees_with_final_settings(training):
    settings = replace(
        SearchConfig().start,
        rounds=boosting.TASK_ROUNDS + 5,
        learning_rate=SearchConfig().final_learning_rate,
    )
    model, (block,) = BoostedTrees.fit(training, settings), training.blocks.collect()
    residuals = block.labels - model.base
    for round_no, tree in enumerate(model.trees):
        nodes = route_to_leaves(tree, block.bins)
        is_leaf = ~is_split(tree)
        is_sampled = (
            passes._hash_uniform(block.keys, settings.seed, round_no)
            < settings.row_sample
        )
        sums = np.bincount(nodes[is_sampled], residuals[is_sampled], len(tree))
        assert tree["residuals"][is_leaf] == pytest.approx(sums[is_leaf], abs=1e-6)
        residuals = residuals - tree["value"][nodes]
    assert len(model.trees) == settings.rounds


def test_deep_tree_shuffle_is_bounded_by_input_size_and_partitioned_by_predictor():
    rng = np.random.default_rng(0)
    block_rows = 20_000
    width = 24
    settings = BoostSettings(rounds=2, max_depth=11, row_sample=1, column_sample=1)
    bins = rng.integers(0, 64, (3 * block_rows, width), dtype=np.uint8)
    full_block = Block(
        bins,
        bins.sum(axis=1, dtype=float),
        np.zeros(len(bins), int),
        np.arange(len(bins), dtype=np.uint64),
    )
    setup = passes.BoostSetup(
        [passes.ModelSpec(settings, None, full_block.labels.mean())],
        2.0**-20,
        width,
        64,
        3,
    )

    def init_state(block):
        return passes.BlockState(
            block,
            {
                0: passes.ModelProgress.at_root(
                    np.full(len(block.labels), setup.models[0].base)
                )
            },
        )

    states = [
        init_state(Block(*(column[offset::3] for column in full_block)))
        for offset in range(3)
    ]
    sums = []
    shuffle_bytes = []

    def run_step(step):
        states[:] = map(step.advance, states)
        map_output = [record for state in states for record in step.share_out(state)]
        partials = [
            partial for (_, range_no), partial in map_output if range_no != passes.ERROR
        ]
        assert all(len(partial.rows.bins) == width // 3 for partial in partials)
        shuffle_bytes.append(
            sum(
                array.nbytes
                for partial in partials
                for component in partial
                for array in component
            )
        )
        sums[:] = list(
            step.complete(
                [*(sums if step.needs_parents else []), *step.add_up(map_output)]
            )
        )
        return dict(map(step.choose, sums))

    distributed_trees = [
        result[0][0] for result in boosting._run_rounds(setup, [0], range(2), run_step)
    ]
    _, local_results = boosting._run_local_rounds(
        replace(setup, n_ranges=1), range(2), init_state(full_block)
    )
    assert all(
        (tree == result[0][0]).all()
        for tree, result in zip(distributed_trees, local_results, strict=True)
    )
    assert len(distributed_trees[0]) > 3000 and len(shuffle_bytes) == 2 * 11 + 1
    assert max(shuffle_bytes) < full_block.bins.nbytes + full_block.labels.nbytes


def test_reducers_cache_compact_histograms_except_at_last_level(
    training, rows, monkeypatch
):
    settings = replace(SMALL_BOOST_SETTINGS, rounds=1, max_depth=3)
    cached_histograms = []
    original_results = boosting._ShuffleAggregator.results
    expected = BoostedTrees.fit(training, settings)

    def record_cached_histograms(aggregator, step, states):
        result = original_results(aggregator, step, states)
        cached_histograms.append(
            [
                value.sums
                for _, value in aggregator._kept.present.collect()
                if isinstance(value, passes.LeafHistograms)
            ]
        )
        return result

    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(boosting, "COLLECTED_CELLS", 0)
    monkeypatch.setattr(
        boosting._ShuffleAggregator, "results", record_cached_histograms
    )
    assert (
        BoostedTrees.fit(TrainingSet(rows, PREDICTORS, KEYS, folds=3), settings).nodes()
        == expected.nodes()
    )
    assert [bool(level) for level in cached_histograms] == [True, True, False, False]
    assert all(
        histogram.cells.itemsize + histogram.counts.itemsize <= 4
        for level in cached_histograms
        for histogram in level
    )


@pytest.mark.parametrize(
    ("width", "n_slots", "max_bins"), [(5, 3, 16), (2, 17, 64), (4, 1, 256)]
)
def test_large_histogram_aggregates_predictor_pairs_and_matches_bincount(
    monkeypatch, width, n_slots, max_bins
):
    rng = np.random.default_rng(1)
    n_rows = histograms.ROWS_PER_BIN_PAIR * n_slots * max_bins**2
    bins = rng.integers(0, max_bins, (width, n_rows), dtype=np.uint8)
    binned_rows = histograms.BinnedRows(
        rng.integers(0, n_slots, n_rows), rng.integers(-999, 999, n_rows) / 8, bins
    )
    cells, residuals = binned_rows.cells(max_bins)
    expected = histograms.SparseHistogram.filled(
        np.bincount(cells), np.bincount(cells, residuals)
    )
    monkeypatch.setattr(
        histograms,
        "_add_in_pairs",
        add_in_pairs_spy := Mock(wraps=histograms._add_in_pairs),
    )
    assert all(
        map(
            np.array_equal,
            histograms.SparseHistogram.of(binned_rows, max_bins),
            expected,
        )
    )
    add_in_pairs_spy.assert_called_once()


def test_model_splits_on_signal_and_ignores_constant_predictor(model, rows):
    splits = model.split_counts()
    assert splits.most_common(1)[0][0] == "signal"
    assert "constant" not in splits
    assert (
        splits.total() == (sum(map(len, model.trees)) - SMALL_BOOST_SETTINGS.rounds) / 2
    )
    assert model.training_errors(rows)["train_explained_variance"] > 0.9


def test_predictions_are_fitted_values_clipped_at_zero(model, rows):
    scored = model.predict(model.fitted(rows)).collect()
    assert min(row.y_fit for row in scored) < 0
    assert all(row.y_pred == max(row.y_fit, 0) for row in scored)


@pytest.mark.parametrize("blocks", [1, 3])
def test_model_is_invariant_to_data_layout_and_cache_eviction(
    spark, model, rows, monkeypatch, blocks
):
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 450 // blocks)
    monkeypatch.setattr(boosting, "TASK_ROUNDS", 1)
    monkeypatch.setattr(boosting, "JOBS_PER_CHECKPOINT", 3)
    original_follow = boosting._CacheChain.follow

    def evict_caches_and_follow(chain, next_rdd):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_follow(chain, next_rdd)

    monkeypatch.setattr(boosting._CacheChain, "follow", evict_caches_and_follow)
    shuffled_df = (
        rows.select(*reversed(rows.columns))
        .repartition(5)
        .sortWithinPartitions(F.desc("noise"))
    )
    shuffled_training = TrainingSet(shuffled_df, PREDICTORS, KEYS, folds=3)
    fit = boosting.Fit(SMALL_BOOST_SETTINGS)
    boosting.boost(shuffled_training, [fit])
    assert shuffled_training.blocks.getNumPartitions() == blocks
    refit_model = BoostedTrees.of(shuffled_training, fit.trees)
    assert collect_sorted_tuples(
        refit_model.fitted(shuffled_df), *KEYS, "y_fit"
    ) == collect_sorted_tuples(model.fitted(rows), *KEYS, "y_fit")


def test_multi_block_fold_mse_matches_single_block_for_mixed_depths_and_rounds(
    training, rows, monkeypatch
):
    candidates = [
        replace(SMALL_BOOST_SETTINGS, rounds=2, max_depth=5, column_sample=0.7),
        replace(SMALL_BOOST_SETTINGS, rounds=3, max_depth=1),
    ]
    expected = CrossValidation(training).fold_mse(candidates)
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 150)
    multi_block_mse = CrossValidation(
        TrainingSet(rows, PREDICTORS, KEYS, folds=3)
    ).fold_mse(candidates)
    assert np.array(multi_block_mse) == pytest.approx(np.array(expected), rel=1e-12)


def test_multi_block_training_batches_models_by_depth(training, rows, monkeypatch):
    candidates = [
        replace(SMALL_BOOST_SETTINGS, rounds=1, max_depth=depth, seed=seed)
        for depth, seed in ((1, 0), (2, 0), (2, 1))
    ]
    expected = CrossValidation(training).fold_mse(candidates)
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(boosting, "BATCH_MODELS", 4)
    monkeypatch.setattr(
        boosting,
        "_across_blocks",
        across_blocks_spy := Mock(wraps=boosting._across_blocks),
    )
    multi_block_mse = CrossValidation(
        TrainingSet(rows, PREDICTORS, KEYS, folds=3)
    ).fold_mse(candidates)
    depths = sorted(
        [model.settings.max_depth for model in call.args[1]]
        for call in across_blocks_spy.call_args_list
    )
    assert depths == [[1, 1, 1], [2, 2, 2], [2, 2, 2]]
    assert np.array(multi_block_mse) == pytest.approx(np.array(expected), rel=1e-12)


@pytest.mark.parametrize(
    "collected_cells", [0, boosting.COLLECTED_CELLS], ids=["shuffled", "collected"]
)
def test_shuffle_and_collect_aggregation_match_single_block_trees(
    training, rows, monkeypatch, collected_cells
):
    def fit_trees(dataset):
        fits = [
            boosting.Fit(
                replace(
                    SMALL_BOOST_SETTINGS, rounds=2, max_depth=1 + seed % 4, seed=seed
                )
            )
            for seed in range(8)
        ]
        boosting.boost(dataset, fits)
        return np.concatenate([tree for fit in fits for tree in fit.trees]).tolist()

    expected = fit_trees(training)
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(training_set, "MIN_BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "LEVELS_PER_STATE", 3)
    monkeypatch.setattr(boosting, "COLLECTED_CELLS", collected_cells)
    assert fit_trees(TrainingSet(rows, PREDICTORS, KEYS, folds=3)) == expected


def test_shallow_multi_block_model_uses_one_stage_per_pass(spark, rows, monkeypatch):
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 150)
    multi_block_training = TrainingSet(rows, PREDICTORS, KEYS, folds=3)
    tracker = spark.sparkContext.statusTracker()
    assert multi_block_training.blocks.getNumPartitions() == 3
    spark.sparkContext.setJobGroup("shallow", "shallow")
    BoostedTrees.fit(multi_block_training, SMALL_BOOST_SETTINGS)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("shallow")
    } == {1}


def test_blocks_are_persisted_periodically_and_recomputed_after_eviction(
    spark, training, rows, monkeypatch
):
    settings = replace(SMALL_BOOST_SETTINGS, rounds=13)
    persisted_rdds = []
    original_follow = boosting._CacheChain.follow
    expected = BoostedTrees.fit(training, settings)

    def evict_caches_and_follow(chain, next_rdd):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        persisted_rdds.append(next_rdd)
        return original_follow(chain, next_rdd)

    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 150)
    monkeypatch.setattr(boosting, "JOBS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting._CacheChain, "follow", evict_caches_and_follow)
    assert (
        BoostedTrees.fit(TrainingSet(rows, PREDICTORS, KEYS, folds=3), settings).nodes()
        == expected.nodes()
    )
    assert len(persisted_rdds) == 2


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["mounted folder", "other store"]
)
def test_blocks_are_serialized_as_paths_when_memory_mappable(
    model, rows, monkeypatch, is_mounted
):
    block_info = []
    original_results = boosting._CollectAggregator.results

    def record_block_info(aggregator, step, states):
        info_rdd = states.map(
            lambda state: (
                len(pickle.dumps(state.block)),
                getattr(state.block, "path", None),
            )
        )
        block_info.extend(info_rdd.collect())
        return original_results(aggregator, step, states)

    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(boosting._CollectAggregator, "results", record_block_info)
    if not is_mounted:
        monkeypatch.setattr(
            block_files.TemporaryFolder,
            "uri",
            lambda folder: f"hdfs://store{folder.path}",
        )
    assert (
        BoostedTrees.fit(
            TrainingSet(rows, PREDICTORS, KEYS, folds=3), SMALL_BOOST_SETTINGS
        ).nodes()
        == model.nodes()
    )
    assert {(size < 500, path is not None) for size, path in block_info} == {
        (is_mounted, is_mounted)
    }
    assert not any(path and Path(path).exists() for _, path in block_info)


def test_large_batch_routes_to_same_leaves_from_any_depth(training, monkeypatch):
    (tree,) = BoostedTrees.fit(
        training,
        replace(
            SMALL_BOOST_SETTINGS, rounds=1, max_depth=7, l1_penalty=0, l2_penalty=0
        ),
    ).trees
    bins = (
        np.random.default_rng(2)
        .integers(0, 64, (len(PREDICTORS), 1000), dtype=np.uint8)
        .T
    )
    expected = route_to_leaves(tree, bins)
    monkeypatch.setattr(trees, "COMPARED_ROWS", len(bins))
    assert trees.tree_depth(tree) == 7
    for depth in range(8):
        pruned_tree = tree[tree["depth"] <= depth]
        is_last_level = pruned_tree["depth"] == depth
        pruned_tree["left"][is_last_level], pruned_tree["cut"][is_last_level] = (
            is_last_level.nonzero()[0],
            255,
        )
        assert np.array_equal(
            route_to_leaves(tree, bins, route_to_leaves(pruned_tree, bins), depth),
            expected,
        )


def test_boosting_worker_freezes_imported_objects_to_skip_gc(training):
    def count_gc_objects(block):
        boosting._advance_state([], passes.BlockState(block, {}))
        return len(gc.get_objects()), gc.get_freeze_count()

    ((n_tracked, n_frozen),) = training.blocks.map(count_gc_objects).collect()
    assert n_tracked < n_frozen


def test_job_count_does_not_grow_with_candidate_count(spark, training):
    def count_jobs(job_group, candidates):
        spark.sparkContext.setJobGroup(job_group, job_group)
        CrossValidation(training).fold_mse(candidates)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert training.blocks.count() == 1
    many_candidates = [
        replace(SMALL_BOOST_SETTINGS, min_leaf_weight=weight) for weight in range(1, 13)
    ]
    assert (
        0
        < count_jobs("one", [SMALL_BOOST_SETTINGS])
        == count_jobs("many", many_candidates)
        <= SMALL_BOOST_SETTINGS.rounds + SMALL_BOOST_SETTINGS.max_depth
    )


def test_predict_rejects_missing_predictor_column(model, rows):
    with pytest.raises(SchemaError, match="noise"):
        model.predict(rows.drop("noise"))


def test_training_rejects_key_or_label_predictors_and_empty_input(rows):
    with pytest.raises(ValueError, match="product_id, y"):
        TrainingSet(rows, ["signal", "product_id", "y"], KEYS)
    with pytest.raises(ValueError, match="no training rows"):
        BoostedTrees.fit(
            TrainingSet(rows.limit(0), PREDICTORS, KEYS), SMALL_BOOST_SETTINGS
        )


def test_single_row_fits_despite_empty_subsamples_but_fails_cross_validation(rows):
    single_row_set = TrainingSet(rows.where("product_id = 0"), PREDICTORS, KEYS)
    assert math.isfinite(
        BoostedTrees.fit(single_row_set, replace(SMALL_BOOST_SETTINGS, row_sample=0.3))
        .fitted(single_row_set.rows)
        .first()
        .y_fit
    )
    with pytest.raises(ValueError, match="no training rows in fold"):
        CrossValidation(single_row_set)


def test_fold_mse_matches_manual_cross_validation(training):
    expected = []
    for fold in range(3):
        train_split = TrainingSet(
            training.rows.where(f"fold != {fold}"), PREDICTORS, KEYS, folds=3
        )
        train_split.cuts = training.cuts
        errors = BoostedTrees.fit(train_split, SMALL_BOOST_SETTINGS).training_errors(
            training.rows.where(f"fold = {fold}")
        )
        expected.append(errors["train_mse"])
    mse_by_candidate = CrossValidation(training).fold_mse(
        [replace(SMALL_BOOST_SETTINGS, rounds=9), SMALL_BOOST_SETTINGS]
    )
    assert mse_by_candidate[1] == pytest.approx(expected)


def test_early_stopping_respects_patience_and_yields_full_data_model(training, rows):
    validation = CrossValidation(training)
    overfit_settings = replace(SMALL_BOOST_SETTINGS, learning_rate=1, max_depth=6)
    curve = validation.error_curve(overfit_settings, EarlyStopping(patience=2))
    assert len(curve.fold_rmse) == curve.best_rounds + 2
    best_settings = replace(overfit_settings, rounds=curve.best_rounds)
    for model in (
        validation.model(best_settings),
        BoostedTrees.fit(training, best_settings),
    ):
        assert model.training_errors(rows)["train_mse"] == pytest.approx(
            validation.train_mse(best_settings)
        )


def test_folds_are_balanced_for_single_supplier_with_evenly_spaced_ids(spark):
    series_df = spark.range(0, 5000, 5).select(
        F.lit(10).cast("long").alias("supplier_id"), F.col("id").alias("product_id")
    )
    fold_sizes = Counter(row[0] for row in series_df.select(assign_fold()).collect())
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert all(150 <= size <= 250 for size in fold_sizes.values())


def test_block_count_scales_with_cores_and_bounds_block_size():
    assert [block_count(2_400_000, cores) for cores in (4, 100, 10_000)] == [
        12,
        100,
        240,
    ]
    assert all(
        n_rows / block_count(n_rows, 8) <= MAX_BLOCK_ROWS
        for n_rows in (0, 1, 10**5, 10**7, 10**11)
    )
