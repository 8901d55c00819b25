"""Training data prepared for repeated fits: binned once, assigned to folds and cached in blocks on the executors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from standin.feature_spec import LABEL
from standin.models.learner import MAX_BINS
from standin.operators.sales import SERIES_KEYS
from standin.shipping import ship_package
from standin.sources.scratch import enable_checkpoints

NUM_FOLDS = 5

# Data larger than one block gets one block per core, within these bounds to avoid tiny or oversized tasks.
MIN_BLOCK_ROWS = 10_000
MAX_BLOCK_ROWS = 200_000

# Values are rounded up to a log-scale grid with 64 steps per power of two. These are the grid's mantissas.
_STEPS = 2.0 ** (np.arange(-64, 1) / 64)
_SIGNED_STEPS = np.concatenate([-_STEPS[::-1], [0], _STEPS])


class Block(NamedTuple):
    """A batch of training rows: binned predictors, labels, fold ids and key hashes."""

    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    keys: np.ndarray

    @classmethod
    def joined(cls, blocks: Iterable[Block]) -> Block:
        """Concatenate ``blocks``, storing bins in column-major order so that each predictor is contiguous."""
        bins, *other_fields = map(np.concatenate, zip(*blocks))
        return cls(np.asfortranarray(bins), *other_fields)


def assign_fold(folds: int = NUM_FOLDS) -> Column:
    """Assign folds by hashing supplier and product, so a series never leaks between training and validation."""
    return F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(folds)).cast("int")


def block_count(rows: int, num_cores: int) -> int:
    """Return the number of blocks to partition the rows into. This does not affect results."""
    if rows <= MAX_BLOCK_ROWS:
        return 1
    return max(min(num_cores, rows // MIN_BLOCK_ROWS), math.ceil(rows / MAX_BLOCK_ROWS))


def to_bins(
    columns: Iterable[np.ndarray], cuts: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return the bin index for each row and predictor: the number of bin edges below the value."""
    return np.stack(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for values, edges in zip(columns, cuts)
        ]
    ).T


def _value_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's counts of rounded values, keyed by column position."""
    for batch in batches:
        histograms = []
        for position, column in enumerate(batch.columns):
            mantissas, exponents = np.frexp(
                np.nan_to_num(column.to_numpy(zero_copy_only=False).astype(float))
            )
            rounded_up = np.ldexp(
                _SIGNED_STEPS[np.searchsorted(_SIGNED_STEPS, mantissas)], exponents
            )
            edges, counts = np.unique(rounded_up, return_counts=True)
            histograms.append((np.full(len(edges), position), edges, counts))
        yield pa.record_batch(
            [*map(np.concatenate, zip(*histograms))], names=["pos", "edge", "count"]
        )


class TrainingSet:
    """Labelled feature rows, identified by ``keys``, with ``predictors`` as the model inputs."""

    def __init__(
        self,
        rows: DataFrame,
        predictors: Sequence[str],
        keys: Sequence[str],
        folds: int = NUM_FOLDS,
        max_bins: int = MAX_BINS,
    ) -> None:
        if leaked_cols := sorted({LABEL, *keys} & set(predictors)):
            raise ValueError(
                f"keys and the label cannot be predictors: {', '.join(leaked_cols)}"
            )
        if not 4 <= max_bins <= 256:
            raise ValueError("max_bins must be 4 to 256")
        self.rows = rows.withColumn("fold", assign_fold(folds))
        self.predictors = list(predictors)
        self.keys = list(keys)
        self.folds = folds
        self.max_bins = max_bins

    @property
    def size(self) -> int:
        return self.size_of(None)

    def size_of(self, fold: int | None) -> int:
        """Return the row count of ``fold``, or of all folds if it is None."""
        return sum(
            stats.rows for stats in self._fold_totals if fold in (None, stats.fold)
        )

    def label_mean(self, excluded_fold: int | None = None) -> float:
        """Return the mean label, rounded so that it does not depend on Spark's summation order."""
        fold_stats = [
            stats for stats in self._fold_totals if stats.fold != excluded_fold
        ]
        if not fold_stats:
            raise ValueError(
                "there are no training rows: no supplier of the cohort is constant at the anchors"
            )
        return float(
            f"{sum(stats.labels for stats in fold_stats) / sum(stats.rows for stats in fold_stats):.10g}"
        )

    @property
    def residual_unit(self) -> float:
        """The residual quantization step: the smallest power of two that keeps residual sums exact."""
        max_sum = 4 * self.size * max(stats.largest for stats in self._fold_totals)
        return 2.0 ** (math.frexp(max_sum)[1] - 53)

    @cached_property
    def cuts(self) -> list[list[float]]:
        """Each predictor's bin edges: exact quantiles of its values rounded up by at most 1%.

        A quarter of the edges are concentrated in the upper tail, because a few large series dominate squared error.
        """
        num_uniform = self.max_bins * 3 // 4
        probabilities = [i / num_uniform for i in range(num_uniform)]
        probabilities += [
            1 - 0.75**i / num_uniform for i in range(1, self.max_bins - num_uniform)
        ]
        ship_package(self.rows.sparkSession)
        counts_df = self.rows.select(*self.predictors).mapInArrow(
            _value_counts, "pos long, edge double, count long"
        )
        histograms_df = counts_df.groupBy("pos", "edge").agg(
            F.sum("count").alias("count")
        )
        quantiles_df = histograms_df.groupBy("pos").agg(
            F.percentile("edge", probabilities, F.col("count"))
        )
        return [sorted(set(edges)) for _, edges in sorted(quantiles_df.collect())]

    @cached_property
    def blocks(self) -> RDD[Block]:
        """An RDD with one block per partition, cached and checkpointed to survive executor loss."""
        spark, cuts = self.rows.sparkSession, self.cuts
        ship_package(spark)
        enable_checkpoints(spark)

        def serialize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_blocks = []
            for batch in batches:
                labels, folds, keys, *columns = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                batch_blocks.append(
                    Block(to_bins(columns, cuts), labels, folds, keys.view(np.uint64))
                )
            if batch_blocks:
                yield pa.record_batch(
                    {"block": [pickle.dumps(Block.joined(batch_blocks))]}
                )

        key_hash = F.xxhash64(*self.keys).alias("_key")
        keyed_df = self.rows.select(
            F.col(LABEL).cast("double"), "fold", key_hash, *self.predictors
        )
        partitioned_df = keyed_df.repartition(
            block_count(self.size, spark.sparkContext.defaultParallelism), "_key"
        )
        blocks = partitioned_df.mapInArrow(serialize_partition, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        blocks.count()
        return blocks

    @cached_property
    def _fold_totals(self) -> list[Row]:
        agg_exprs = (
            F.count("*").alias("rows"),
            F.sum(LABEL).alias("labels"),
            F.max(F.abs(LABEL)).alias("largest"),
        )
        return sorted(self.rows.groupBy("fold").agg(*agg_exprs).collect())
