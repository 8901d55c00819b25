"""Exact row positions and prefix sums in sort order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standin.operators.joins import join_lookup, fits_one_task
from standin.sources.scratch import materialize


def with_position(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, ordered by ``order_cols``."""
    return with_prefix_sum(df, "position", F.lit(1), order_cols, group_cols)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each group, ordered by ``order_cols``.

    Inputs known to be small use a single window. Others are range-partitioned into blocks that are
    summed independently, so only a group's block totals pass through a single task. ``value`` and
    the grouping columns must be non-null.
    """
    if fits_one_task(df):
        return df.withColumn(
            output_col, _exclusive_prefix_sum(value, group_cols, order_cols)
        )

    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_block", F.spark_partition_id()
    )
    blocks = materialize(partitioned, "sorted-blocks")
    block_keys = [*group_cols, "_block"]
    totals = blocks.groupBy(*block_keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *block_keys,
        _exclusive_prefix_sum(F.col("_total"), group_cols, ["_block"]).alias("_start"),
    )
    local_sums = blocks.withColumn(
        output_col, _exclusive_prefix_sum(value, block_keys, order_cols)
    )
    joined = join_lookup(
        local_sums, materialize(offsets, "block-starts"), block_keys, "inner"
    )
    return joined.select(
        *df.columns, (F.col("_start") + F.col(output_col)).alias(output_col)
    )


def _exclusive_prefix_sum(
    value: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value
