"""Aggregate at several grouping levels in one pass."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AggregationLevel:
    """A named set of grouping keys for aggregating sales."""

    name: str
    keys: tuple[str, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"level name {self.name!r} must be lower-case letters, digits and underscores"
            )
        if not self.keys or len(set(self.keys)) < len(self.keys):
            raise ValueError(
                f"level {self.name} needs at least one key, each given once"
            )


SERIES_LEVEL = AggregationLevel("series", ("supplier_id", "product_id"))
SUPPLIER = AggregationLevel("supplier", ("supplier_id",))
PRODUCT = AggregationLevel("product", ("product_id",))
CATEGORY = AggregationLevel("category", ("category",))
MAKER = AggregationLevel("maker", ("maker_id",))
SUPPLIER_CATEGORY = AggregationLevel("supplier_category", ("supplier_id", "category"))
SUPPLIER_MAKER = AggregationLevel("supplier_maker", ("supplier_id", "maker_id"))
MAKER_CATEGORY = AggregationLevel("maker_category", ("maker_id", "category"))
REGION = AggregationLevel("region", ("region_id",))
PRODUCT_GROUP = AggregationLevel("product_group", ("product_group",))
REGION_GROUP = AggregationLevel("region_group", ("region_group",))
CATEGORY_GROUP = AggregationLevel("category_group", ("category_group",))

CLUSTER_LEVELS = (PRODUCT_GROUP, REGION_GROUP, CATEGORY_GROUP)
HISTORY_LEVELS = (
    SERIES_LEVEL,
    CATEGORY,
    MAKER,
    PRODUCT,
    SUPPLIER_CATEGORY,
    SUPPLIER_MAKER,
    MAKER_CATEGORY,
)
GROWTH_LEVELS = (PRODUCT, CATEGORY, MAKER)


def key_columns(levels: Sequence[AggregationLevel]) -> list[str]:
    """Return the distinct key columns across ``levels``, in order of first appearance."""
    return list(dict.fromkeys(key for level in levels for key in level.keys))


def aggregate_levels(
    df: DataFrame,
    levels: Sequence[AggregationLevel],
    group_column: str,
    *measures: Column,
) -> DataFrame:
    """Aggregate ``measures`` by ``group_column`` at every level, using one scan and one shuffle.

    Rows are tagged with their ``level``; key columns outside it are null. Map-side partial
    aggregation prevents a dominant category or maker from causing skew.
    """
    keys = key_columns(levels)

    def grouping_id(level: AggregationLevel) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level.keys
        )

    when_clauses = " ".join(
        f"WHEN {grouping_id(level)} THEN '{level.name}'" for level in levels
    )
    grouped = df.groupingSets(
        [[group_column, *level.keys] for level in levels], group_column, *keys
    )
    return grouped.agg(
        F.expr(f"CASE grouping_id() {when_clauses} END").alias("level"), *measures
    )


def level_key(levels: Sequence[AggregationLevel]) -> Column:
    """Return each row's level key as a string. Assumes single-column levels."""
    return F.coalesce(*(F.col(key).cast("string") for key in key_columns(levels)))


def lag_totals(lags: Sequence[str]) -> list[Column]:
    return [F.sum(lag).alias(lag) for lag in lags]
