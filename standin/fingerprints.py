"""Monthly input digests, used to detect which anchors an input change invalidates."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.feature_spec import FeatureSpec
from standin.functions.dates import is_in_periods
from standin.inputs import Inputs
from standin.operators.lookups import enrich
from standin.operators.panel import NO_REGION
from standin.periods import shift_period

# Content hash per month and input component, independent of row order and file layout.
MonthlyDigests = Mapping[date, Mapping[str, str]]

SALES = "sales"
FEEDBACK = "feedback"
PRICES = "prices"
SUPPLIER_LISTS = "supplier_lists"


def months_read(spec: FeatureSpec, anchors: Collection[date]) -> set[date]:
    """Return the months needed to identify constant suppliers and compute features for the anchors."""
    return spec.constancy.months_read(anchors) | spec.lookback.months_read(anchors)


def compute_monthly_digests(
    inputs: Inputs,
    spec: FeatureSpec,
    feedback_df: DataFrame | None,
    months: Collection[date],
) -> MonthlyDigests:
    """Compute digests for ``months`` in one aggregation. The number of months bounds the collected result.

    Sales are hashed together with their product attributes and clusters, so a new product or a changed
    attribute affects only the months in which that product sold. Held-out rows are excluded.
    """
    group_keys = [name for name in spec.grain if name != "supplier_id"]
    sales_df = inputs.observed((min(months), max(months))).fillna(
        {"region_id": NO_REGION}
    )
    sales_digests_df = (
        sales_df.where(is_in_periods("period", months))
        .groupBy("period", *group_keys)
        .agg(_digest("supplier_id", "units"))
    )
    supplier_lists_df = inputs.cutoffs
    if spec.growth_exclusions:
        supplier_lists_df = supplier_lists_df.unionByName(
            inputs.table("growth_exclusions"), allowMissingColumns=True
        )
    components = {
        SALES: enrich(
            sales_digests_df, inputs.products, inputs.clusters(spec.cluster_maps)
        ),
        PRICES: inputs.prices(sorted(months)).select("period", "product_id", "price"),
        SUPPLIER_LISTS: supplier_lists_df.withColumn(
            "period", F.lit(None).cast("date")
        ),
    }
    components |= (
        {}
        if feedback_df is None
        else {FEEDBACK: feedback_df.where(is_in_periods("period", months))}
    )

    hashed_dfs = (
        df.select("period", F.lit(component), F.xxhash64(*df.columns))
        for component, df in components.items()
    )
    digests_df = (
        reduce(DataFrame.union, hashed_dfs)
        .toDF("period", "part", "row")
        .groupBy("period", "part")
        .agg(_digest("row"))
    )
    digests = {
        (period, component): str(digest)
        for period, component, digest in digests_df.collect()
    }
    return {
        month: {
            component: digests.get(
                (month, component), digests.get((None, component), "")
            )
            for component in components
        }
        for month in months
    }


def get_anchor_dependencies(
    spec: FeatureSpec, anchor: date, digests: MonthlyDigests
) -> tuple:
    """Return an anchor's dependencies: the spec and digests of its history, its month's prices and the supplier lists."""
    if spec.feedback and spec.feedback.before > anchor:
        spec = replace(
            spec, feedback=replace(spec.feedback, before=shift_period(anchor, 1))
        )
    history = [
        (digests[month][SALES], digests[month].get(FEEDBACK))
        for month in sorted(months_read(spec, [anchor]))
    ]
    return (
        spec,
        anchor,
        history,
        digests[anchor][PRICES],
        digests[anchor][SUPPLIER_LISTS],
    )


def _digest(*columns: str) -> Column:
    return F.sum(F.xxhash64(*columns).cast("decimal(28)")).alias("digest")
