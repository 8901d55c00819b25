"""Build feature sets from the input tables and store them partitioned by period."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.concurrency import run_concurrently
from standin.feature_spec import FeatureSpec
from standin.fingerprints import (
    MonthlyDigests,
    get_anchor_dependencies,
    compute_monthly_digests,
    months_read,
)
from standin.functions.dates import is_in_periods
from standin.inputs import InputSource, Inputs
from standin.operators.encoding import (
    DICTIONARY_SCHEMA,
    CategoryDictionary,
    build_category_codes,
)
from standin.operators.estimates import get_current_estimates
from standin.operators.features import (
    feature_rows,
    build_level_tables,
    scoring_cohort,
    training_cohort,
)
from standin.operators.joins import join_lookup
from standin.operators.lookups import enrich
from standin.operators.panel import build_anchor_slices, build_lagged_series
from standin.operators.partitions import materialize_in_small_tasks
from standin.operators.roster import get_panel_members
from standin.operators.sales import held_out
from standin.periods import as_period, period_label, shift_period
from standin.results import read_predictions_as_sales, store_runs
from standin.sources.journal import Journal, content_hash
from standin.sources.scratch import materialize, scratch_scope
from standin.sources.tables import Table
from standin.workspace import BY_PERIOD, WorkspaceLike, Workspace

logger = logging.getLogger(__name__)

TRAINING = "training"
SCORING = "scoring"


@dataclass(frozen=True)
class FeatureStore:
    """Manages a feature set's training rows, scoring rows and category encoding dictionaries.

    A dictionary is fitted on sales up to ``dictionary_horizon``, which defaults to the last training
    anchor, or one quarter before the first scoring period. Dictionaries are versioned by horizon and
    input fingerprint. Rows are stored with the raw category string and re-encoded on read,
    so codes are consistent across periods built at different times.
    """

    inputs: Inputs
    workspace: Workspace
    spec: FeatureSpec
    dictionary_horizon: date | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: InputSource,
        out: WorkspaceLike,
        spec: FeatureSpec,
        dictionary_horizon: date | None = None,
    ) -> FeatureStore:
        return cls(
            Inputs.of(spark, source), Workspace.of(spark, out), spec, dictionary_horizon
        )

    def step_name(self, component: str, period: date | None = None) -> str:
        """Return the workspace and journal name of a feature set component, optionally for a single period."""
        return f"features/{self.spec.name}/{component}" + (
            f"/{period_label(period)}" if period else ""
        )

    def table(self, split: str) -> Table:
        """Return a split's table. Compaction is off: on rows this wide it would cost more than all other shuffles."""
        schema = self.spec.schema(labelled=split == TRAINING)
        return self.workspace.table(
            self.step_name(split), schema, BY_PERIOD, compact=False
        )

    def training_rows(self, periods: Sequence[date]) -> DataFrame:
        return self.dictionary(training=periods).encode(
            self.table(TRAINING).read(periods)
        )

    def scoring_rows(self, periods: Sequence[date]) -> DataFrame:
        return self.dictionary(scoring=periods).encode(
            self.table(SCORING).read(periods)
        )

    def dictionary(
        self, training: Sequence[date] = (), scoring: Sequence[date] = ()
    ) -> CategoryDictionary:
        """Return the category dictionary for these periods and the current inputs, fitting and storing it if needed."""
        default_horizon = (
            max(training)
            if training
            else shift_period(min(scoring), -3) if scoring else date.min
        )
        horizon = self.dictionary_horizon or default_horizon
        if horizon not in self._dictionaries:
            self._dictionaries[horizon] = self._fit_dictionary(horizon)
        return self._dictionaries[horizon]

    @cached_property
    def journal(self) -> Journal:
        """The journal for steps that depend on the spec and the full contents of its inputs."""
        feedback_hash = self.spec.feedback and content_hash(self.feedback())
        return self.workspace.journal.given(self.spec, self._fingerprint, feedback_hash)

    def journal_of(self, anchors: Sequence[date]) -> Journal:
        """Return the journal for steps that depend only on the given anchors' rows."""
        return self._journal_of(anchors, self._digests(anchors))

    def with_feedback_stored(self) -> FeatureStore:
        """Store any externally submitted feedback scenario first, because feedback is read from stored predictions."""
        if self.spec.feedback and self.inputs.has("scenario_estimates"):
            store_runs(
                self.workspace,
                get_current_estimates(self.inputs.runs, self.spec.feedback.scenario),
            )
        return self

    def feedback(self) -> DataFrame | None:
        """Return the stored predictions used to impute sales, or None if feedback is not configured."""
        if self.spec.feedback is None:
            return None
        predictions_df = read_predictions_as_sales(
            self.workspace, self.spec.feedback.scenario
        )
        return held_out(
            predictions_df.where(F.col("period") < self.spec.feedback.before),
            self.inputs.cutoffs,
        ).drop("cutoff")

    def build(
        self, training: Sequence[date] = (), scoring: Sequence[date] = ()
    ) -> None:
        """Build features for the given anchors in one batch, overwriting only their partitions."""
        if training or scoring:
            with scratch_scope(self.workspace.spark):
                self._build(training, scoring)

    def ensure(
        self, training: Sequence[date] = (), scoring: Sequence[date] = ()
    ) -> None:
        """Incrementally build the given anchors: only those that are missing or whose input months have changed."""
        anchors = {*training, *scoring}
        periods_by_split = {TRAINING: training, SCORING: scoring}
        steps = {
            (split, period): self.step_name(split, period)
            for split, periods in periods_by_split.items()
            for period in periods
        }
        # An initial build has nothing to compare against, so it can run while the digests are computed.
        is_initial_build = not any(
            map(self.workspace.journal.was_begun, steps.values())
        )
        build_tasks = (
            [partial(self.build, training, scoring)] if is_initial_build else []
        )
        digests, *_ = run_concurrently(
            self.workspace.spark, [partial(self._digests, anchors), *build_tasks]
        )

        journals = {anchor: self._journal_of([anchor], digests) for anchor in anchors}
        stale_steps = {
            key: name
            for key, name in steps.items()
            if not journals[key[1]].is_finished(name)
        }
        if not is_initial_build:
            self.build(
                *(
                    [period for period in periods if (split, period) in stale_steps]
                    for split, periods in periods_by_split.items()
                )
            )
        for (_, period), name in stale_steps.items():
            journals[period].finish(name)

    def _journal_of(self, anchors: Sequence[date], digests: MonthlyDigests) -> Journal:
        return self.workspace.journal.given(
            *(get_anchor_dependencies(self.spec, anchor, digests) for anchor in anchors)
        )

    def _digests(self, anchors: Collection[date]) -> MonthlyDigests:
        """Return digests for the anchors' input months. Each digest is cached until an input file changes."""
        name = self.step_name("months")
        digests = {
            as_period(month): components
            for month, components in (self.journal.result(name) or {}).items()
        }
        if uncached_months := months_read(self.spec, anchors) - digests.keys():
            digests |= compute_monthly_digests(
                self.inputs, self.spec, self.feedback(), uncached_months
            )
            self.journal.finish(
                name,
                {
                    month.isoformat(): components
                    for month, components in digests.items()
                },
            )
        return digests

    def _build(self, training: Sequence[date], scoring: Sequence[date]) -> None:
        spec, spark = self.spec, self.workspace.spark
        anchors = sorted({*training, *scoring})
        tasks = [
            partial(self._series, anchors),
            partial(self.dictionary, training, scoring),
        ]
        (series_df, growth_pool_df), dictionary = run_concurrently(spark, tasks)
        level_tables = build_level_tables(series_df, spec, growth_pool_df)

        def write_split(split: str, periods: Sequence[date]) -> None:
            cohort_filter = (
                training_cohort(spec) if split == TRAINING else scoring_cohort()
            )
            cohort_df = series_df.where(
                cohort_filter & is_in_periods("anchor", periods)
            )
            features_df = feature_rows(
                cohort_df, level_tables, self.inputs.prices(periods), dictionary, spec
            )
            for period in periods:
                self.workspace.journal.reopen(self.step_name(split, period))
            self.table(split).replace(
                features_df, covering=[(period,) for period in periods]
            )

        periods_by_split = {TRAINING: training, SCORING: scoring}
        run_concurrently(
            spark,
            [
                partial(write_split, split, periods)
                for split, periods in periods_by_split.items()
                if periods
            ],
        )

    def _series(self, anchors: Sequence[date]) -> tuple[DataFrame, DataFrame | None]:
        """Return the anchors' series for all roles, and the pool's series after growth exclusions (None if disabled)."""
        spec, inputs = self.spec, self.inputs
        if "region_id" in spec.grain:
            inputs.requiring("region_id")
        members_df = get_panel_members(
            inputs.sales(spec.constancy.span(anchors)),
            inputs.cutoffs,
            anchors,
            spec.constancy,
        )
        if not spec.growth_exclusions:
            return self._series_of(members_df, anchors, self.feedback()), None
        members_df = materialize(members_df, "members")
        pool_df = members_df.where(F.col("cutoff").isNull())
        growth_members_df = join_lookup(
            pool_df, inputs.table("growth_exclusions"), ["supplier_id"], "left_anti"
        )
        return self._series_of(members_df, anchors, self.feedback()), self._series_of(
            growth_members_df, anchors
        )

    def _series_of(
        self,
        members_df: DataFrame,
        anchors: Sequence[date],
        feedback: DataFrame | None = None,
    ) -> DataFrame:
        """Build the members' lagged series, enriched with the attributes and clusters used as aggregation keys."""
        spec, inputs = self.spec, self.inputs
        sales_df = inputs.sales(spec.lookback.span(anchors))
        slices_df = build_anchor_slices(
            sales_df, members_df, anchors, spec.lookback, spec.grain, feedback
        )
        series_df = build_lagged_series(slices_df, spec.lookback, spec.grain)
        return materialize_in_small_tasks(
            enrich(series_df, inputs.products, inputs.clusters(spec.cluster_maps)),
            "series",
        )

    def _fit_dictionary(self, horizon: date) -> CategoryDictionary:
        journal = self.workspace.journal.given(horizon, self._fingerprint)
        name = f"{self.step_name('dictionaries', horizon)}-{journal.signature}"
        table = self.workspace.table(name, DICTIONARY_SCHEMA)

        def fit() -> None:
            table.overwrite(
                build_category_codes(
                    self.inputs.observed((date.min, horizon)), self.inputs.products
                )
            )

        journal.step(name, fit)
        dictionary = CategoryDictionary(table.read())
        if not dictionary.unseen_code:
            logger.warning(
                "the dictionary of %s is empty, so all categories get the same code",
                self.spec.name,
            )
        return dictionary

    @cached_property
    def _dictionaries(self) -> dict[date, CategoryDictionary]:
        return {}

    @cached_property
    def _fingerprint(self) -> str:
        table_names = [
            "unit_reports",
            "supplier_cutoffs",
            "product_info",
            "product_prices",
        ]
        table_names += [cluster_map.table for cluster_map in self.spec.cluster_maps]
        table_names += ["growth_exclusions"] if self.spec.growth_exclusions else []
        return self.inputs.fingerprint(*table_names)
