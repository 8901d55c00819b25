"""Feature set configuration and the schema derived from it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from standin.functions.history import STATISTICS
from standin.operators.levels import HISTORY_LEVELS, AggregationLevel, key_columns
from standin.operators.lookups import ATTRIBUTE_DEFAULTS, CLUSTER_MAPS, ClusterMap
from standin.operators.panel import REGIONAL_SERIES_KEYS
from standin.operators.roster import KEPT, MISSING, POOL
from standin.operators.sales import SERIES_KEYS
from standin.periods import MONTHS_PER_STEP, Lookback, as_period

LABEL = "y"
COHORT_ROLES = {
    "missing": (MISSING,),
    "not_missing": (KEPT,),
    "combined": (MISSING, KEPT, POOL),
}
ATTRIBUTE_PREDICTORS = {
    "maker_id": "bigint",
    "category_code": "int",
    "launch_month": "int",
    "launch_year": "int",
}


@dataclass(frozen=True)
class Feedback:
    """Selects the stored predictions used as missing suppliers' sales: those of ``scenario`` prior to ``before``."""

    scenario: str
    before: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "before", as_period(self.before))


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for a feature set. The defaults produce 78 predictors per supplier and product.

    Attributes:
        name: Name of the directory where the feature set is stored.
        periodicity: Step size: ``M`` for one month, ``Q`` for three.
        grain: Forecast key columns: supplier and product, optionally with region.
        levels: Aggregation levels whose history features are added to every row.
        windows: Trailing window lengths, in steps, for the history statistics.
        constant_steps: Number of lookback steps over which a supplier must have sold to count as constant.
        growth_steps: Number of steps in the trailing mean used as the growth baseline.
        growth_levels: Names of the levels that also produce a growth estimate.
        clipped_levels: Names of the growth levels whose outliers are clipped.
        growth_exclusions: Whether to exclude the suppliers in the ``growth_exclusions`` input table from
            growth rates. They keep their roles and still contribute to all history features.
        cohort: Training cohort: ``not_missing`` (listed suppliers that still report),
            ``missing`` (labelled with feedback estimates) or ``combined`` (both, plus the pool).
        feedback: Estimates used to impute missing suppliers' sales in history features and labels.
    """

    name: str = "standard"
    periodicity: str = "Q"
    grain: tuple[str, ...] = SERIES_KEYS
    levels: tuple[AggregationLevel, ...] = HISTORY_LEVELS
    windows: tuple[int, ...] = (3,)
    constant_steps: int = 3
    growth_steps: int = 3
    growth_levels: tuple[str, ...] = ("product", "category", "maker")
    clipped_levels: tuple[str, ...] = ()
    growth_exclusions: bool = False
    cohort: str = "not_missing"
    feedback: Feedback | None = None

    def __post_init__(self) -> None:
        for field in ("grain", "levels", "windows", "growth_levels", "clipped_levels"):
            object.__setattr__(self, field, tuple(getattr(self, field)))
        if errors := [*self._setting_faults(), *self._level_faults()] or [
            *self._name_clashes()
        ]:
            raise ValueError(f"feature set {self.name!r}: {'; '.join(errors)}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> FeatureSpec:
        """Create a spec from a config mapping, such as parsed JSON. ``levels`` maps names to key lists."""
        config = dict(config)
        if "levels" in config:
            config["levels"] = [
                AggregationLevel(name, keys) for name, keys in config["levels"].items()
            ]
        if config.get("feedback"):
            config["feedback"] = Feedback(**config["feedback"])
        return cls(**config)

    @property
    def constancy(self) -> Lookback:
        """The lookback used to identify constant suppliers."""
        return Lookback(self.periodicity, self.constant_steps)

    @property
    def growth_base(self) -> Lookback:
        """The lookback whose mean is the growth baseline."""
        return Lookback(self.periodicity, self.growth_steps)

    @property
    def history(self) -> Lookback:
        """The lookback used for history statistics."""
        return Lookback(self.periodicity, max(self.windows))

    @property
    def lookback(self) -> Lookback:
        """The full lookback needed to compute an anchor's features."""
        return Lookback(self.periodicity, max(self.growth_steps, *self.windows))

    def training_anchors(self, period: date, num_anchors: int = 3) -> tuple[date, ...]:
        """Return the training anchors for ``period``: the ``num_anchors`` steps immediately before it."""
        return Lookback(self.periodicity, num_anchors).before(period)

    @property
    def cluster_maps(self) -> tuple[ClusterMap, ...]:
        """The cluster maps required by the aggregation levels."""
        return tuple(
            cluster_map
            for cluster_map in CLUSTER_MAPS
            if cluster_map.group in key_columns(self.levels)
        )

    def window_prefix(self, level: AggregationLevel, window: int) -> str:
        """Return the column prefix for a window's statistics. Includes the length only if there are multiple windows."""
        return f"{level.name}_w{window}_" if len(self.windows) > 1 else f"{level.name}_"

    def history_columns(self, level: AggregationLevel) -> list[str]:
        """Return a level's predictor column names: each window's statistics, then the lags."""
        stat_columns = [
            self.window_prefix(level, window) + name
            for window in self.windows
            for name in STATISTICS
        ]
        return stat_columns + [f"{level.name}_{lag}" for lag in self.history.lags]

    @property
    def estimate_columns(self) -> list[str]:
        return [f"{name}_growth_est" for name in self.growth_levels]

    @property
    def predictors(self) -> tuple[str, ...]:
        """The predictor column names in schema order, excluding keys and the label."""
        history_columns = [
            name for level in self.levels for name in self.history_columns(level)
        ]
        return (
            *ATTRIBUTE_PREDICTORS,
            *history_columns,
            *self.estimate_columns,
            "price",
        )

    @property
    def predictor_types(self) -> dict[str, str]:
        return {
            name: ATTRIBUTE_PREDICTORS.get(
                name, "int" if name.endswith("_active") else "double"
            )
            for name in self.predictors
        }

    def schema(self, labelled: bool) -> dict[str, str]:
        """Return the table schema: keys, provenance columns, predictors and, if ``labelled``, the label."""
        key_types = {"period": "date"} | dict.fromkeys(self.grain, "bigint")
        provenance_types = {
            "role": "string",
            "cutoff": "date",
            "category": "string",
            "imputed_lags": "int",
        }
        return (
            key_types
            | provenance_types
            | self.predictor_types
            | ({LABEL: "double"} if labelled else {})
        )

    def _setting_faults(self) -> Iterator[str]:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.name):
            yield "the name must be letters, digits, hyphens and underscores"
        if self.periodicity not in MONTHS_PER_STEP:
            yield f"periodicity must be 'M' or 'Q', not {self.periodicity!r}"
        if sorted(self.grain) not in (
            sorted(SERIES_KEYS),
            sorted(REGIONAL_SERIES_KEYS),
        ):
            yield "the grain must be supplier_id and product_id, optionally with region_id"
        if (
            not self.windows
            or min(self.windows) < 1
            or len(set(self.windows)) < len(self.windows)
        ):
            yield "windows must be distinct lengths of at least 1"
        if min(self.constant_steps, self.growth_steps) < 1:
            yield "constant_steps and growth_steps must be at least 1"
        if self.cohort not in COHORT_ROLES:
            yield f"cohort must be one of {', '.join(COHORT_ROLES)}"
        if self.cohort == "missing" and self.feedback is None:
            yield "training on missing suppliers needs feedback, which gives them their labels"

    def _level_faults(self) -> Iterator[str]:
        keys_by_level = {level.name: frozenset(level.keys) for level in self.levels}
        if not self.levels or len(set(keys_by_level.values())) < len(self.levels):
            yield "there must be levels, and they must differ in name and in keys"
        available_keys = {*self.grain, *ATTRIBUTE_DEFAULTS}
        available_keys |= {
            cluster_map.group
            for cluster_map in CLUSTER_MAPS
            if cluster_map.key in available_keys
        }
        for name, keys in keys_by_level.items():
            if keys - available_keys:
                yield f"level {name} needs {', '.join(sorted(keys - available_keys))}, which the grain does not determine"
        for name in self.growth_levels:
            if name not in keys_by_level:
                yield f"growth level {name} is not one of the levels"
            elif "supplier_id" in keys_by_level[name]:
                yield f"growth level {name} is keyed by supplier, but growth is the pool's alone"
        for name in self.clipped_levels:
            if name not in self.growth_levels:
                yield f"clipped level {name} is not a growth level"

    def _name_clashes(self) -> Iterator[str]:
        for name, count in Counter(self.predictors).items():
            if count > 1:
                yield f"two predictors would be named {name}"
