from datetime import date

import pytest

from standin.feature_spec import FeatureSpec, Feedback
from standin.operators.levels import PRODUCT, REGION, SERIES_LEVEL, AggregationLevel


def test_default_spec_has_78_predictors_and_excludes_keys():
    predictors = FeatureSpec().predictors
    assert len(set(predictors)) == len(predictors) == 78
    assert not {"period", "supplier_id", "product_id", "y"} & set(predictors)


def test_column_names_include_window_length_for_multiple_windows():
    spec = FeatureSpec(windows=(1, 5), constant_steps=2)
    columns = spec.history_columns(PRODUCT)
    assert len(columns) == 7 * 2 + 5
    assert {"product_w1_mean", "product_w5_mean", "product_lag5"} <= set(columns)
    assert (spec.constancy.months, spec.lookback.months) == (6, 15)


def test_from_dict_builds_equivalent_spec():
    feedback = {"scenario": "tuned", "before": "2020-01"}
    settings = {
        "levels": {"product": ["product_id"]},
        "growth_levels": ["product"],
        "feedback": feedback,
    }
    assert FeatureSpec.from_dict(settings) == FeatureSpec(
        levels=(PRODUCT,),
        growth_levels=("product",),
        feedback=Feedback("tuned", date(2020, 1, 1)),
    )


@pytest.mark.parametrize(
    ("settings", "fault"),
    [
        ({"name": "../up"}, "the name"),
        ({"periodicity": "W"}, "periodicity"),
        ({"grain": ("supplier_id",)}, "grain"),
        ({"windows": ()}, "windows"),
        ({"windows": (3, 3)}, "windows"),
        ({"windows": (0,)}, "windows"),
        ({"constant_steps": 0}, "constant_steps"),
        ({"cohort": "everyone"}, "cohort"),
        ({"cohort": "missing"}, "needs feedback"),
        ({"levels": (PRODUCT, AggregationLevel("item", ("product_id",)))}, "differ"),
        ({"levels": (PRODUCT, REGION)}, "needs region_id"),
        ({"levels": (SERIES_LEVEL,)}, "not one of the levels"),
        ({"growth_levels": ("series",)}, "keyed by supplier"),
        ({"growth_levels": ("product", "product")}, "two predictors"),
        ({"clipped_levels": ("series",)}, "not a growth level"),
    ],
)
def test_rejects_invalid_settings(settings, fault):
    with pytest.raises(ValueError, match=fault):
        FeatureSpec(**settings)
