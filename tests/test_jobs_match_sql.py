"""Compare every job that has an exact result against its DuckDB reference query."""

import pytest

from standin.plans import (
    estimates,
    estimates_sql,
    features,
    features_sql,
    growth,
    growth_sql,
    panel,
    panel_sql,
    preparation,
    preparation_sql,
)
from standin.sources import deliveries, deliveries_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    preparation.validate_reports: preparation_sql.FAULT_COUNTS,
    preparation.audit_lookups: preparation_sql.LOOKUP_AUDIT,
    preparation.holdout_split: preparation_sql.HOLDOUT_SIDES,
    preparation.load_inputs: preparation_sql.ENRICHED_SALES,
    preparation.period_totals: preparation_sql.PERIOD_TOTALS,
    preparation.pivot_periods: preparation_sql.WIDE_SALES,
    preparation.dense_series: preparation_sql.DENSE_SERIES,
    deliveries.ingest_report_csv: deliveries_sql.PARSED_LINES,
    deliveries.reload_corrected_delivery: deliveries_sql.LATEST_LINES,
    panel.constant_suppliers: panel_sql.CONSTANT_SUPPLIERS,
    panel.supplier_roster: panel_sql.SUPPLIER_ROSTER,
    panel.reporting_gaps: panel_sql.REPORTING_GAPS,
    panel.build_panel: panel_sql.POOLED_HISTORY,
    panel.anchor_panel: panel_sql.ANCHOR_PANEL,
    panel.series_labels: panel_sql.SERIES_LABELS,
    panel.panel_coverage: panel_sql.POOL_COVERAGE,
    growth.panel_growth: growth_sql.PANEL_GROWTH,
    growth.region_growth_winsorized: growth_sql.CLIPPED_REGION_GROWTH,
    growth.growth_estimates: growth_sql.GROWTH_ESTIMATES,
    growth.region_level_estimates: growth_sql.REGIONAL_ESTIMATES,
    growth.impute_by_growth: growth_sql.FIRST_MONTH_ESTIMATES,
    growth.estimate_revisions: growth_sql.ESTIMATE_REVISIONS,
    growth.recursive_growth_imputation: growth_sql.GAP_ESTIMATES,
    features.encode_category: features_sql.CODED_PRODUCTS,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.monthly_feature_backfill: features_sql.MONTHLY_TRAINING_FEATURES,
    features.feature_store_refresh: features_sql.REFRESHED_FEATURES,
    features.combined_training_features: features_sql.COMBINED_TRAINING_FEATURES,
    features.missing_training_features: features_sql.MISSING_TRAINING_FEATURES,
    features.feedback_scoring_features: features_sql.FEEDBACK_SCORING_FEATURES,
    features.custom_feature_set: features_sql.REGIONAL_FEATURES,
    features.feature_drift: features_sql.PREDICTOR_DRIFT,
    estimates.publish_estimates: estimates_sql.CURRENT_ESTIMATES,
    estimates.append_estimates: estimates_sql.COMPLETED_SALES,
    estimates.completed_market_totals: estimates_sql.MARKET_TOTALS,
    estimates.replace_estimates_with_actuals: estimates_sql.ESTIMATES_AFTER_ACTUALS,
}


@pytest.mark.filterwarnings("ignore::standin.operators.features.LabelLeakWarning")
@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(job, situations):
    assert_matches_sql(job, EXPECTED_SQL[job], situations)
