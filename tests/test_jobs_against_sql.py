"""Named jobs against their reference SQL, run by DuckDB over the same
Parquet tables, on the smallest scale and on the table copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.oracle import compare, duck
from tidecast.plans import jobs
from tidecast.plans import reference_sql as ref
from tidecast.sources import reference_sql as ingest_ref

CASES = {
    "daily_target": (jobs.daily_target, ref.DAILY_TARGET),
    "daily_attributes": (jobs.daily_attributes, ref.DAILY_ATTRIBUTES),
    "densify_daily": (jobs.densify_daily, ref.DENSIFY_DAILY),
    "hierarchy_mapping": (jobs.hierarchy_mapping, ref.HIERARCHY_MAPPING),
    "clean_events": (jobs.clean_events, ref.CLEAN_EVENTS),
    "holiday_windows": (jobs.holiday_windows, ref.HOLIDAY_WINDOWS),
    "trailing_level": (jobs.trailing_level, ref.TRAILING_LEVEL),
    "weekday_profile": (jobs.weekday_profile, ref.WEEKDAY_PROFILE),
    "baseline_forecast": (jobs.baseline_forecast, ref.BASELINE_FORECAST),
    "seasonal_mix_forecast": (jobs.seasonal_mix_forecast, ref.SEASONAL_MIX_FORECAST),
    "hierarchy_rollup": (jobs.hierarchy_rollup, ref.HIERARCHY_ROLLUP),
    "recent_shares": (jobs.recent_shares, ref.RECENT_SHARES),
    "blended_shares": (jobs.blended_shares, ref.BLENDED_SHARES),
    "topdown_mix_forecast": (jobs.topdown_mix_forecast, ref.TOPDOWN_MIX_FORECAST),
    "quantile_bounds": (jobs.quantile_bounds, ref.QUANTILE_BOUNDS),
    "weighted_lag_lookup": (jobs.weighted_lag_lookup, ref.WEIGHTED_LAG_LOOKUP),
    "rescale_to_total": (jobs.rescale_to_total, ref.RESCALE_TO_TOTAL),
    "residual_correction": (jobs.residual_correction, ref.RESIDUAL_CORRECTION),
    "far_horizon_lift": (jobs.far_horizon_lift, ref.FAR_HORIZON_LIFT),
    "group_reconciliation": (jobs.group_reconciliation, ref.GROUP_RECONCILIATION),
    "option_shape": (jobs.option_shape, ref.OPTION_SHAPE),
    "horizon_hybrid": (jobs.horizon_hybrid, ref.HORIZON_HYBRID),
    "price_features": (jobs.price_features, ref.PRICE_FEATURES),
    "target_lags": (jobs.target_lags, ref.TARGET_LAGS),
    "target_rolling": (jobs.target_rolling, ref.TARGET_ROLLING),
    "demand_segments": (jobs.demand_segments, ref.DEMAND_SEGMENTS),
    "direct_labels": (jobs.direct_labels, ref.DIRECT_LABELS),
    "segment_training_sets": (jobs.segment_training_sets, ref.SEGMENT_TRAINING_SETS),
    "backtest_origins": (jobs.backtest_origins, ref.BACKTEST_ORIGINS),
    "submission_payload": (jobs.submission_payload, ref.SUBMISSION_PAYLOAD),
    "top_options": (jobs.top_options, ref.TOP_OPTIONS),
    "ingest_sales_responses": (jobs.ingest_sales_responses, ingest_ref.INGEST_SALES_RESPONSES),
    "ingest_item_responses": (jobs.ingest_item_responses, ingest_ref.INGEST_ITEM_RESPONSES),
    "ingest_template_responses": (jobs.ingest_template_responses, ingest_ref.INGEST_TEMPLATE_RESPONSES),
    "parse_history_uploads": (jobs.parse_history_uploads, ingest_ref.PARSE_HISTORY_UPLOADS),
}

ODD = ("daily_target", "densify_daily", "baseline_forecast", "seasonal_mix_forecast", "hierarchy_rollup",
       "clean_events", "ingest_sales_responses", "parse_history_uploads", "submission_payload")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, sf001), duck(sf001), sql)
    assert ok, msg


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, odd_dir), duck(odd_dir), sql)
    assert ok, msg
