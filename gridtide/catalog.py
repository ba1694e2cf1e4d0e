"""The jobs that can be started by name. Each takes a session and an input location, and returns a table."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS_BY_MODULE = {
    "jobs.exports": ["load_split_folders", "csv_export_reload"],
    "jobs.features": [
        "feature_table",
        "feature_table_from_csv",
        "features_with_train_statistics",
        "seasonal_profiles",
    ],
    "jobs.frequency": ["frequency_compaction", "incremental_minute_profile"],
    "jobs.ingest": [
        "load_main_csv",
        "load_frequency_csv",
        "load_indicator_csv",
        "csv_to_split_folders",
    ],
    "jobs.revisions": ["merge_main_revisions", "main_version_history", "lag_refresh"],
    "plans.features": ["join_slot_features", "feature_vectors"],
    "plans.frequency": ["frequency_features", "frequency_normalized"],
    "plans.history": ["point_in_time_lags", "past_only_normalization"],
    "plans.indicator": ["indicator_features", "indicator_minute_grid"],
    "plans.quarter_hours": [
        "lag_features",
        "deseasonalized_main",
        "slot_calendar",
        "impute_mean",
    ],
    "models.baselines": [
        "baseline_metrics",
        "top_candidates",
        "baseline_skill_interval",
        "smoothing_baseline",
        "recursive_forecast",
    ],
    "models.day_types": ["daily_shape_clusters"],
    "models.diagnostics": [
        "walk_forward_backtest",
        "feature_group_ablation",
        "early_stopping_curve",
        "feature_importance",
        "model_error_breakdown",
        "hindsight_gap",
    ],
    "models.linear": ["ridge_baseline", "robust_frequency_response"],
    "models.per_area": ["per_area_models"],
    "models.search": ["grid_search_cv", "contiguous_folds"],
    "models.training": [
        "train_job",
        "fit_and_reload_model",
        "evaluate_job",
        "score_test_split",
    ],
    "models.uncertainty": ["imbalance_direction", "prediction_intervals"],
    "reports.balancing": [
        "wind_forecast_error",
        "reserve_activation_daily",
        "imbalance_by_day_type",
        "extreme_imbalance_slots",
        "seasonal_backfit",
    ],
    "reports.frequency": [
        "frequency_resample",
        "frequency_excursions",
        "excursion_reserve_response",
        "daily_frequency_quality",
    ],
    "reports.meters": [
        "meter_health",
        "stuck_meter_runs",
        "meter_agreement",
        "clipped_frequency_stats",
    ],
    "reports.quality": [
        "preview_head",
        "column_profile",
        "imputation_report",
        "daily_input_coverage",
        "main_gaps",
        "lag_availability_audit",
        "train_test_drift",
    ],
    "reports.signals": [
        "feature_correlations",
        "imbalance_autocorrelation",
        "indicator_sign_agreement",
        "head_and_deadband_sweep",
    ],
    "reports.sketches": [
        "approx_slot_quantiles",
        "approx_frequency_distribution",
        "approx_feature_bins",
        "approx_observed_seconds",
    ],
    "reports.timeliness": ["feed_punctuality", "revision_impact"],
    "streaming.heads": [
        "stream_frequency_features",
        "stream_frequency_on_time",
        "stream_indicator_features",
        "stream_slot_join",
    ],
    "streaming.lags": ["stream_lag_features", "stream_scoring"],
    "streaming.landing": [
        "stream_csv_ingest",
        "stream_frequency_landing",
        "stream_revision_upsert",
    ],
    "streaming.monitors": ["stream_frequency_alerts", "stream_error_monitor"],
    "streaming.nowcast": ["live_nowcast"],
}


def all_jobs() -> dict[str, Job]:
    """Every job by its name."""
    return {
        name: getattr(import_module(f"gridtide.{module}"), name)
        for module, names in _JOBS_BY_MODULE.items()
        for name in names
    }
