"""Map each query that can be expressed in plain SQL to its reference SQL."""

from wickcast.queries import (
    features,
    features_sql,
    feed,
    feed_sql,
    samples,
    samples_sql,
    scores,
    scores_sql,
)

REFERENCE_SQL_BY_QUERY = {
    feed.kline_decode: feed_sql.DECODED_CANDLES,
    feed.kline_closed_range: feed_sql.CLOSED_CANDLES,
    feed.kline_quarantine: feed_sql.PAGE_ERRORS,
    feed.fetch_resume_points: feed_sql.RESUME_POINTS,
    feed.backfill_requests: feed_sql.MISSING_PAGES,
    feed.candle_keep_last: feed_sql.LATEST_VERSIONS,
    feed.candle_validation: feed_sql.INVALID_RECORDS,
    feed.candle_gaps: feed_sql.GAPS,
    feed.candle_revisions: feed_sql.DAILY_REVISIONS,
    feed.candle_resample: feed_sql.RESAMPLED,
    features.candle_shape_features: features_sql.CANDLE_SHAPES,
    features.window_price_features: features_sql.WINDOW_PRICES,
    features.volume_features: features_sql.VOLUMES,
    features.return_stat_features: features_sql.RETURN_STATISTICS,
    features.moving_average_features: features_sql.MOVING_AVERAGES,
    features.ema_macd_features: features_sql.EXPONENTIAL_AVERAGES,
    features.rsi_feature: features_sql.RELATIVE_STRENGTH,
    features.bollinger_features: features_sql.BOLLINGER_BANDS,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.lag_lead_change: features_sql.LAG_LEAD_VALUES,
    features.rolling_stats: features_sql.ROLLING_STATISTICS,
    features.incremental_feature_refresh: features_sql.REFRESHED_FEATURES,
    features.event_bar_momentum: features_sql.EVENT_MOMENTUM,
    features.candles_to_baseline_score: features_sql.MONTHLY_BASELINE,
    samples.forward_labels: samples_sql.LABELS,
    samples.label_distribution: samples_sql.LABEL_COUNTS,
    samples.label_parameter_sweep: samples_sql.LABEL_SWEEP,
    samples.training_set: samples_sql.SAMPLES,
    samples.training_readiness: samples_sql.READINESS,
    samples.series_folds: samples_sql.SERIES_FOLDS,
    samples.pooled_folds: samples_sql.POOLED_FOLDS,
    samples.fold_class_weights: samples_sql.CLASS_WEIGHTS,
    samples.fold_feature_scaling: samples_sql.FEATURE_SCALES,
    samples.last_fold_holdout: samples_sql.HOLDOUT,
    samples.baseline_walk_forward: samples_sql.BASELINE_BY_SERIES,
    samples.feature_label_auc: samples_sql.FEATURE_AUC,
    scores.fold_metrics: scores_sql.FOLD_METRICS,
    scores.fold_roc_auc: scores_sql.FOLD_AUC,
    scores.fold_confusion_matrix: scores_sql.CONFUSION_MATRICES,
    scores.cv_leaderboard: scores_sql.LEADERBOARD,
    scores.best_model_choice: scores_sql.BEST_MODELS,
    scores.last_fold_class_report: scores_sql.CLASSIFICATION_REPORTS,
    scores.lift_over_baseline: scores_sql.BASELINE_LIFT,
    scores.probability_calibration: scores_sql.CALIBRATION,
}
