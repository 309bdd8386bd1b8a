"""Labels, samples and walk-forward folds derived from the feature store."""

from pyspark.sql import DataFrame, SparkSession

from wickcast.operators import folds, labels, profiling, scaling
from wickcast.operators.metrics import METRICS
from wickcast.schema import FEATURES, KEY_COLUMNS, LABEL, SERIES_KEYS
from wickcast.session import materialize
from wickcast.settings import NUM_FOLDS
from wickcast.sources.tables import read_steps, read_table

_POOL_KEYS = ("interval_name",)
_POOLED_FOLD_KEYS = (*_POOL_KEYS, "fold")


def _load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    store = read_table(spark, data_dir, "feature_store")
    return labels.label_store(store, read_steps(spark, data_dir))


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.select_samples(_load_labelled(spark, data_dir))


def _assign_pooled_folds(samples: DataFrame) -> DataFrame:
    samples = materialize(samples)
    return folds.assign_folds(
        samples, folds.compute_fold_bounds(samples, _POOL_KEYS), _POOL_KEYS
    )


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored candle's 16-bar forward return and label. Small moves get no label."""
    return _load_labelled(spark, data_dir).select(*KEY_COLUMNS, *labels.FUTURE_COLUMNS)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count up, down and unlabelled candles per series, with the reasons for missing labels."""
    return labels.count_labels(_load_labelled(spark, data_dir))


def label_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label counts, class balance and baseline accuracy across horizons and thresholds."""
    store = read_table(spark, data_dir, "feature_store")
    steps = read_steps(spark, data_dir)
    return labels.sweep_labels(
        store, steps, horizons=(4, 16, 96), thresholds_bp=(0, 15, 50)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with 45 features and a label. Raise if either class is missing.

    The ordered feature list is stored in the label column's ``features`` metadata.
    """
    samples = materialize(_load_samples(spark, data_dir))
    labels.require_both_classes(samples)
    return samples.withMetadata(LABEL, {"features": list(FEATURES)})


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series is ready for training and cross-validation, and if not, why."""
    return folds.check_cv_readiness(_load_labelled(spark, data_dir))


def series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five expanding-window folds per series."""
    return folds.with_fold_times(
        folds.compute_fold_bounds(_load_samples(spark, data_dir), SERIES_KEYS)
    )


def pooled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five expanding-window folds per interval, with boundaries shared across symbols."""
    return folds.with_fold_times(
        folds.compute_fold_bounds(_load_samples(spark, data_dir), _POOL_KEYS)
    )


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the training split of each pooled fold."""
    splits = _assign_pooled_folds(
        _load_samples(spark, data_dir).select(*_POOL_KEYS, "ts", LABEL)
    )
    return scaling.class_weights(splits.filter("NOT is_test"), _POOLED_FOLD_KEYS)


def fold_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standardisation parameters and test-set drift per pooled fold and feature."""
    samples = materialize(_load_samples(spark, data_dir))
    scales = folds.compute_fold_scales(
        samples, folds.compute_fold_bounds(samples, _POOL_KEYS), _POOL_KEYS
    )
    return scales.selectExpr(
        *_POOLED_FOLD_KEYS,
        scaling.FEATURE_NAME,
        "train_mean",
        "train_scale",
        "test_mean_z",
    )


def last_fold_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last pooled fold, with scaling and class weights fitted on its training split."""
    splits = _assign_pooled_folds(_load_samples(spark, data_dir))
    return scaling.standardize(splits.filter(f"fold = {NUM_FOLDS}"), _POOL_KEYS)


def baseline_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the momentum baseline on per-series folds as a benchmark for classifiers."""
    detail = folds.with_fold_times(
        folds.evaluate_baseline_by_series(_load_samples(spark, data_dir))
    )
    return detail.select(*SERIES_KEYS, "fold", *METRICS, *folds.FOLD_COLUMNS)


def feature_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC against the label, per interval."""
    return profiling.compute_feature_auc(_load_samples(spark, data_dir))
