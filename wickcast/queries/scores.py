"""Metrics and rankings of past experiments, computed from their logged test scores."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickcast.operators import metrics
from wickcast.operators.auc import binned_auc
from wickcast.operators.cleaning import keep_latest
from wickcast.plans.training_job import write_evaluation
from wickcast.session import materialize, output_path
from wickcast.sources.files import write_table
from wickcast.sources.tables import read_table

log = logging.getLogger(__name__)

_RUN_KEYS = ("run_id",)
_FOLD_KEYS = (*_RUN_KEYS, "model", "fold")


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "fold_scores"))


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_load_scores(spark, data_dir), _FOLD_KEYS)


def logged_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and all metrics for each logged run, model and fold."""
    raw_scores = read_table(spark, data_dir, "fold_scores")
    return metrics.evaluate(
        metrics.filter_valid_scores(raw_scores), _FOLD_KEYS, like=raw_scores
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy, macro F1 and per-class metrics by model and fold."""
    return metrics.with_metrics(_load_confusion_counts(spark, data_dir)).selectExpr(
        *_FOLD_KEYS, f"{metrics.ROW_COUNT} AS test_size", *metrics.COUNT_METRICS
    )


def fold_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model and fold."""
    return logged_detail(spark, data_dir).select(
        *_FOLD_KEYS, "ups", "downs", "hard_scores", "roc_auc"
    )


def fold_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix per model and fold (rows: true labels, columns: predictions)."""
    return metrics.confusion_matrix(_load_confusion_counts(spark, data_dir), _FOLD_KEYS)


def cv_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each run's models by their mean metrics and write the detail and summary files."""
    detail = materialize(logged_detail(spark, data_dir))
    summary = materialize(metrics.build_leaderboard(detail, _RUN_KEYS))
    write_evaluation(
        detail, summary, output_path(spark, output, "leaderboard"), _RUN_KEYS
    )
    return summary.drop("saved")


def best_model_choice(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each run's best overall model and best classifier. Report runs with no classifier."""
    leaderboard = metrics.build_leaderboard(logged_detail(spark, data_dir), _RUN_KEYS)
    best_models = materialize(metrics.select_best_models(leaderboard, _RUN_KEYS))
    output = output_path(spark, output, "choice")
    runs_without_classifier = write_table(
        best_models.filter("best_ml_model IS NULL"), output, "runs_without_classifier"
    )
    log.info(
        "%d runs have no classifier to keep; see %s",
        runs_without_classifier.count(),
        output,
    )
    return best_models


def last_fold_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support for each run's best classifier on its last fold."""
    detail = materialize(logged_detail(spark, data_dir))
    best_classifiers = metrics.build_leaderboard(detail, _RUN_KEYS).filter("saved")
    last_fold = keep_latest(
        detail.join(best_classifiers, [*_RUN_KEYS, "model"], "left_semi"),
        "fold",
        keys=_RUN_KEYS,
    )
    return metrics.build_classification_report(last_fold, _FOLD_KEYS).select(
        *_RUN_KEYS, "report_line", "model", "fold", *metrics.REPORT_VALUES
    )


def lift_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's lift over the momentum baseline, paired by fold."""
    return metrics.compute_baseline_lift(
        metrics.with_metrics(_load_confusion_counts(spark, data_dir)), _RUN_KEYS
    )


def approx_pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model over all logged probabilities, within 0.002 and without a sort."""
    scores = _load_scores(spark, data_dir).filter("y_prob >= 0 AND y_prob <= 1")
    return binned_auc(scores, ["model"], "y_true", "y_prob", tolerance=0.002)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed up rates in ten bins per run and model."""
    return metrics.compute_calibration(
        _load_scores(spark, data_dir), (*_RUN_KEYS, "model")
    )
