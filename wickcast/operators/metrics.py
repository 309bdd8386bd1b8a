"""Classification metrics and model rankings from scored rows.

A scored row has ``y_true``, ``y_pred`` and, for probabilistic models, ``y_prob``. Up is the
positive class. All metrics except ROC AUC are derived from the confusion matrix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.functions.numbers import is_finite, named, ratio_or_zero
from wickcast.operators.auc import compute_rank_auc
from wickcast.settings import BASELINE, CLASS_NAMES

CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_PER_CLASS_METRICS = {
    "precision_down": ratio_or_zero("tn", "tn + fn"),
    "recall_down": ratio_or_zero("tn", "tn + fp"),
    "f1_down": ratio_or_zero("2 * tn", "2 * tn + fp + fn"),
    "precision_up": ratio_or_zero("tp", "tp + fp"),
    "recall_up": ratio_or_zero("tp", "tp + fn"),
    "f1_up": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
METRICS = ("accuracy", "balanced_accuracy", "macro_f1", "roc_auc", *_PER_CLASS_METRICS)
COUNT_METRICS = tuple(name for name in METRICS if name != "roc_auc")
# Metrics used to rank models, in priority order.
SELECTION_ORDER = ("macro_f1", "balanced_accuracy", "roc_auc")
REPORT_VALUES = ("precision_value", "recall_value", "f1_value", "support")

ROW_COUNT = "(tn + fp + fn + tp)"
# With 0/1 scores the ROC curve has a single operating point, so AUC equals balanced accuracy.
HARD_SCORE_AUC = "if(tn + fp > 0 AND fn + tp > 0, balanced_accuracy, NULL)"

# Macro averages exclude absent classes, whose per-class metrics are all 0.
_TRUE_CLASS_COUNT = "(int(tn + fp > 0) + int(fn + tp > 0))"
_OBSERVED_CLASS_COUNT = "(int(tn + fp + fn > 0) + int(fp + fn + tp > 0))"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the distinct score log rows that have a valid true label and prediction."""
    return scores.filter("y_true IN (0, 1) AND y_pred IN (0, 1)").distinct()


def confusion_count_exprs(
    label_expr: str = "y_true", prediction_expr: str = "y_pred"
) -> list[Column]:
    """Build aggregate expressions that count ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.expr(
            f"count_if({label_expr} = {actual} AND {prediction_expr} = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores.groupBy(*keys).agg(*confusion_count_exprs())


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add the ``COUNT_METRICS`` to rows of confusion counts. Division by zero yields 0."""
    overall_metrics = {
        "accuracy": ratio_or_zero("tn + tp", ROW_COUNT),
        "balanced_accuracy": ratio_or_zero(
            "recall_down + recall_up", _TRUE_CLASS_COUNT
        ),
        "macro_f1": ratio_or_zero("f1_down + f1_up", _OBSERVED_CLASS_COUNT),
    }
    return counts.selectExpr("*", *named(_PER_CLASS_METRICS)).selectExpr(
        "*", *named(overall_metrics)
    )


def evaluate(
    scores: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Compute confusion counts and all ``METRICS`` per group, shuffling the scores once.

    A group with no probabilities is flagged ``hard_scores`` and its predictions are used as
    scores. ROC AUC is NULL if only some of a group's probabilities are valid. See
    ``compute_rank_auc`` for ``like``.
    """
    indicator_exprs = {
        cell: f"int(y_true <=> {actual} AND y_pred <=> {predicted})"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
    indicators = scores.selectExpr(
        *keys, "y_prob AS score", *named(indicator_exprs)
    ).selectExpr(
        "*",
        "fn + tp AS ups",
        "tn + fp AS downs",
        "int(score IS NOT NULL) AS given",
        f"int(NOT {is_finite('score')}) AS unusable",
    )
    if like is not None:
        like = like.selectExpr(*keys, "y_prob AS score")
    auc_expr = (
        f"CASE WHEN given = 0 THEN {HARD_SCORE_AUC} WHEN unusable = 0 THEN roc_auc END"
    )
    return (
        with_metrics(
            compute_rank_auc(
                indicators, keys, (*CONFUSION_CELLS, "given", "unusable"), like
            )
        )
        .withColumns({"hard_scores": F.expr("given = 0"), "roc_auc": F.expr(auc_expr)})
        .drop("given", "unusable")
    )


def mean_over_folds(fold_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of each metric across folds, ignoring NULL ROC AUC values."""
    return fold_metrics.groupBy(*keys).agg(
        F.expr("int(count(*)) AS folds"), *(F.avg(name).alias(name) for name in METRICS)
    )


def rank_models(model_metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``model_rank`` and a ``saved`` flag that marks the best non-baseline model.

    Metrics are rounded to nine decimals so that floating-point summation order does not affect
    the ranking; ties are broken by model name. Each window partition holds one row per model.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = ", ".join(
        f"round({name}, 9) DESC NULLS LAST" for name in SELECTION_ORDER
    )
    best_classifier_rank = (
        f"min(if(model = '{BASELINE}', NULL, model_rank)) OVER ({partition_by})"
    )
    return model_metrics.selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY {order_by}, model) AS model_rank",
    ).selectExpr("*", f"model_rank <=> {best_classifier_rank} AS saved")


def build_leaderboard(fold_metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each model's mean metrics and rank from one row per model and fold."""
    return rank_models(mean_over_folds(fold_metrics, [*keys, "model"]), keys)


def select_best_models(leaderboard: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the best overall model and the best classifier (kept even if the baseline wins)."""
    return leaderboard.groupBy(*keys).agg(
        F.expr("min_by(model, model_rank) AS best_overall_model"),
        F.expr("max(if(saved, model, NULL)) AS best_ml_model"),
        F.expr("max(if(saved, macro_f1, NULL)) AS best_ml_macro_f1"),
        F.expr(f"min_by(model, model_rank) = '{BASELINE}' AS baseline_first"),
    )


def confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and true class, with a column per predicted class."""
    return counts.selectExpr(
        *keys,
        "stack(2, 0, tn, fp, 1, fn, tp) AS (y_true, predicted_down, predicted_up)",
    )


def build_classification_report(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five rows per group: one per class, accuracy, macro average and weighted average."""
    metric_names = ("precision", "recall", "f1")
    down, up = CLASS_NAMES
    report_rows = {
        down: [*(f"{m}_down" for m in metric_names), "tn + fp"],
        up: [*(f"{m}_up" for m in metric_names), "fn + tp"],
        "accuracy": ["NULL", "NULL", "accuracy", ROW_COUNT],
        "macro avg": [
            *(
                ratio_or_zero(f"{m}_down + {m}_up", _OBSERVED_CLASS_COUNT)
                for m in metric_names
            ),
            ROW_COUNT,
        ],
        "weighted avg": [
            *(
                ratio_or_zero(f"{m}_down * (tn + fp) + {m}_up * (fn + tp)", ROW_COUNT)
                for m in metric_names
            ),
            ROW_COUNT,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report_rows.items()
    )
    aliases = ", ".join(["report_line", *REPORT_VALUES])
    return metrics.selectExpr(
        *keys, f"stack({len(report_rows)}, {stack_args}) AS ({aliases})"
    )


def compute_baseline_lift(
    fold_metrics: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Compute each classifier's lift over the baseline on the folds where both were scored.

    A fold counts as a win only if the macro F1 gain exceeds ``tolerance``, which excludes gains
    caused by rounding error.
    """
    fold_window = f"OVER (PARTITION BY {', '.join([*keys, 'fold'])})"

    def build_gain_expr(metric: str) -> str:
        return f"{metric} - max(if(model = '{BASELINE}', {metric}, NULL)) {fold_window}"

    gain_exprs = {
        "f1_gain": build_gain_expr("macro_f1"),
        "recall_gain": build_gain_expr("balanced_accuracy"),
    }
    return (
        fold_metrics.selectExpr(*keys, "model", *named(gain_exprs))
        .filter(f"model != '{BASELINE}' AND f1_gain IS NOT NULL")
        .groupBy(*keys, "model")
        .agg(
            F.expr("int(count(*)) AS folds"),
            F.expr(f"int(count_if(f1_gain > {tolerance}D)) AS folds_won"),
            F.expr("avg(f1_gain) AS macro_f1_gain"),
            F.expr("avg(recall_gain) AS balanced_accuracy_gain"),
            F.expr("min(f1_gain) AS worst_macro_f1_gain"),
        )
    )


def compute_calibration(
    scores: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with the observed up rate per group and bin (``band``).

    ``calibration_error`` is the group's expected calibration error: the mean absolute difference
    between the two, weighted by row count.
    """
    probability_bin = F.expr(
        f"int(least(floor(y_prob * {num_bins}D), {num_bins - 1})) AS band"
    )
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    calibration_error = f"sum(scored_rows * abs(mean_prob - up_share)) {group_window} / sum(scored_rows) {group_window}"
    return (
        scores.filter("y_prob >= 0 AND y_prob <= 1")
        .groupBy(*keys, probability_bin)
        .agg(
            F.expr("count(*) AS scored_rows"),
            F.expr("avg(y_prob) AS mean_prob"),
            F.expr("avg(y_true) AS up_share"),
            F.expr("avg(pow(y_prob - y_true, 2)) AS brier_score"),
        )
        .selectExpr("*", f"{calibration_error} AS calibration_error")
    )
