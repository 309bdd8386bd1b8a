"""Expanding-window folds for walk-forward cross-validation.

The distinct sample timestamps are split into ``num_folds + 1`` equal blocks, with the remainder
added to the first. Fold ``f`` tests on block ``f + 1`` and trains on all earlier data except the
last ``gap`` timestamps, whose labels would leak information from the test block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.functions.calls import MOMENTUM_PREDICTION
from wickcast.functions.numbers import named
from wickcast.functions.times import epoch_to_timestamp
from wickcast.operators.labels import IS_SAMPLE
from wickcast.operators.metrics import (
    HARD_SCORE_AUC,
    confusion_count_exprs,
    with_metrics,
)
from wickcast.operators.scaling import (
    feature_scales,
    compute_range_moments,
    build_time_ranges,
)
from wickcast.operators.segments import split_into_segments
from wickcast.schema import KEY_COLUMNS, LABEL, SERIES_KEYS
from wickcast.session import broadcast_if_small, materialize
from wickcast.settings import NUM_FOLDS, HORIZON

FOLD_TIMES = ("train_from", "train_to", "test_from", "test_to")
FOLD_COLUMNS = (*FOLD_TIMES, "train_size", "test_size")


def _assign_train_test_splits(
    df: DataFrame, keys: Sequence[str], num_folds: int, gap: int
) -> DataFrame:
    """Replicate each row for every fold that uses it, flagging test rows with ``is_test``.

    ``ts`` must be unique within each group.
    """
    return (
        split_into_segments(df, keys=keys)
        .selectExpr("*", f"series_rows div {num_folds + 1} AS stretch")
        .filter(
            f"is_own AND stretch > 0 AND series_rows - {num_folds} * stretch > {gap}"
        )
        .selectExpr("*", f"explode(sequence(1, {num_folds})) AS fold")
        .selectExpr(
            "*",
            f"row_no - series_rows + ({num_folds + 1} - fold) * stretch AS into_test",
        )
        .filter(f"into_test <= -{gap} OR (into_test > 0 AND into_test <= stretch)")
        .selectExpr("*", "into_test > 0 AS is_test")
    )


def _fold_summary_exprs(samples_per_row: str) -> list[str]:
    return named(
        {
            "train_from": "min(if(is_test, NULL, ts))",
            "train_to": "max(if(is_test, NULL, ts))",
            "test_from": "min(if(is_test, ts, NULL))",
            "test_to": "max(if(is_test, ts, NULL))",
            "train_size": f"sum(if(is_test, 0, {samples_per_row}))",
            "test_size": f"sum(if(is_test, {samples_per_row}, 0))",
        }
    )


def compute_fold_bounds(
    samples: DataFrame,
    keys: Sequence[str],
    num_folds: int = NUM_FOLDS,
    gap: int = HORIZON,
) -> DataFrame:
    """Compute the ``FOLD_COLUMNS`` per group and fold, with times in epoch seconds.

    Group by series for per-series folds, or by interval to share boundaries across symbols and
    prevent look-ahead leakage between them. Groups too short for the first fold are omitted.
    """
    counts_by_ts = materialize(
        samples.groupBy(*keys, "ts").agg(F.count("*").alias("samples"))
    )
    splits = _assign_train_test_splits(counts_by_ts, keys, num_folds, gap)
    return splits.groupBy(*keys, "fold").agg(
        *map(F.expr, _fold_summary_exprs("samples"))
    )


def with_fold_times(bounds: DataFrame) -> DataFrame:
    """Convert fold boundaries from epoch seconds to timestamps."""
    return bounds.withColumns(
        {name: F.expr(epoch_to_timestamp(name)) for name in FOLD_TIMES}
    )


def assign_folds(
    samples: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each sample for every fold in ``bounds`` that uses it, and add ``is_test``."""
    cutoffs = materialize(
        bounds.select(*keys, "fold", "train_to", "test_from", "test_to")
    )
    return (
        samples.join(broadcast_if_small(cutoffs), list(keys))
        .selectExpr("*", "ts >= test_from AS is_test")
        .filter("ts <= train_to OR (is_test AND ts <= test_to)")
        .drop("train_to", "test_from", "test_to")
    )


def compute_fold_scales(
    samples: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``feature_scales`` for every fold in ``bounds`` in one pass over the samples."""
    bounds = materialize(bounds)
    range_ends = bounds.selectExpr(
        *keys, "explode(array(train_to, test_from - 1, test_to)) AS end_ts"
    )
    time_ranges = broadcast_if_small(build_time_ranges(range_ends, keys))
    fold_moments = assign_folds(
        compute_range_moments(samples, time_ranges, keys), bounds, keys
    )
    return feature_scales(fold_moments, [*keys, "fold"])


def evaluate_baseline_by_series(
    samples: DataFrame, num_folds: int = NUM_FOLDS, gap: int = HORIZON
) -> DataFrame:
    """Return the momentum baseline's metrics and the ``FOLD_COLUMNS`` for per-series folds."""
    predictions = materialize(
        samples.selectExpr(*KEY_COLUMNS, LABEL, f"{MOMENTUM_PREDICTION} AS y_pred")
    )
    confusion_exprs = confusion_count_exprs(f"if(is_test, {LABEL}, NULL)", "y_pred")
    counts = (
        _assign_train_test_splits(predictions, SERIES_KEYS, num_folds, gap)
        .groupBy(*SERIES_KEYS, "fold")
        .agg(*confusion_exprs, *map(F.expr, _fold_summary_exprs("1")))
    )
    return with_metrics(counts).selectExpr("*", f"{HARD_SCORE_AUC} AS roc_auc")


def check_cv_readiness(
    labelled_df: DataFrame, num_folds: int = NUM_FOLDS, gap: int = HORIZON
) -> DataFrame:
    """Return sample counts per series and the first issue blocking cross-validation, if any."""
    labels = materialize(
        labelled_df.selectExpr(*KEY_COLUMNS, f"if({IS_SAMPLE}, {LABEL}, NULL) AS label")
    )
    counts = labels.groupBy(*SERIES_KEYS).agg(
        F.expr("count(*) AS stored_rows"),
        F.expr("count(label) AS samples"),
        F.expr("count_if(label = 1) AS ups"),
        F.expr("count_if(label = 0) AS downs"),
    )
    first_fold = (
        _assign_train_test_splits(
            labels.filter("label IS NOT NULL"), SERIES_KEYS, num_folds, gap
        )
        .filter("fold = 1 AND NOT is_test")
        .groupBy(*SERIES_KEYS)
        .agg(F.expr("min(label) != max(label) AS is_mixed"))
    )
    status = """CASE WHEN samples = 0 THEN 'no_samples'
                     WHEN ups = 0 OR downs = 0 THEN 'one_class'
                     WHEN is_mixed IS NULL THEN 'too_short'
                     WHEN NOT is_mixed THEN 'one_class_fold'
                     ELSE 'ready' END"""
    joined_df = counts.join(first_fold, list(SERIES_KEYS), "left")
    return joined_df.selectExpr("*", f"{status} AS status").drop("is_mixed")
