"""Generate price direction labels and select training samples."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wickcast.errors import InsufficientDataError
from wickcast.functions.calls import MOMENTUM_PREDICTION, direction_label
from wickcast.functions.numbers import pct_change, named
from wickcast.functions.times import epoch_to_timestamp
from wickcast.functions.windows import lead
from wickcast.operators.cleaning import (
    IS_COMPLETE,
    clean_values,
    get_version_columns,
    with_step,
)
from wickcast.operators.segments import split_into_segments
from wickcast.schema import FEATURES, KEY_COLUMNS, LABEL, SERIES_KEYS
from wickcast.settings import HORIZON, THRESHOLD, Steps

log = logging.getLogger(__name__)

FUTURE_COLUMNS = (
    "future_time",
    "future_close_4h",
    "valid_future_window",
    "future_return_4h",
    LABEL,
)
IS_SAMPLE = f"({LABEL} IS NOT NULL AND is_complete)"


def with_labels(
    df: DataFrame,
    steps: Steps,
    horizon: int = HORIZON,
    threshold: float = THRESHOLD,
    *,
    version: Sequence[str] = (),
) -> DataFrame:
    """Add the ``FUTURE_COLUMNS``, based on the close price ``horizon`` rows ahead.

    The window is valid only if that row is exactly ``horizon`` steps ahead, so no label spans a
    gap. The label is NULL if the window is invalid or the return is within the threshold.
    """
    lookahead_df = (
        split_into_segments(df, after=horizon, version=version)
        .selectExpr(
            "*",
            f"{lead('ts', horizon)} AS future_ts",
            f"{lead('close', horizon)} AS future_close_4h",
        )
        .filter("is_own")
    )
    is_valid_window = f"(future_ts - ts = {horizon} * step) IS TRUE"
    future_return = pct_change("future_close_4h", "close")
    label_exprs = {
        "future_time": epoch_to_timestamp("future_ts"),
        "valid_future_window": is_valid_window,
        "future_return_4h": future_return,
        LABEL: f"if({is_valid_window}, {direction_label(future_return, threshold)}, NULL)",
    }
    return (
        with_step(lookahead_df, steps)
        .selectExpr("*", *named(label_exprs))
        .drop("segment", "row_no", "series_rows", "is_own", "future_ts", "step")
    )


def label_store(
    store: DataFrame, steps: Steps, horizon: int = HORIZON, threshold: float = THRESHOLD
) -> DataFrame:
    """Clean and label the current rows of a feature store, including incomplete rows.

    ``is_complete`` is computed before the shuffle so that unused feature columns can be pruned.
    """
    cleaned_df = clean_values(store).selectExpr("*", f"{IS_COMPLETE} AS is_complete")
    labelled_df = with_labels(
        cleaned_df, steps, horizon, threshold, version=get_version_columns(store)
    )
    return labelled_df.drop("store_id")


def select_samples(labelled_df: DataFrame) -> DataFrame:
    """Return complete, labelled rows. Columns are selected explicitly to prevent target leakage."""
    return labelled_df.filter(IS_SAMPLE).selectExpr(
        *KEY_COLUMNS, f"{epoch_to_timestamp('ts')} AS iso", *FEATURES, LABEL
    )


def require_both_classes(samples: DataFrame) -> Row:
    """Return the ``samples`` and ``ups`` counts, raising unless both classes are present."""
    counts = samples.selectExpr(
        "count(*) AS samples", f"count_if({LABEL} = 1) AS ups"
    ).first()
    log.info(
        "%d samples: %d up, %d down",
        counts.samples,
        counts.ups,
        counts.samples - counts.ups,
    )
    if counts.samples == 0:
        raise InsufficientDataError("no labelled row has all features")
    if counts.ups in (0, counts.samples):
        raise InsufficientDataError("the samples hold only one class")
    return counts


def count_labels(labelled_df: DataFrame) -> DataFrame:
    """Count each series' labelled rows by class and its unlabelled rows by reason."""
    has_return = "valid_future_window AND future_return_4h IS NOT NULL"
    return (
        labelled_df.groupBy(*SERIES_KEYS)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({LABEL} = 1) AS ups"),
            F.expr(f"count_if({LABEL} = 0) AS downs"),
            F.expr("count_if(NOT valid_future_window) AS no_window"),
            F.expr(
                "count_if(valid_future_window AND future_return_4h IS NULL) AS no_return"
            ),
            F.expr(f"count_if({has_return} AND {LABEL} IS NULL) AS dead_band"),
        )
        .selectExpr(
            "*",
            "try_divide(ups, ups + downs) AS up_share",
            "try_divide(downs, ups + downs) AS down_share",
            "int(ups > 0) + int(downs > 0) AS classes",
        )
    )


def sweep_labels(
    store: DataFrame,
    steps: Steps,
    horizons: Sequence[int],
    thresholds_bp: Sequence[int],
) -> DataFrame:
    """Compute label counts and baseline accuracy per interval, horizon and threshold.

    Thresholds are in basis points. The store is sorted once for all parameter combinations.
    """

    def build_outcome_expr(horizon: int) -> str:
        is_valid_window = f"{lead('ts', horizon)} - ts = {horizon} * step"
        future_return = f"if({is_valid_window}, {pct_change(lead('close', horizon), 'close')}, NULL)"
        return f"struct({horizon} AS horizon, {future_return} AS move)"

    version = get_version_columns(store)
    cleaned_df = clean_values(
        store.select(*KEY_COLUMNS, *version, "close", "window_return")
    )
    is_correct = f"if(window_return IS NULL, NULL, int({MOMENTUM_PREDICTION} = label))"
    return (
        with_step(
            split_into_segments(cleaned_df, after=max(horizons), version=version), steps
        )
        .selectExpr(
            "*", f"array({', '.join(map(build_outcome_expr, horizons))}) AS outcomes"
        )
        .filter("is_own")
        .selectExpr("interval_name", "window_return", "inline(outcomes)")
        .select("*", F.explode(F.lit(list(thresholds_bp))).alias("threshold_bp"))
        .selectExpr("*", f"{direction_label('move', 'threshold_bp / 1e4')} AS label")
        .groupBy("interval_name", "horizon", "threshold_bp")
        .agg(
            F.expr("count_if(label = 1) AS ups"),
            F.expr("count_if(label = 0) AS downs"),
            F.expr("count_if(label IS NULL) AS unlabelled"),
            F.expr(f"avg({is_correct}) AS baseline_accuracy"),
        )
    )
