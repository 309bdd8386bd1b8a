"""Queries for technical features of the candle feed, by feature group and as a full table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickcast.functions.calls import MOMENTUM_PREDICTION
from wickcast.functions.numbers import pct_change, is_finite
from wickcast.functions.times import as_utc, utc_month
from wickcast.operators import exponential, features, metrics
from wickcast.operators.candles import bars_from_trades
from wickcast.operators.cleaning import IS_COMPLETE, clean_values, filter_valid_candles
from wickcast.operators.labels import with_labels
from wickcast.plans.refresh import FeatureTable
from wickcast.queries import AS_OF
from wickcast.schema import (
    EXPORT_COLUMNS,
    KEY_COLUMNS,
    LABEL,
    SERIES_KEYS,
    require_columns,
)
from wickcast.session import broadcast_if_small, materialize, output_path
from wickcast.settings import DAY, STANDARD_STEPS
from wickcast.sources.tables import read_steps, read_table

_VERSION_COLUMNS = ("arrival_id",)


def _load_valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_candles(read_table(spark, data_dir, "candles"))


def _compute_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return features.compute_features(
        _load_valid_candles(spark, data_dir), columns, version=_VERSION_COLUMNS
    )


def candle_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's return, range, body, direction and change from the previous close."""
    feature_names = (
        "candle_return candle_range_pct candle_body_pct up_candle close_return_1"
    )
    return _compute_features(spark, data_dir, feature_names.split())


def window_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 16-candle OHLC features and the close's position in the high-low range."""
    feature_names = """window_open window_high window_low window_close
               window_return window_range window_body_size close_position"""
    return _compute_features(spark, data_dir, feature_names.split())


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 16-candle volume statistics and volume change from the previous candle."""
    feature_names = "window_volume_sum window_volume_mean window_volume_std volume_change volume_ratio_16"
    return _compute_features(spark, data_dir, feature_names.split())


def return_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, min, max and volatility of returns, and the up-candle ratio."""
    feature_names = """mean_15m_return std_15m_return max_15m_return min_15m_return
               up_candle_ratio volatility_16 volatility_32"""
    return _compute_features(spark, data_dir, feature_names.split())


def moving_average_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 25- and 99-candle moving averages and the close's relative distance from each."""
    feature_names = "ma7 ma25 ma99 distance_ma7 distance_ma25 distance_ma99"
    return _compute_features(spark, data_dir, feature_names.split())


def ema_macd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and the MACD signal line."""
    return _compute_features(spark, data_dir, list(exponential.EMA_COLUMNS))


def rsi_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle RSI using simple moving averages of gains and losses."""
    return _compute_features(spark, data_dir, ["rsi"])


def bollinger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 candles, two sample standard deviations) and relative width."""
    return _compute_features(spark, data_dir, ["bb_upper", "bb_lower", "bb_width"])


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar of every series with its raw values and all 39 features."""
    return require_columns(
        _compute_features(spark, data_dir, EXPORT_COLUMNS), EXPORT_COLUMNS
    )


def lag_lead_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, leads, differences and relative changes. Offsets include rows with nulls."""
    feed = clean_values(read_table(spark, data_dir, "candles"))
    return features.compute_lag_lead_values(feed, version=_VERSION_COLUMNS)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling close statistics over 16 and 99 rows; incomplete windows yield null."""
    feed = clean_values(read_table(spark, data_dir, "candles"))
    return features.compute_rolling_statistics(
        feed, "close", (16, 99), version=_VERSION_COLUMNS
    )


def approx_latest_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' latest EMAs and MACD to within 1e-6 times its maximum close."""
    return exponential.estimate_latest_emas(
        _load_valid_candles(spark, data_dir), version=_VERSION_COLUMNS
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table as of midnight, then refresh it with the records received since.

    The incremental refresh runs twice to simulate a retry. Returns the recomputed rows: each
    series from the earliest timestamp among its new records onward.
    """
    candles = _load_valid_candles(spark, data_dir)
    is_new = f"unix_seconds(received_at) >= {AS_OF - AS_OF % DAY}"
    new_candles = candles.filter(is_new)
    table = FeatureTable(spark, output_path(spark, output, "features"))
    for batch in (candles.filter(f"NOT {is_new}"), new_candles, new_candles):
        table.refresh(batch)
    refresh_starts = materialize(
        new_candles.groupBy(*SERIES_KEYS).agg(F.min("ts").alias("start_ts"))
    )
    refreshed = table.read().join(broadcast_if_small(refresh_starts), list(SERIES_KEYS))
    return refreshed.filter("ts >= start_ts").drop("start_ts")


def event_bar_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events as trades into hourly bars with trend, volatility and a momentum signal."""
    events = read_table(spark, data_dir, "events")
    trades = events.filter(
        f"event_type IS NOT NULL AND ts IS NOT NULL AND {is_finite('value')}"
    ).selectExpr(
        "event_type AS symbol",
        f"{as_utc('ts', dict(events.dtypes)['ts'])} AS traded_at",
        "event_id AS trade_id",
        "value AS price",
    )
    bars = materialize(bars_from_trades(trades, "1h", STANDARD_STEPS["1h"]))
    output_columns = ["open", "close", "trades", "ma7", "ma25", "ma99", "volatility_16"]
    return (
        features.compute_features(bars, [*output_columns, "window_open", "row_no"])
        .filter(f"row_no > {features.LOOKBACK}")
        .selectExpr(
            "symbol",
            "ts",
            *output_columns,
            f"{pct_change('close', 'window_open')} AS window_return",
        )
        .selectExpr("*", f"{MOMENTUM_PREDICTION} AS prediction")
    )


def candles_to_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels from the raw feed and evaluate the momentum baseline per month."""
    complete_rows = feature_table(spark, data_dir).filter(IS_COMPLETE)
    rows = materialize(complete_rows.select(*KEY_COLUMNS, "close", "window_return"))
    predictions = (
        with_labels(rows, read_steps(spark, data_dir))
        .filter(f"{LABEL} IS NOT NULL")
        .selectExpr(
            *SERIES_KEYS,
            f"{utc_month('ts')} AS month_start",
            f"{LABEL} AS y_true",
            f"{MOMENTUM_PREDICTION} AS y_pred",
        )
    )
    counts = metrics.confusion_counts(predictions, [*SERIES_KEYS, "month_start"])
    return metrics.with_metrics(counts).select(
        *counts.columns, "accuracy", "balanced_accuracy", "macro_f1"
    )
