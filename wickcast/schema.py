"""Column names and types shared by every job."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from wickcast.errors import SchemaError

SERIES_KEYS = ("symbol", "interval_name")
KEY_COLUMNS = (*SERIES_KEYS, "ts")
PRICE_COLUMNS = ("open", "high", "low", "close")
RAW_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "trades")
LABEL = "target_up_4h"

# Feature CSV header: the candle timestamp, then the 45 features in model input order.
EXPORT_HEADER = tuple("""
    iso open high low close volume trades
    candle_return candle_range_pct candle_body_pct up_candle close_return_1
    window_open window_high window_low window_close window_return window_range window_body_size
    window_volume_sum window_volume_mean window_volume_std volume_change volume_ratio_16
    mean_15m_return std_15m_return max_15m_return min_15m_return up_candle_ratio close_position
    volatility_16 volatility_32
    MA7 MA25 MA99 EMA12 EMA26 MACD MACD_signal RSI BB_upper BB_lower BB_width
    distance_ma7 distance_ma25 distance_ma99
    """.split())
EXPORT_COLUMNS = tuple(name.lower() for name in EXPORT_HEADER)
FEATURES = EXPORT_COLUMNS[1:]
INTEGER_FEATURES = ("trades", "up_candle")
STORE_COLUMNS = (*KEY_COLUMNS, *EXPORT_COLUMNS)


def feature_type(name: str) -> str:
    """Return the SQL type of a feature column."""
    return "int" if name.lower() in INTEGER_FEATURES else "double"


FEATURE_FIELDS = ", ".join(f"{name} {feature_type(name)}" for name in FEATURES)
PAGE_SCHEMA = (
    "page_id bigint, symbol string, interval_name string, start_ms bigint, end_ms bigint, "
    "fetched_at timestamp, http_status int, body string"
)
CANDLE_SCHEMA = (
    "arrival_id bigint, symbol string, interval_name string, ts bigint, iso timestamp, "
    "open double, high double, low double, close double, volume double, trades int, "
    "received_at timestamp"
)
CHANGE_SCHEMA = (
    "change_id bigint, batch_id bigint, written_at timestamp, symbol string, "
    f"interval_name string, ts bigint, iso timestamp_ntz, {FEATURE_FIELDS}"
)
SCORE_SCHEMA = (
    "run_id bigint, model string, fold int, symbol string, interval_name string, ts bigint, "
    "y_true int, y_pred int, y_prob double"
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has each column exactly once, ignoring case. Extras are allowed."""
    column_counts = Counter(name.lower() for name in df.columns)
    required = [name.lower() for name in columns]
    missing = [name for name in required if column_counts[name] == 0]
    duplicates = [name for name in required if column_counts[name] > 1]
    if missing or duplicates:
        raise SchemaError(f"missing columns: {missing}; repeated columns: {duplicates}")
    return df
