"""Reference DuckDB SQL for the ``features`` queries, over views named after the input tables."""

from wickcast.queries.feed_sql import BARS, IS_VALID_CANDLE, LATEST_VERSIONS
from wickcast.queries.samples_sql import LABELS_TEMPLATE
from wickcast.queries.scores_sql import CONFUSION_AGGREGATES, METRICS_TEMPLATE
from wickcast.queries.store_sql import FEATURE_LIST, IS_COMPLETE

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY symbol, interval_name ORDER BY ts)"


def _rolling_agg_sql(size: int, aggregate: str, expr: str) -> str:
    frame = f"OVER (w ROWS {size - 1} PRECEDING)"
    return (
        f"CASE WHEN count({expr}) {frame} = {size} THEN {aggregate}({expr}) {frame} END"
    )


def _ema_sql(expr: str, span: int) -> str:
    """Build SQL for the exact EMA by applying the recurrence over the series up to each row."""
    alpha = f"(2::DOUBLE / {span + 1})"
    reducer = f"lambda average, x: (1 - {alpha}) * average + {alpha} * x"
    return f"list_reduce(list({expr}) OVER (w ROWS UNBOUNDED PRECEDING), {reducer})"


FEATURES_TEMPLATE = f"""
WITH steps AS (
    SELECT symbol, interval_name, ts, open, high, low, close, volume, trades,
           (close > open)::INTEGER AS up_candle,
           close / nullif(lag(close) OVER w, 0) - 1 AS close_return_1,
           volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change,
           close - lag(close) OVER w AS delta,
           lag(open, 15) OVER w AS window_open,
           {_ema_sql("close", 12)} AS ema12,
           {_ema_sql("close", 26)} AS ema26
    FROM ({{bars}}) {_SERIES_WINDOW}),
windows AS (
    SELECT *, {_rolling_agg_sql(16, "max", "high")} AS window_high,
           {_rolling_agg_sql(16, "min", "low")} AS window_low,
           {_rolling_agg_sql(16, "sum", "volume")} AS window_volume_sum,
           {_rolling_agg_sql(16, "avg", "volume")} AS window_volume_mean,
           {_rolling_agg_sql(16, "stddev_samp", "volume")} AS window_volume_std,
           {_rolling_agg_sql(16, "avg", "close_return_1")} AS mean_15m_return,
           {_rolling_agg_sql(16, "stddev_samp", "close_return_1")} AS std_15m_return,
           {_rolling_agg_sql(16, "max", "close_return_1")} AS max_15m_return,
           {_rolling_agg_sql(16, "min", "close_return_1")} AS min_15m_return,
           {_rolling_agg_sql(16, "avg", "up_candle")} AS up_candle_ratio,
           {_rolling_agg_sql(32, "stddev_samp", "close_return_1")} AS volatility_32,
           {_rolling_agg_sql(7, "avg", "close")} AS ma7,
           {_rolling_agg_sql(20, "avg", "close")} AS ma20,
           {_rolling_agg_sql(25, "avg", "close")} AS ma25,
           {_rolling_agg_sql(99, "avg", "close")} AS ma99,
           {_rolling_agg_sql(20, "stddev_samp", "close")} AS deviation,
           {_rolling_agg_sql(14, "avg", "(abs(delta) + delta) / 2")} AS rise,
           {_rolling_agg_sql(14, "avg", "(abs(delta) - delta) / 2")} AS fall,
           {_ema_sql("ema12 - ema26", 9)} AS macd_signal
    FROM steps {_SERIES_WINDOW}),
formulas AS (
    SELECT *, (close - open) / nullif(open, 0) AS candle_return,
           (high - low) / nullif(open, 0) AS candle_range_pct,
           abs(close - open) / nullif(open, 0) AS candle_body_pct,
           close AS window_close,
           (close - window_open) / nullif(window_open, 0) AS window_return,
           (window_high - window_low) / nullif(window_open, 0) AS window_range,
           abs(close - window_open) / nullif(window_open, 0) AS window_body_size,
           volume / nullif(window_volume_mean, 0) AS volume_ratio_16,
           (close - window_low) / nullif(window_high - window_low, 0) AS close_position,
           std_15m_return AS volatility_16,
           ema12 - ema26 AS macd,
           CASE WHEN fall = 0 THEN if(rise = 0, 50, 100)
                ELSE 100 - 100 / (1 + rise / fall) END AS rsi,
           ma20 + 2 * deviation AS bb_upper,
           ma20 - 2 * deviation AS bb_lower,
           (bb_upper - bb_lower) / nullif(ma20, 0) AS bb_width,
           (close - ma7) / nullif(ma7, 0) AS distance_ma7,
           (close - ma25) / nullif(ma25, 0) AS distance_ma25,
           (close - ma99) / nullif(ma99, 0) AS distance_ma99
    FROM windows)
SELECT symbol, interval_name, ts, make_timestamp(ts * 1000000) AS iso, {FEATURE_LIST} FROM formulas
"""

FEATURE_TABLE = FEATURES_TEMPLATE.format(bars=BARS)

CANDLE_SHAPES = f"""
SELECT symbol, interval_name, ts, candle_return, candle_range_pct, candle_body_pct, up_candle,
       close_return_1
FROM ({FEATURE_TABLE})
"""

WINDOW_PRICES = f"""
SELECT symbol, interval_name, ts, window_open, window_high, window_low, window_close,
       window_return, window_range, window_body_size, close_position
FROM ({FEATURE_TABLE})
"""

VOLUMES = f"""
SELECT symbol, interval_name, ts, window_volume_sum, window_volume_mean, window_volume_std,
       volume_change, volume_ratio_16
FROM ({FEATURE_TABLE})
"""

RETURN_STATISTICS = f"""
SELECT symbol, interval_name, ts, mean_15m_return, std_15m_return, max_15m_return, min_15m_return,
       up_candle_ratio, volatility_16, volatility_32
FROM ({FEATURE_TABLE})
"""

MOVING_AVERAGES = f"""
SELECT symbol, interval_name, ts, ma7, ma25, ma99, distance_ma7, distance_ma25, distance_ma99
FROM ({FEATURE_TABLE})
"""

EXPONENTIAL_AVERAGES = f"""
SELECT symbol, interval_name, ts, ema12, ema26, macd, macd_signal FROM ({FEATURE_TABLE})
"""

RELATIVE_STRENGTH = f"SELECT symbol, interval_name, ts, rsi FROM ({FEATURE_TABLE})"

BOLLINGER_BANDS = f"""
SELECT symbol, interval_name, ts, bb_upper, bb_lower, bb_width FROM ({FEATURE_TABLE})
"""

LAG_LEAD_VALUES = f"""
SELECT symbol, interval_name, ts, lag(close) OVER w AS close_lag_1,
       lag(open, 15) OVER w AS open_lag_15, lead(close, 16) OVER w AS close_lead_16,
       close - close_lag_1 AS close_diff, close / nullif(close_lag_1, 0) - 1 AS close_change,
       volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change
FROM ({LATEST_VERSIONS}) {_SERIES_WINDOW}
"""

ROLLING_STATISTICS = " UNION ALL ".join(f"""(
    SELECT symbol, interval_name, ts, {size} AS window_size,
           {_rolling_agg_sql(size, "sum", "close")} AS close_sum,
           {_rolling_agg_sql(size, "avg", "close")} AS close_mean,
           {_rolling_agg_sql(size, "stddev_samp", "close")} AS close_std,
           {_rolling_agg_sql(size, "max", "close")} AS close_max,
           {_rolling_agg_sql(size, "min", "close")} AS close_min
    FROM ({LATEST_VERSIONS}) {_SERIES_WINDOW})""" for size in (16, 99))

EXACT_LATEST_EMAS = f"""
SELECT symbol, interval_name, ts, close, ema12, ema26, macd, macd_signal,
       max(abs(close)) OVER (PARTITION BY symbol, interval_name) AS greatest_close
FROM ({FEATURE_TABLE})
QUALIFY ts = max(ts) OVER (PARTITION BY symbol, interval_name)
"""

REFRESHED_FEATURES = f"""
SELECT f.* FROM ({FEATURE_TABLE}) f
JOIN (SELECT symbol, interval_name, min(ts) AS start_ts FROM candles
      WHERE {IS_VALID_CANDLE} AND received_at >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
      GROUP BY ALL) USING (symbol, interval_name)
WHERE ts >= start_ts
"""

EVENT_MOMENTUM = f"""
WITH hourly AS (
    SELECT event_type AS symbol, epoch(date_trunc('hour', e.ts))::BIGINT AS ts,
           first(value ORDER BY e.ts, event_id, value) AS open,
           last(value ORDER BY e.ts, event_id, value) AS close, count(*) AS trades
    FROM events e WHERE event_type IS NOT NULL AND e.ts IS NOT NULL AND isfinite(value)
    GROUP BY 1, 2),
returned AS (
    SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r
    FROM hourly)
SELECT symbol, ts, open, close, trades, {_rolling_agg_sql(7, "avg", "close")} AS ma7,
       {_rolling_agg_sql(25, "avg", "close")} AS ma25, {_rolling_agg_sql(99, "avg", "close")} AS ma99,
       {_rolling_agg_sql(16, "stddev_samp", "r")} AS volatility_16,
       close / nullif(lag(open, 15) OVER w, 0) - 1 AS window_return,
       if(window_return > 0, 1, 0) AS prediction
FROM returned WINDOW w AS (PARTITION BY symbol ORDER BY ts)
QUALIFY row_number() OVER w >= 99
"""

_MONTHLY_CONFUSION_COUNTS = f"""
SELECT symbol, interval_name,
       date_trunc('month', make_timestamp(ts * 1000000))::DATE AS month_start, {CONFUSION_AGGREGATES}
FROM (SELECT *, target_up_4h AS y_true, (window_return > 0)::INTEGER AS y_pred
      FROM ({LABELS_TEMPLATE.format(rows=f"SELECT * FROM ({FEATURE_TABLE}) WHERE {IS_COMPLETE}")}))
WHERE y_true IS NOT NULL GROUP BY ALL
"""

MONTHLY_BASELINE = f"""
SELECT symbol, interval_name, month_start, tn, fp, fn, tp, accuracy, balanced_accuracy, macro_f1
FROM ({METRICS_TEMPLATE.format(cells=_MONTHLY_CONFUSION_COUNTS)})
"""
