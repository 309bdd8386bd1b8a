"""DuckDB SQL equivalents of the final ``live`` results, over views named after the tables."""

from wickcast.queries.feed_sql import (
    BARS,
    DECODED_CANDLES,
    IS_VALID_CANDLE,
    ROLLUP_AGGREGATES,
)
from wickcast.queries.samples_sql import LABELS_TEMPLATE
from wickcast.queries.scores_sql import (
    CONFUSION_AGGREGATES,
    METRICS_TEMPLATE,
    VALID_SCORES,
)

INGESTED_CANDLES = f"""
SELECT symbol, interval_name, ts, page_id, iso, open, high, low, close, volume, trades
FROM ({DECODED_CANDLES}) JOIN bar_intervals USING (interval_name)
JOIN (SELECT DISTINCT page_id, fetched_at FROM kline_pages) USING (page_id)
WHERE (ts + step_seconds) * 1000000 <= epoch_us(fetched_at)
QUALIFY row_number() OVER (
    PARTITION BY symbol, interval_name, ts ORDER BY page_id DESC, entry_no DESC) = 1
"""

FOUR_HOUR_CANDLES = f"""
SELECT symbol, interval_name, floor(b.ts / 14400)::BIGINT * 14400 AS ts, {ROLLUP_AGGREGATES}
FROM ({BARS}) b GROUP BY 1, 2, 3
"""

MATURED_LABELS = f"""
SELECT symbol, interval_name, ts, close, future_close_4h, future_return_4h, target_up_4h
FROM ({LABELS_TEMPLATE.format(rows=BARS)}) WHERE valid_future_window
"""

CURRENT_PREDICTIONS = f"""
WITH closed AS (
    SELECT * FROM candles JOIN bar_intervals USING (interval_name)
    WHERE {IS_VALID_CANDLE} AND epoch_us(received_at) >= (ts + step_seconds) * 1000000
    QUALIFY row_number() OVER (PARTITION BY symbol, interval_name, ts ORDER BY arrival_id DESC) = 1)
SELECT symbol, interval_name, ts,
       make_timestamp((ts + 16 * step_seconds) * 1000000) AS forecast_end,
       (close - lag(open, 15) OVER w) / nullif(lag(open, 15) OVER w, 0) AS window_return,
       CASE WHEN window_return > 0 THEN 'UP' WHEN window_return <= 0 THEN 'DOWN' END AS prediction
FROM closed WINDOW w AS (PARTITION BY symbol, interval_name ORDER BY ts)
QUALIFY lead(ts) OVER w IS NULL AND row_number() OVER w >= 16
"""

_DAILY_CONFUSION_COUNTS = f"""
SELECT model, make_timestamp(ts * 1000000)::DATE AS open_date, {CONFUSION_AGGREGATES} FROM ({VALID_SCORES}) GROUP BY ALL
"""

DAILY_HIT_RATES = f"""
SELECT model, open_date, tn, fp, fn, tp, accuracy, balanced_accuracy
FROM ({METRICS_TEMPLATE.format(cells=_DAILY_CONFUSION_COUNTS)})
"""
