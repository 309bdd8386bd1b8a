"""DuckDB SQL equivalents of the ``jobs`` queries, over views named after the tables."""

from wickcast.queries.features_sql import FEATURES_TEMPLATE
from wickcast.queries.feed_sql import (
    CLOSED_CANDLES,
    CLOSED_CANDLES_TEMPLATE,
    DECODED_CANDLES,
    LAST_CLOSED_TS,
)
from wickcast.queries.jobs import EARLIER_AS_OF
from wickcast.queries.store_sql import IS_COMPLETE, RETENTION_TEMPLATE, STORED


def _feature_batch_sql(end_ts_sql: str) -> str:
    features = FEATURES_TEMPLATE.format(
        bars=CLOSED_CANDLES_TEMPLATE.format(end=end_ts_sql)
    )
    return RETENTION_TEMPLATE.format(rows=features, end=end_ts_sql)


def _upsert_latest_batch_sql(store_sql: str) -> str:
    return f"""
    WITH batch AS ({_feature_batch_sql(LAST_CLOSED_TS)})
    SELECT * FROM batch
    UNION ALL
    SELECT * FROM ({store_sql}) ANTI JOIN batch USING (symbol, interval_name, ts)
    """


BUILT_STORE = _upsert_latest_batch_sql(STORED)

STORE_AFTER_TWO_RUNS = _upsert_latest_batch_sql(
    _feature_batch_sql(f"({EARLIER_AS_OF} // step_seconds - 1) * step_seconds")
)

ROW_AUDIT = f"""
WITH decoded AS (SELECT symbol, interval_name, count(*) AS n FROM ({DECODED_CANDLES}) GROUP BY ALL),
featured AS (
    SELECT symbol, interval_name, count(*) AS n,
           count(*) FILTER (ts >= {LAST_CLOSED_TS} - 365 * 86400) AS recent,
           count(*) FILTER (ts >= {LAST_CLOSED_TS} - 365 * 86400 AND {IS_COMPLETE}) AS whole
    FROM ({FEATURES_TEMPLATE.format(bars=CLOSED_CANDLES)}) JOIN bar_intervals USING (interval_name)
    GROUP BY ALL),
batch AS (
    SELECT symbol, interval_name, count(*) AS n, min(iso) AS kept_from, max(iso) AS kept_to
    FROM ({_feature_batch_sql(LAST_CLOSED_TS)}) GROUP BY ALL)
SELECT symbol, interval_name, coalesce(decoded.n, 0) AS fetched, coalesce(featured.n, 0) AS bars,
       coalesce(recent, 0) AS in_year, coalesce(whole, 0) AS complete_rows,
       coalesce(recent - whole, 0) AS dropped, 365 * 86400 // step_seconds AS expected,
       coalesce(batch.n, 0) AS kept, kept_from, kept_to
FROM (SELECT DISTINCT symbol, interval_name FROM kline_pages)
JOIN bar_intervals USING (interval_name)
LEFT JOIN decoded USING (symbol, interval_name)
LEFT JOIN featured USING (symbol, interval_name)
LEFT JOIN batch USING (symbol, interval_name)
"""
