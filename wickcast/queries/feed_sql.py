"""DuckDB SQL equivalents of the ``feed`` queries, over views named after the tables."""

from wickcast.queries import AS_OF
from wickcast.schema import PRICE_COLUMNS, RAW_VALUE_COLUMNS

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
FINITE_VALUES = ", ".join(
    f"CASE WHEN isfinite({x}) THEN {x} END AS {x}" for x in RAW_VALUE_COLUMNS
)
IS_VALID_CANDLE = " AND ".join(f"isfinite({x})" for x in RAW_VALUE_COLUMNS)
LAST_CLOSED_TS = f"({AS_OF} // step_seconds - 1) * step_seconds"

BARS = f"""
SELECT * FROM candles WHERE {IS_VALID_CANDLE}
QUALIFY row_number() OVER (PARTITION BY symbol, interval_name, ts ORDER BY arrival_id DESC) = 1
"""

CHECKED_PAGES = """
SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
               WHEN http_status != 200 THEN 'http_error'
               WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
               WHEN len(list_filter(json_type(try_cast(body AS JSON), '$[*]'),
                                    lambda kind: kind != 'ARRAY')) > 0 THEN 'bad_body'
          END AS fault
FROM (SELECT DISTINCT * FROM kline_pages)
"""


def _parse_field_sql(index: int, pattern: str, sql_type: str) -> str:
    value = f"try_cast(entry ->> {index} AS {sql_type})"
    matches = f"regexp_full_match(entry ->> {index}, '{pattern}')"
    return f"CASE WHEN {matches} AND isfinite({value}) THEN {value} END"


ENTRIES = f"""
SELECT *, CASE WHEN open_ms IS NULL THEN 0 WHEN open IS NULL THEN 1 WHEN high IS NULL THEN 2
               WHEN low IS NULL THEN 3 WHEN close IS NULL THEN 4 WHEN volume IS NULL THEN 5
               WHEN trades IS NULL THEN 8 END AS bad_slot
FROM (
    SELECT *, {_parse_field_sql(0, "[+-]?[0-9]+", "BIGINT")} AS open_ms,
           {_parse_field_sql(1, DECIMAL_PATTERN, "DOUBLE")} AS open, {_parse_field_sql(2, DECIMAL_PATTERN, "DOUBLE")} AS high,
           {_parse_field_sql(3, DECIMAL_PATTERN, "DOUBLE")} AS low, {_parse_field_sql(4, DECIMAL_PATTERN, "DOUBLE")} AS close,
           {_parse_field_sql(5, DECIMAL_PATTERN, "DOUBLE")} AS volume, {_parse_field_sql(8, "[+-]?[0-9]+", "INTEGER")} AS trades
    FROM (
        SELECT page_id, symbol, interval_name, fetched_at, unnest(entries) AS entry,
               (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_no
        FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS entries
              FROM ({CHECKED_PAGES}) WHERE fault IS NULL)))
"""

DECODED_CANDLES = f"""
SELECT page_id, entry_no, symbol, interval_name, floor(open_ms / 1000)::BIGINT AS ts,
       make_timestamp(ts * 1000000) AS iso, open, high, low, close, volume, trades
FROM ({ENTRIES}) WHERE bad_slot IS NULL
"""

CLOSED_CANDLES_TEMPLATE = f"""
SELECT symbol, interval_name, ts, iso, open, high, low, close, volume, trades
FROM ({DECODED_CANDLES}) JOIN bar_intervals USING (interval_name)
WHERE ts BETWEEN {{end}} - 730 * 86400 AND {{end}}
QUALIFY row_number() OVER (
    PARTITION BY symbol, interval_name, ts ORDER BY page_id DESC, entry_no DESC) = 1
"""

CLOSED_CANDLES = CLOSED_CANDLES_TEMPLATE.format(end=LAST_CLOSED_TS)

PAGE_ERRORS = f"""
SELECT page_id, -1 AS entry_no, symbol, interval_name, fault AS reason, NULL::INTEGER AS bad_slot
FROM ({CHECKED_PAGES}) WHERE fault IS NOT NULL
UNION ALL
SELECT page_id, entry_no, symbol, interval_name,
       if(json_array_length(entry) < 9, 'short_entry', 'bad_value'),
       if(json_array_length(entry) < 9, NULL, bad_slot)
FROM ({ENTRIES}) WHERE bad_slot IS NOT NULL
"""

RESUME_POINTS = f"""
WITH closed AS (
    SELECT symbol, interval_name, max(open_ms) AS last_open_ms
    FROM ({ENTRIES}) JOIN bar_intervals USING (interval_name)
    WHERE bad_slot IS NULL AND (open_ms + step_seconds * 1000) * 1000 <= epoch_us(fetched_at)
    GROUP BY ALL)
SELECT symbol, interval_name, count(*) AS page_count, count(fault) AS failed_pages,
       last(fault IS NOT NULL ORDER BY fetched_at, page_id) AS last_failed, last_open_ms,
       coalesce(last_open_ms + 1, min(start_ms)) AS next_start_ms
FROM ({CHECKED_PAGES}) JOIN bar_intervals USING (interval_name)
LEFT JOIN closed USING (symbol, interval_name)
GROUP BY symbol, interval_name, last_open_ms
"""

MISSING_PAGES = f"""
WITH ranges AS (
    SELECT DISTINCT symbol, interval_name, step_seconds, {LAST_CLOSED_TS} AS end_ts
    FROM kline_pages JOIN bar_intervals USING (interval_name)),
wanted AS (
    SELECT *, least(first_ts + 999 * step_seconds, end_ts) AS last_ts
    FROM (SELECT *, unnest(range(end_ts - 730 * 86400, end_ts + 1, 1000 * step_seconds)) AS first_ts
          FROM ranges)),
closed AS (
    SELECT DISTINCT symbol, interval_name, floor(open_ms / 1000)::BIGINT AS ts
    FROM ({ENTRIES}) JOIN bar_intervals USING (interval_name)
    WHERE bad_slot IS NULL AND ts % step_seconds = 0
      AND (ts + step_seconds) * 1000000 <= epoch_us(fetched_at)),
found AS (
    SELECT w.symbol, w.interval_name, w.first_ts, count(*) AS candles
    FROM closed c ASOF JOIN wanted w
      ON c.symbol = w.symbol AND c.interval_name = w.interval_name AND c.ts >= w.first_ts
    WHERE c.ts <= w.last_ts GROUP BY ALL)
SELECT symbol, interval_name, first_ts * 1000 AS start_ms, last_ts * 1000 AS end_ms,
       ((last_ts - first_ts) // step_seconds + 1)::INTEGER AS expected,
       coalesce(candles, 0)::INTEGER AS held
FROM wanted LEFT JOIN found USING (symbol, interval_name, first_ts)
WHERE held < expected
"""

LATEST_VERSIONS = f"""
SELECT symbol, interval_name, ts, arrival_id, iso::TIMESTAMP AS iso, {FINITE_VALUES},
       count(DISTINCT arrival_id) OVER (PARTITION BY symbol, interval_name, ts) AS versions
FROM candles
QUALIFY row_number() OVER (PARTITION BY symbol, interval_name, ts ORDER BY arrival_id DESC) = 1
"""

CANDLE_RECORDS = f"""
SELECT DISTINCT arrival_id, symbol, interval_name, ts, received_at, {FINITE_VALUES} FROM candles
"""

INVALID_RECORDS = f"""
SELECT arrival_id, symbol, interval_name, ts,
       {" OR ".join(f"{x} IS NULL" for x in RAW_VALUE_COLUMNS)} AS missing_value,
       coalesce({" OR ".join(f"{x} <= 0" for x in PRICE_COLUMNS)}, false) AS bad_price,
       coalesce(volume < 0 OR trades < 0, false) AS bad_amount,
       coalesce(high < open OR high < low OR high < close OR low > open OR low > close, false)
           AS bad_range,
       coalesce(ts % step_seconds != 0, true) AS off_grid
FROM ({CANDLE_RECORDS}) LEFT JOIN bar_intervals USING (interval_name)
WHERE missing_value OR bad_price OR bad_amount OR bad_range OR off_grid
"""

GAPS_TEMPLATE = """
SELECT symbol, interval_name, ts, lead(ts) OVER w AS next_ts,
       ceil((next_ts - ts) / step_seconds)::BIGINT - 1 AS missing_bars,
       least(row_number() OVER w, 16)::INTEGER AS spanning_labels
FROM ({rows}) JOIN bar_intervals USING (interval_name)
WINDOW w AS (PARTITION BY symbol, interval_name ORDER BY ts)
QUALIFY next_ts - ts > step_seconds
"""

GAPS = GAPS_TEMPLATE.format(rows=BARS)

DAILY_REVISIONS = f"""
WITH timed AS (
    SELECT *, (epoch_us(received_at) - (ts + step_seconds) * 1000000) / 1e6 AS delay,
           [open, high, low, close, volume, trades] AS content
    FROM ({CANDLE_RECORDS}) JOIN bar_intervals USING (interval_name)),
per_candle AS (
    SELECT symbol, interval_name, ts, count(*) AS n, max(delay) AS longest,
           first(content ORDER BY arrival_id)
               IS DISTINCT FROM last(content ORDER BY arrival_id) AS changed,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > step_seconds) AS overdue
    FROM timed GROUP BY symbol, interval_name, ts)
SELECT symbol, interval_name, make_timestamp(ts * 1000000)::DATE AS open_date,
       sum(n)::BIGINT AS arrivals, count(*) AS candle_count, count(*) FILTER (n > 1) AS repeated,
       count(*) FILTER (changed) AS revised, sum(early)::BIGINT AS running,
       sum(overdue)::BIGINT AS late, max(longest) AS max_delay_seconds
FROM per_candle GROUP BY ALL
"""

ROLLUP_AGGREGATES = """
first(open ORDER BY b.ts) AS open, max(high) AS high, min(low) AS low,
last(close ORDER BY b.ts) AS close, sum(volume) AS volume, sum(trades)::BIGINT AS trades,
count(*) AS bars
"""

RESAMPLED = f"""
SELECT symbol, b.interval_name, target.interval_name AS target_interval,
       floor(b.ts / target.step_seconds)::BIGINT * target.step_seconds AS ts, {ROLLUP_AGGREGATES},
       count(*) = any_value(target.step_seconds / own.step_seconds) AS is_full
FROM ({BARS}) b JOIN bar_intervals own USING (interval_name)
JOIN bar_intervals target ON target.step_seconds > own.step_seconds
GROUP BY 1, 2, 3, 4
"""

EXACT_COVERAGE = """
SELECT interval_name, date_trunc('month', make_timestamp(ts * 1000000))::DATE AS month_start,
       count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT symbol) AS symbol_count, count(DISTINCT (symbol, ts)) AS candle_count
FROM candles GROUP BY ALL
"""
