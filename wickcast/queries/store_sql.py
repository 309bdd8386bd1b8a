"""DuckDB SQL equivalents of the ``store`` queries, over views named after the tables."""

from wickcast.queries.feed_sql import (
    DECIMAL_PATTERN,
    FINITE_VALUES,
    GAPS_TEMPLATE,
    LAST_CLOSED_TS,
)
from wickcast.schema import EXPORT_COLUMNS, FEATURES, INTEGER_FEATURES

FEATURE_LIST = ", ".join(FEATURES)
IS_COMPLETE = " AND ".join(f"{x} IS NOT NULL" for x in FEATURES)
UNNEST_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST}]) AS value"
)
_FINITE_FEATURES = ", ".join(
    f"CASE WHEN isfinite({x}) THEN {x} END AS {x}" for x in FEATURES
)
_PARTITION_BY_KEY = "PARTITION BY symbol, interval_name, ts"

STORED = f"""
SELECT symbol, interval_name, ts, iso, {_FINITE_FEATURES} FROM feature_store
QUALIFY row_number() OVER ({_PARTITION_BY_KEY} ORDER BY store_id DESC) = 1
"""

CHANGES = f"""
SELECT symbol, interval_name, ts, change_id, iso, {_FINITE_FEATURES} FROM feature_batches
QUALIFY row_number() OVER ({_PARTITION_BY_KEY} ORDER BY change_id DESC) = 1
"""

CHANGED_STORE = f"""
SELECT * FROM ({CHANGES})
UNION ALL BY NAME
SELECT * FROM ({STORED}) ANTI JOIN feature_batches USING (symbol, interval_name, ts)
"""

UPSERTED = f"SELECT * EXCLUDE (change_id) FROM ({CHANGED_STORE})"

_IS_UNCHANGED = " AND ".join(
    f"(s.{x} IS NOT DISTINCT FROM b.{x})" for x in EXPORT_COLUMNS
)

UPSERT_COUNTS = f"""
SELECT symbol, interval_name, count(*) FILTER (s.ts IS NULL) AS inserted,
       count(*) FILTER (s.ts = b.ts AND NOT ({_IS_UNCHANGED})) AS updated,
       count(*) FILTER (s.ts = b.ts AND {_IS_UNCHANGED}) AS unchanged,
       count(*) FILTER (b.ts IS NULL) AS untouched, count(*) AS rows_after
FROM ({STORED}) s FULL JOIN ({CHANGES}) b USING (symbol, interval_name, ts)
GROUP BY 1, 2
"""

MIGRATED_STORE = f"""
WITH old_rows AS (
    SELECT symbol, interval_name, ts, legacy_id, iso, {FINITE_VALUES},
           if(isfinite(ma7), ma7, NULL) AS ma7, if(isfinite(ma25), ma25, NULL) AS ma25, note
    FROM legacy_store WHERE symbol IS NOT NULL AND interval_name IS NOT NULL
    QUALIFY row_number() OVER ({_PARTITION_BY_KEY} ORDER BY legacy_id DESC) = 1)
SELECT symbol, interval_name, ts, legacy_id, {", ".join(f"b.{x}" for x in EXPORT_COLUMNS)}, note
FROM ({CHANGES}) b LEFT JOIN old_rows USING (symbol, interval_name, ts)
UNION ALL BY NAME
SELECT * FROM old_rows ANTI JOIN feature_batches USING (symbol, interval_name, ts)
"""

NUMBERED_ROWS = f"""
SELECT symbol, interval_name, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS row_no,
       iso, {FEATURE_LIST}
FROM ({STORED}) WHERE interval_name = '15m'
"""

RECONCILIATION = f"""
SELECT symbol, interval_name, count(*) AS row_count,
       count(*) FILTER ({IS_COMPLETE}) AS complete_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       last(close ORDER BY ts) AS last_close, sum(close) AS close_sum,
       sum(trades)::BIGINT AS trades_sum
FROM ({UPSERTED}) WHERE length(symbol) <= 20 AND length(interval_name) <= 10 GROUP BY 1, 2
"""

RETENTION_TEMPLATE = f"""
SELECT r.* FROM ({{rows}}) r JOIN bar_intervals USING (interval_name)
WHERE ts BETWEEN {{end}} - 365 * 86400 AND {{end}} AND iso IS NOT NULL AND {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY symbol, interval_name ORDER BY ts DESC)
        <= 365 * 86400 // step_seconds
"""

RETAINED = RETENTION_TEMPLATE.format(rows=STORED, end=LAST_CLOSED_TS)

MISSING_VALUES = f"""
SELECT symbol, interval_name, feature, raw_rows, count(*) AS clean_rows,
       count(*) - count(value) AS missing,
       make_timestamp(min(ts) FILTER (value IS NOT NULL) * 1000000) AS filled_from,
       make_timestamp(max(ts) FILTER (value IS NOT NULL) * 1000000) AS filled_to
FROM (SELECT symbol, interval_name, ts, {UNNEST_FEATURES} FROM ({STORED}))
JOIN (SELECT symbol, interval_name, count(*) AS raw_rows FROM feature_store GROUP BY ALL)
USING (symbol, interval_name)
GROUP BY 1, 2, 3, 4
"""

GAPS = GAPS_TEMPLATE.format(rows=STORED)

LATEST_COMPLETE_ROWS = f"""
SELECT * REPLACE (make_timestamp(ts * 1000000) AS iso)
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_name ORDER BY ts DESC) - 1
                AS newer_rows
      FROM ({STORED}))
WHERE {IS_COMPLETE}
QUALIFY ts = max(ts) OVER (PARTITION BY symbol, interval_name)
"""

MOMENTUM_PREDICTIONS = f"""
SELECT symbol, interval_name, ts, (window_return > 0)::INTEGER AS prediction,
       if(window_return > 0, 'UP', 'DOWN') AS trend, (1 - prediction)::DOUBLE AS prob_down,
       prediction::DOUBLE AS prob_up
FROM ({STORED}) WHERE window_return IS NOT NULL
"""

EXPORTED = (
    f"SELECT * EXCLUDE (ts) FROM ({STORED}) WHERE iso IS NOT NULL AND {IS_COMPLETE}"
)

_HEADERS = f"""
SELECT file_id, count(*) FILTER (line_no != 1) AS data_lines, {list(EXPORT_COLUMNS)} AS wanted,
       list_transform(string_split(coalesce(max(line) FILTER (line_no = 1), ''), ','),
                      lambda cell: lower(trim(cell, ' '))) AS header
FROM export_lines GROUP BY file_id
"""


def _join_names_sql(names: str, condition: str) -> str:
    matching_names = (
        f"list_sort(list_distinct(list_filter({names}, lambda x: {condition})))"
    )
    return f"coalesce(array_to_string({matching_names}, ','), '')"


HEADER_CHECKS = f"""
SELECT file_id, missing, repeated, extra, missing = '' AND repeated = '' AS passed, data_lines
FROM (SELECT *, {_join_names_sql("wanted", "NOT list_contains(header, x)")} AS missing,
             {_join_names_sql("wanted", "len(list_filter(header, lambda y: y = x)) > 1")} AS repeated,
             {_join_names_sql("header", "x != '' AND NOT list_contains(wanted, x)")} AS extra
      FROM ({_HEADERS}))
"""


def _parse_number_sql(name: str) -> str:
    field = f"trim(cells[list_position(header, '{name}')], ' ')"
    value = f"try_cast({field} AS DOUBLE)"
    is_valid = f"regexp_full_match({field}, '{DECIMAL_PATTERN}') AND isfinite({value})"
    if name in INTEGER_FEATURES:
        is_valid = f"{is_valid} AND {value} = floor({value})"
        value = f"try_cast({value} AS INTEGER)"
    return f"CASE WHEN {is_valid} THEN {value} END AS {name}"


IMPORTED = rf"""
WITH accepted AS (
    SELECT *, string_split(line, ',') AS cells,
           trim(cells[list_position(header, 'iso')], ' ') AS written
    FROM export_lines JOIN ({_HEADERS}) USING (file_id)
    WHERE line_no > 1 AND len(cells) = len(header)
      AND file_id IN (SELECT file_id FROM ({HEADER_CHECKS}) WHERE passed)),
timed AS (
    SELECT *, epoch(try_strptime(written || if(len(written) = 19, '+00:00', ''),
                                 '%Y-%m-%d %H:%M:%S%z'))::BIGINT AS ts
    FROM accepted
    WHERE regexp_full_match(written, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?'))
SELECT symbol, interval_name, ts, make_timestamp(ts * 1000000) AS iso,
       {", ".join(map(_parse_number_sql, FEATURES))}
FROM timed WHERE ts IS NOT NULL
QUALIFY row_number() OVER ({_PARTITION_BY_KEY} ORDER BY file_id DESC, line_no DESC) = 1
"""

CORRELATIONS = f"""
WITH cells AS (
    SELECT symbol, interval_name, ts, {UNNEST_FEATURES}, unnest(range({len(FEATURES)})) AS place
    FROM ({STORED}) WHERE {IS_COMPLETE})
SELECT interval_name, a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (symbol, interval_name, ts)
WHERE a.place < b.place GROUP BY 1, 2, 3
"""

SORTED_FEATURE_VALUES = f"""
SELECT interval_name, feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS ascending
FROM (SELECT interval_name, {UNNEST_FEATURES} FROM ({STORED})) GROUP BY 1, 2
"""
