"""DuckDB SQL equivalents of the ``samples`` queries, over views named after the tables."""

from wickcast.queries.scores_sql import (
    AUC_TEMPLATE,
    CONFUSION_AGGREGATES,
    METRIC_LIST,
    METRICS_TEMPLATE,
)
from wickcast.queries.store_sql import (
    UNNEST_FEATURES,
    FEATURE_LIST,
    IS_COMPLETE,
    STORED,
)
from wickcast.schema import FEATURES

LABELS_TEMPLATE = """
SELECT r.*, make_timestamp(lead(ts, 16) OVER ahead * 1000000) AS future_time,
       lead(close, 16) OVER ahead AS future_close_4h,
       coalesce(lead(ts, 16) OVER ahead = ts + 16 * step_seconds, false) AS valid_future_window,
       future_close_4h / nullif(close, 0) - 1 AS future_return_4h,
       CASE WHEN valid_future_window AND future_return_4h > 0.0015::DOUBLE THEN 1
            WHEN valid_future_window AND future_return_4h < -0.0015::DOUBLE THEN 0
       END AS target_up_4h
FROM ({rows}) r LEFT JOIN bar_intervals USING (interval_name)
WINDOW ahead AS (PARTITION BY symbol, interval_name ORDER BY ts)
"""

_LABELLED = LABELS_TEMPLATE.format(rows=STORED)

LABELS = f"""
SELECT symbol, interval_name, ts, future_time, future_close_4h, valid_future_window,
       future_return_4h, target_up_4h
FROM ({_LABELLED})
"""

LABEL_COUNTS = f"""
SELECT symbol, interval_name, count(*) AS row_count,
       count(*) FILTER (target_up_4h = 1) AS ups, count(*) FILTER (target_up_4h = 0) AS downs,
       count(*) FILTER (NOT valid_future_window) AS no_window,
       count(*) FILTER (valid_future_window AND future_return_4h IS NULL) AS no_return,
       count(*) FILTER (valid_future_window AND abs(future_return_4h) <= 0.0015) AS dead_band,
       ups / nullif(ups + downs, 0) AS up_share, downs / nullif(ups + downs, 0) AS down_share,
       count(DISTINCT target_up_4h)::INTEGER AS classes
FROM ({_LABELLED}) GROUP BY 1, 2
"""

LABEL_SWEEP = f"""
WITH moves AS (
    SELECT interval_name, horizon, window_return,
           CASE WHEN lead(ts, horizon) OVER w = ts + horizon * step_seconds
                THEN lead(close, horizon) OVER w / nullif(close, 0) - 1 END AS r
    FROM (SELECT *, unnest([4, 16, 96]) AS horizon FROM ({STORED}))
    LEFT JOIN bar_intervals USING (interval_name)
    WINDOW w AS (PARTITION BY symbol, interval_name, horizon ORDER BY ts))
SELECT interval_name, horizon, threshold_bp, count(*) FILTER (r > threshold_bp / 10000) AS ups,
       count(*) FILTER (r < -threshold_bp / 10000) AS downs, count(*) - ups - downs AS unlabelled,
       avg(((window_return > 0) = (r > 0))::INTEGER) FILTER (abs(r) > threshold_bp / 10000)
           AS baseline_accuracy
FROM (SELECT *, unnest([0, 15, 50]) AS threshold_bp FROM moves) GROUP BY 1, 2, 3
"""

SAMPLES = f"""
SELECT symbol, interval_name, ts, make_timestamp(ts * 1000000) AS iso, {FEATURE_LIST}, target_up_4h
FROM ({_LABELLED}) WHERE target_up_4h IS NOT NULL AND {IS_COMPLETE}
"""

_SPLITS_TEMPLATE = f"""
SELECT *, n // 6 AS m, n - (6 - fold) * m AS s, place >= s AS is_test
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold
      FROM (SELECT *, dense_rank() OVER (PARTITION BY {{keys}} ORDER BY ts) - 1 AS place,
                   count(DISTINCT ts) OVER (PARTITION BY {{keys}}) AS n
            FROM ({SAMPLES})))
WHERE m > 0 AND n - 5 * m - 17 >= 0 AND (place <= s - 17 OR place BETWEEN s AND s + m - 1)
"""
SERIES_SPLITS = _SPLITS_TEMPLATE.format(keys="symbol, interval_name")
POOLED_SPLITS = _SPLITS_TEMPLATE.format(keys="interval_name")

_FOLD_AGGREGATES = """
min(iso) FILTER (NOT is_test) AS train_from, max(iso) FILTER (NOT is_test) AS train_to,
min(iso) FILTER (is_test) AS test_from, max(iso) FILTER (is_test) AS test_to,
count(*) FILTER (NOT is_test) AS train_size, count(*) FILTER (is_test) AS test_size
"""

SERIES_FOLDS = f"SELECT symbol, interval_name, fold, {_FOLD_AGGREGATES} FROM ({SERIES_SPLITS}) GROUP BY ALL"

POOLED_FOLDS = f"SELECT interval_name, fold, {_FOLD_AGGREGATES} FROM ({POOLED_SPLITS}) GROUP BY ALL"

READINESS = f"""
WITH counts AS (
    SELECT symbol, interval_name, count(*) AS stored_rows, count(target_up_4h) AS samples,
           count(*) FILTER (target_up_4h = 1) AS ups, count(*) FILTER (target_up_4h = 0) AS downs
    FROM ({STORED}) LEFT JOIN ({SAMPLES}) USING (symbol, interval_name, ts) GROUP BY ALL),
first_fold AS (
    SELECT symbol, interval_name, count(DISTINCT target_up_4h) AS classes
    FROM ({SERIES_SPLITS}) WHERE fold = 1 AND NOT is_test GROUP BY ALL)
SELECT counts.*, CASE WHEN samples = 0 THEN 'no_samples' WHEN least(ups, downs) = 0 THEN 'one_class'
                      WHEN classes IS NULL THEN 'too_short' WHEN classes = 1 THEN 'one_class_fold'
                      ELSE 'ready' END AS status
FROM counts LEFT JOIN first_fold USING (symbol, interval_name)
"""

CLASS_WEIGHTS = f"""
SELECT DISTINCT interval_name, fold, target_up_4h, count(*) OVER same_class AS samples,
       count(*) OVER same_fold / (2 * samples) AS balanced_weight,
       if(target_up_4h = 0, 1, count(*) OVER same_fold / samples - 1) AS boosting_weight
FROM ({POOLED_SPLITS}) WHERE NOT is_test
WINDOW same_fold AS (PARTITION BY interval_name, fold),
       same_class AS (PARTITION BY interval_name, fold, target_up_4h)
"""

FEATURE_SCALES = f"""
SELECT interval_name, fold, feature, avg(value) FILTER (NOT is_test) AS train_mean,
       if(count(DISTINCT value) FILTER (NOT is_test) = 1, 1, stddev_pop(value) FILTER (NOT is_test))
           AS train_scale,
       (avg(value) FILTER (is_test) - train_mean) / train_scale AS test_mean_z
FROM (SELECT interval_name, fold, is_test, {UNNEST_FEATURES} FROM ({POOLED_SPLITS})) GROUP BY 1, 2, 3
"""

HOLDOUT = f"""
WITH scales AS (
    SELECT interval_name, fold, map_from_entries(list((feature, train_mean))) AS means,
           map_from_entries(list((feature, train_scale))) AS deviations
    FROM ({FEATURE_SCALES}) GROUP BY 1, 2)
SELECT symbol, interval_name, ts, if(is_test, 'test', 'train') AS side, target_up_4h,
       if(is_test, NULL, balanced_weight) AS weight,
       {", ".join(f"({x} - means['{x}']) / deviations['{x}'] AS z_{x}" for x in FEATURES)}
FROM ({POOLED_SPLITS}) JOIN scales USING (interval_name, fold)
LEFT JOIN ({CLASS_WEIGHTS}) USING (interval_name, fold, target_up_4h)
WHERE fold = 5
"""

_BASELINE_CONFUSION_COUNTS = f"""
SELECT symbol, interval_name, fold, {CONFUSION_AGGREGATES}, {_FOLD_AGGREGATES}
FROM (SELECT *, if(is_test, target_up_4h, NULL) AS y_true, (window_return > 0)::INTEGER AS y_pred
      FROM ({SERIES_SPLITS}))
GROUP BY ALL
"""

BASELINE_BY_SERIES = f"""
SELECT symbol, interval_name, fold, {METRIC_LIST},
       train_from, train_to, test_from, test_to, train_size, test_size
FROM (SELECT *, (tp * tn + (tp * fp + fn * tn) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
      FROM ({METRICS_TEMPLATE.format(cells=_BASELINE_CONFUSION_COUNTS)}))
"""

FEATURE_AUC = AUC_TEMPLATE.format(
    keys="interval_name, feature",
    rows=f"""SELECT *, value AS score
             FROM (SELECT interval_name, target_up_4h AS y_true, {UNNEST_FEATURES}
                   FROM ({SAMPLES}))""",
)
