"""DuckDB SQL equivalents of the ``scores`` queries, over views named after the tables."""

METRIC_LIST = """accuracy, balanced_accuracy, macro_f1, roc_auc,
precision_down, recall_down, f1_down, precision_up, recall_up, f1_up"""

CONFUSION_AGGREGATES = """
count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn,
count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn,
count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp
"""

METRICS_TEMPLATE = """
SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
       list_avg([tn / nullif(tn + fp, 0), tp / nullif(tp + fn, 0)]) AS balanced_accuracy,
       list_avg([2 * tn / nullif(2 * tn + fp + fn, 0), 2 * tp / nullif(2 * tp + fp + fn, 0)])
           AS macro_f1,
       tn / greatest(tn + fn, 1) AS precision_down, tn / greatest(tn + fp, 1) AS recall_down,
       2 * tn / greatest(2 * tn + fp + fn, 1) AS f1_down,
       tp / greatest(tp + fp, 1) AS precision_up, tp / greatest(tp + fn, 1) AS recall_up,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_up
FROM ({cells})
"""

# Compute ROC AUC from the mean rank of the positive class, using average ranks for ties.
AUC_TEMPLATE = """
SELECT {keys}, count(*) FILTER (y_true = 1) AS ups, count(*) FILTER (y_true = 0) AS downs,
       (avg(mid_rank) FILTER (y_true = 1) - (ups + 1) / 2) / nullif(downs, 0) AS roc_auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank FROM ({rows})
      WINDOW by_score AS (PARTITION BY {keys} ORDER BY score))
GROUP BY {keys}
"""

VALID_SCORES = (
    "SELECT DISTINCT * FROM fold_scores WHERE y_true IN (0, 1) AND y_pred IN (0, 1)"
)

_FOLD_COUNT_METRICS = METRICS_TEMPLATE.format(
    cells=f"SELECT run_id, model, fold, {CONFUSION_AGGREGATES} FROM ({VALID_SCORES}) GROUP BY ALL"
)

FOLD_METRICS = f"""
SELECT run_id, model, fold, tn + fp + fn + tp AS test_size, {METRIC_LIST.replace("roc_auc,", "")}
FROM ({_FOLD_COUNT_METRICS})
"""

FOLD_AUC = f"""
WITH scored AS (
    SELECT *, count(y_prob) OVER (PARTITION BY run_id, model, fold) = 0 AS hard_scores,
           if(hard_scores, y_pred, y_prob) AS score
    FROM ({VALID_SCORES}))
SELECT run_id, model, fold, ups, downs, hard_scores, if(all_finite, roc_auc, NULL) AS roc_auc
FROM ({AUC_TEMPLATE.format(keys="run_id, model, fold", rows="FROM scored")})
JOIN (SELECT run_id, model, fold, hard_scores,
             bool_and(coalesce(isfinite(score), false)) AS all_finite
      FROM scored GROUP BY ALL) USING (run_id, model, fold)
"""

CONFUSION_MATRICES = f"""
SELECT run_id, model, fold, unnest([0, 1]) AS y_true, unnest([tn, fn]) AS predicted_down,
       unnest([fp, tp]) AS predicted_up
FROM ({_FOLD_COUNT_METRICS})
"""

LEADERBOARD = f"""
SELECT *, row_number() OVER (
           PARTITION BY run_id
           ORDER BY round(macro_f1, 9) DESC, round(balanced_accuracy, 9) DESC,
                    round(roc_auc, 9) DESC NULLS LAST, model)::INTEGER AS model_rank
FROM (SELECT run_id, model, count(*)::INTEGER AS folds,
             {", ".join(f"avg({x}) AS {x}" for x in METRIC_LIST.split(","))}
      FROM ({_FOLD_COUNT_METRICS}) JOIN ({FOLD_AUC}) USING (run_id, model, fold) GROUP BY 1, 2)
"""

BEST_MODELS = f"""
SELECT run_id, arg_min(model, model_rank) AS best_overall_model,
       arg_min(model, model_rank) FILTER (model != 'Random Walk') AS best_ml_model,
       arg_min(macro_f1, model_rank) FILTER (model != 'Random Walk') AS best_ml_macro_f1,
       best_overall_model = 'Random Walk' AS baseline_first
FROM ({LEADERBOARD}) GROUP BY run_id
"""

CLASSIFICATION_REPORTS = f"""
WITH last_fold AS (
    SELECT * FROM ({_FOLD_COUNT_METRICS}) JOIN ({BEST_MODELS}) USING (run_id) WHERE model = best_ml_model
    QUALIFY fold = max(fold) OVER (PARTITION BY run_id)),
classes AS (
    SELECT run_id, unnest(['DOWN', 'UP']) AS report_line, model, fold,
           unnest([precision_down, precision_up]) AS precision_value,
           unnest([recall_down, recall_up]) AS recall_value, unnest([f1_down, f1_up]) AS f1_value,
           unnest([tn + fp, fn + tp]) AS support, unnest([tn + fn, fp + tp]) AS predicted
    FROM last_fold)
SELECT * EXCLUDE (predicted) FROM classes
UNION ALL
SELECT run_id, 'macro avg', model, fold, avg(precision_value), avg(recall_value), avg(f1_value),
       sum(support)::BIGINT
FROM classes WHERE support + predicted > 0 GROUP BY run_id, model, fold
UNION ALL
SELECT run_id, 'weighted avg', model, fold, sum(precision_value * support) / sum(support),
       sum(recall_value * support) / sum(support), sum(f1_value * support) / sum(support),
       sum(support)::BIGINT
FROM classes GROUP BY run_id, model, fold
UNION ALL
SELECT run_id, 'accuracy', model, fold, NULL, NULL, accuracy, tn + fp + fn + tp FROM last_fold
"""

BASELINE_LIFT = f"""
WITH measured AS ({_FOLD_COUNT_METRICS})
SELECT run_id, m.model, count(*)::INTEGER AS folds,
       (count(*) FILTER (m.macro_f1 - b.macro_f1 > 1e-9))::INTEGER AS folds_won,
       avg(m.macro_f1 - b.macro_f1) AS macro_f1_gain,
       avg(m.balanced_accuracy - b.balanced_accuracy) AS balanced_accuracy_gain,
       min(m.macro_f1 - b.macro_f1) AS worst_macro_f1_gain
FROM measured m JOIN measured b USING (run_id, fold)
WHERE m.model != 'Random Walk' AND b.model = 'Random Walk' GROUP BY 1, 2
"""

# Parquet statistics ignore NaN and DuckDB may use them to skip the range filter, so check isfinite.
EXACT_POOLED_AUC = AUC_TEMPLATE.format(
    keys="model",
    rows=f"""SELECT *, y_prob AS score FROM ({VALID_SCORES})
             WHERE isfinite(y_prob) AND y_prob BETWEEN 0 AND 1""",
)

CALIBRATION = f"""
WITH bands AS (
    SELECT run_id, model, least(floor(y_prob * 10), 9)::INT AS band, count(*) AS scored_rows,
           avg(y_prob) AS mean_prob, avg(y_true) AS up_share,
           avg((y_prob - y_true) ^ 2) AS brier_score
    FROM ({VALID_SCORES}) WHERE isfinite(y_prob) AND y_prob BETWEEN 0 AND 1 GROUP BY ALL),
errors AS (
    SELECT run_id, model, weighted_avg(abs(mean_prob - up_share), scored_rows) AS calibration_error
    FROM bands GROUP BY ALL)
SELECT * FROM bands JOIN errors USING (run_id, model)
"""
