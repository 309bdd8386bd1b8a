"""Queries that validate, tune, save and apply classifiers on the feature store.

Unless stated otherwise, samples are the 15-minute rows pooled across all symbols.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickcast.errors import InsufficientDataError
from wickcast.models.bundles import Bundle, Bundles
from wickcast.models.fitting import fit_on_all
from wickcast.models.scoring import PREDICTION_COLUMNS
from wickcast.models.specs import (
    CLASSIFIERS,
    BoostingSpec,
    Experiment,
    ForestSpec,
    Logistic,
    ModelSpec,
)
from wickcast.operators import metrics
from wickcast.operators.auc import exact_auc
from wickcast.operators.labels import require_both_classes
from wickcast.operators.trades import TradingRules
from wickcast.plans import appraisal, series_training, training_job
from wickcast.queries.scores import logged_detail
from wickcast.schema import FEATURES, LABEL
from wickcast.session import materialize, output_path
from wickcast.settings import BASELINE
from wickcast.sources.files import write_table
from wickcast.sources.tables import read_steps, read_table, table_path

PENALTIES = (1, 10, 100, 1000)
# Default hyperparameters per model family, plus more regularized variants as the signal is weak.
TREE_CANDIDATES = (
    ForestSpec("forest, depth 5, leaves of 30"),
    ForestSpec("forest, depth 3, leaves of 100", depth=3, min_leaf=100),
    BoostingSpec("boosting, depth 3, rate 0.04"),
    BoostingSpec("boosting, depth 2, rate 0.04", depth=2),
    BoostingSpec("boosting, depth 2, rate 0.01", depth=2, learning_rate=0.01),
)


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    store = read_table(spark, data_dir, "feature_store")
    return training_job.load_samples(store, read_steps(spark, data_dir), Experiment())


def _compute_classifier_scores(
    spark: SparkSession, data_dir: str, *specs: ModelSpec
) -> DataFrame:
    validation = training_job.run_walk_forward(
        _load_samples(spark, data_dir), Experiment(classifiers=specs)
    )
    return validation.scores.filter(F.col("model") != BASELINE)


def _compute_test_scores(
    spark: SparkSession, data_dir: str, spec: ModelSpec
) -> DataFrame:
    return _compute_classifier_scores(spark, data_dir, spec).selectExpr(
        "symbol",
        "ts",
        "fold",
        f"y_true AS {LABEL}",
        "y_prob AS prob_up",
        "y_pred AS prediction",
    )


def logistic_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold's test candles with a logistic regression fitted on earlier data."""
    return _compute_test_scores(spark, data_dir, Logistic())


def forest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold's test candles with a random forest fitted on earlier data."""
    return _compute_test_scores(spark, data_dir, ForestSpec())


def boosted_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold's test candles with gradient-boosted trees fitted on earlier data."""
    return _compute_test_scores(spark, data_dir, BoostingSpec())


def walk_forward_evaluation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    specs: tuple[ModelSpec, ...] = CLASSIFIERS,
) -> DataFrame:
    """Evaluate the baseline and classifiers per fold, and write the detail and summary files."""
    experiment = Experiment(classifiers=specs)
    detail = training_job.run_walk_forward(
        _load_samples(spark, data_dir), experiment
    ).detail()
    output = output_path(spark, output, "evaluation")
    training_job.write_evaluation(detail, metrics.build_leaderboard(detail), output)
    return detail.select(*training_job.DETAIL_COLUMNS)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    rules: TradingRules = TradingRules(),
    output: str | None = None,
    specs: tuple[ModelSpec, ...] = CLASSIFIERS,
) -> DataFrame:
    """Backtest each model's out-of-sample predictions with costs, stop-loss and take-profit."""
    store = read_table(spark, data_dir, "feature_store")
    steps = read_steps(spark, data_dir)
    output = output_path(spark, output, "backtest")
    return appraisal.backtest(
        store, output, steps, Experiment(classifiers=specs), rules
    )


def feature_importance(
    spark: SparkSession, data_dir: str, specs: tuple[ModelSpec, ...] = CLASSIFIERS
) -> DataFrame:
    """Compute each classifier's permutation importance as the ROC AUC drop on the last fold."""
    store = read_table(spark, data_dir, "feature_store")
    steps = read_steps(spark, data_dir)
    return appraisal.last_fold_importance(store, steps, Experiment(classifiers=specs))


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logistic regression regularization strengths by walk-forward validation."""
    candidates = (Logistic(str(penalty), penalty) for penalty in PENALTIES)
    scores = materialize(_compute_classifier_scores(spark, data_dir, *candidates))
    detail = metrics.evaluate(scores, ["model", "fold"])
    rank_order = ", ".join(
        f"{name} DESC NULLS LAST" for name in metrics.SELECTION_ORDER
    )
    return (
        detail.groupBy(F.expr("int(model) AS penalty"))
        .agg(
            F.expr("sum(ups + downs) AS test_rows"),
            *(F.avg(name).alias(name) for name in metrics.SELECTION_ORDER),
        )
        .selectExpr(
            "*", f"row_number() OVER (ORDER BY {rank_order}, penalty) AS penalty_rank"
        )
    )


def tree_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    specs: tuple[ModelSpec, ...] = TREE_CANDIDATES,
) -> DataFrame:
    """Rank forest and boosting hyperparameters against the baseline; refit and save the best."""
    selection = training_job.select_model(
        _load_samples(spark, data_dir),
        output_path(spark, output, "tree-search"),
        read_steps(spark, data_dir),
        Experiment(classifiers=specs),
        table_path(data_dir, "feature_store"),
    )
    hyperparameters = {
        "model": [spec.name for spec in specs],
        "family": [type(spec).name for spec in specs],
        **{
            name: [getattr(spec, name, None) for spec in specs]
            for name in ("trees", "depth", "min_leaf", "learning_rate")
        },
    }
    return (
        selection.summary.join(
            spark.createDataFrame(pa.table(hyperparameters)), "model", "left"
        )
        .fillna({"family": BASELINE})
        .selectExpr(
            *hyperparameters,
            "folds",
            *metrics.SELECTION_ORDER,
            "model_rank",
            "model_rank = min(model_rank) OVER (PARTITION BY family) AS best_of_family",
            "saved",
        )
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all samples and return its parameters for external scoring."""
    samples = _load_samples(spark, data_dir)
    spec = Logistic()
    require_both_classes(samples)
    model = fit_on_all(samples, [spec])[spec.name]
    terms = {
        "term": [*FEATURES, "intercept"],
        "feature_mean": [*model.means, None],
        "feature_scale": [*model.scales, None],
        "coefficient": [*model.coefficients, model.intercept],
    }
    return spark.createDataFrame(pa.table(terms))


def saved_logistic(spark: SparkSession, data_dir: str, output: str) -> Bundle:
    """Fit a logistic regression on all samples, save it and return the reloaded bundle."""
    source = table_path(data_dir, "feature_store")
    samples = _load_samples(spark, data_dir)
    steps = read_steps(spark, data_dir)
    training_job.fit_and_save(samples, Logistic(), output, steps, Experiment(), source)
    return Bundles(spark, output).load()


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Batch-score every complete stored row, labelled or not, with a model loaded from disk."""
    output = output_path(spark, output, "scoring")
    bundle = saved_logistic(spark, data_dir, output)
    store = read_table(spark, data_dir, "feature_store")
    scores = bundle.score_store(store).selectExpr("symbol", "ts", *PREDICTION_COLUMNS)
    saved_scores = write_table(scores, output, "scores")
    return saved_scores.select("symbol", "ts", "prob_down", "prob_up", "prediction")


def final_model_bundle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    specs: tuple[ModelSpec, ...] = CLASSIFIERS,
) -> DataFrame:
    """Fit and save the best classifier across the logged runs, and return its bundle metadata."""
    run_metrics = metrics.mean_over_folds(
        logged_detail(spark, data_dir), ["run_id", "model"]
    )
    ranked = materialize(metrics.build_leaderboard(run_metrics)).orderBy("model_rank")
    specs_by_name = {spec.name: spec for spec in specs}
    best = ranked.filter(F.col("model").isin(*specs_by_name)).first()
    if best is None:
        raise InsufficientDataError("the logged runs hold no classifier")

    samples = _load_samples(spark, data_dir)
    steps = read_steps(spark, data_dir)
    output = output_path(spark, output, "model")
    source = table_path(data_dir, "feature_store")
    bundles = training_job.fit_and_save(
        samples,
        specs_by_name[best.model],
        output,
        steps,
        Experiment(),
        source,
        ranked.first().model,
    )
    scores = materialize(
        bundles.load().score(samples).select("interval_name", LABEL, "prob_up")
    )
    train_auc = exact_auc(scores, ["interval_name"], LABEL, "prob_up")
    return (
        bundles.find()
        .join(train_auc, "interval_name")
        .selectExpr(
            "best_overall_model",
            "best_ml_model",
            "interval_name",
            "train_size",
            "array_join(feature_list, ',') AS feature_list",
            "window_size",
            "horizon",
            "int(step_seconds div 60) AS interval_minutes",
            "threshold",
            "cv_n_splits",
            "cv_gap",
            "label_map[0] AS label_0",
            "label_map[1] AS label_1",
            "array_join(selection_metric_order, ',') AS selection_metric_order",
            "roc_auc AS train_auc",
        )
    )


def latest_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    specs: tuple[ModelSpec, ...] = CLASSIFIERS,
) -> DataFrame:
    """Forecast each symbol's direction four hours ahead with the baseline and every classifier."""
    store = read_table(spark, data_dir, "feature_store")
    steps = read_steps(spark, data_dir)
    output = output_path(spark, output, "forecast")
    return training_job.forecast_latest(
        store, output, steps, Experiment(classifiers=specs)
    )


def per_series_logistic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each series, across all intervals, with a logistic regression fitted per series."""
    store = read_table(spark, data_dir, "feature_store")
    steps = read_steps(spark, data_dir)
    return series_training.logistic_per_series(
        store, output_path(spark, output, "forecast"), steps
    )


def per_series_latest_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``latest_forecast``, but with classifiers fitted separately for each symbol."""
    store = read_table(spark, data_dir, "feature_store")
    steps = read_steps(spark, data_dir)
    return series_training.forecast_per_series(
        store, output_path(spark, output, "forecast"), steps
    )


def per_series_model_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the four models on per-symbol folds and save each symbol's best classifier."""
    summary = series_training.select_per_series(
        read_table(spark, data_dir, "feature_store"),
        output_path(spark, output, "selection"),
        read_steps(spark, data_dir),
        source=table_path(data_dir, "feature_store"),
    )
    return summary.select(
        "symbol", "model", "samples", *metrics.SELECTION_ORDER, "model_rank", "saved"
    )
