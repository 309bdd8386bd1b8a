"""The training job: compare models by walk-forward validation, save the best and forecast."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wickcast.errors import InsufficientDataError
from wickcast.models.bundles import Bundles
from wickcast.models.fitting import ALL_SAMPLES, Classifier, fit_models, fit_on_all
from wickcast.models.scoring import (
    format_forecasts,
    cut_of,
    score_folds,
    score_with_models,
)
from wickcast.models.specs import Experiment, ModelSpec
from wickcast.operators import metrics
from wickcast.operators.cleaning import select_series
from wickcast.operators.folds import FOLD_COLUMNS, compute_fold_bounds, with_fold_times
from wickcast.operators.labels import (
    count_labels,
    label_store,
    require_both_classes,
    select_samples,
)
from wickcast.operators.store import checked_selection, forecast_inputs
from wickcast.schema import SERIES_KEYS
from wickcast.session import run_concurrently, materialize
from wickcast.settings import STANDARD_STEPS, Steps
from wickcast.sources.files import write_result

log = logging.getLogger(__name__)

DETAIL_COLUMNS = ("model", "fold", *metrics.METRICS, *FOLD_COLUMNS)
SUMMARY_COLUMNS = ("model", *metrics.METRICS, "model_rank", "saved")


class ValidationResult(NamedTuple):
    """Pooled fold boundaries, test-set scores for every model, and any refitted final models."""

    bounds: DataFrame
    scores: DataFrame
    final_models: dict[str, Classifier]

    def detail(self) -> DataFrame:
        """Return confusion counts, metrics and fold boundaries per model and fold."""
        fold_metrics = metrics.evaluate(materialize(self.scores), ["model", "fold"])
        return materialize(fold_metrics.join(with_fold_times(self.bounds), "fold"))


class SelectionResult(NamedTuple):
    """Model selection metrics and the classifiers refitted on all samples."""

    detail: DataFrame
    summary: DataFrame
    final_models: dict[str, Classifier]
    samples: int


def load_labelled(store: DataFrame, steps: Steps, experiment: Experiment) -> DataFrame:
    """Return the cleaned and labelled feature store rows for the experiment."""
    rows = select_series(store, experiment.interval, experiment.symbol)
    return label_store(rows, steps, experiment.horizon, experiment.threshold)


def load_samples(store: DataFrame, steps: Steps, experiment: Experiment) -> DataFrame:
    return materialize(select_samples(load_labelled(store, steps, experiment)))


def compute_pooled_bounds(samples: DataFrame, experiment: Experiment) -> DataFrame:
    """Compute fold boundaries shared by all symbols in the experiment."""
    bounds = compute_fold_bounds(
        samples, ["interval_name"], experiment.folds, experiment.horizon
    )
    return materialize(bounds.drop("interval_name"))


def run_walk_forward(
    samples: DataFrame,
    experiment: Experiment,
    *,
    refit: bool = False,
    tested: DataFrame | None = None,
) -> ValidationResult:
    """Score each fold with models fitted only on earlier data. Without folds, scores are empty.

    With ``refit``, every classifier is also fitted on all samples concurrently. ``tested``
    optionally supplies complete rows to score in the test periods instead of ``samples``.
    """
    bounds = compute_pooled_bounds(samples, experiment)
    folds = bounds.collect()
    cutoffs = [*map(cut_of, folds), *([ALL_SAMPLES] if refit and folds else [])]
    fitted_models = fit_models(samples, cutoffs, experiment.classifiers)
    final_models = {
        name: model
        for (cutoff, name), model in fitted_models.items()
        if cutoff == ALL_SAMPLES
    }
    scores = score_folds(samples if tested is None else tested, folds, fitted_models)
    return ValidationResult(bounds, scores, final_models)


def write_evaluation(
    detail: DataFrame, summary: DataFrame, output: str, within: Sequence[str] = ()
) -> None:
    """Overwrite ``cv_detail`` and ``cv_summary`` in ``output``, sorting the summary by rank."""
    results = [
        ("cv_detail", detail, DETAIL_COLUMNS, ("model", "fold")),
        ("cv_summary", summary, SUMMARY_COLUMNS, ("model_rank",)),
    ]
    writes = []
    for name, rows, columns, sort_columns in results:
        projected = rows.select(
            *within, *(column for column in columns if column in rows.columns)
        )
        writes.append(
            partial(write_result, projected, output, name, *within, *sort_columns)
        )
    run_concurrently(detail.sparkSession, writes)


def write_last_fold_report(
    detail: DataFrame,
    summary: DataFrame,
    output: str,
    fold: int,
    within: Sequence[str] = (),
) -> None:
    """Overwrite the saved classifier's ``class_report`` and ``confusion_matrix`` in ``output``."""
    keys = [*within, "model", "fold"]
    last_fold = detail.filter(f"fold = {fold}").join(
        summary.filter("saved"), keys[:-1], "left_semi"
    )
    report = metrics.build_classification_report(last_fold, keys)
    matrix = metrics.confusion_matrix(last_fold, keys)
    writes = [
        partial(write_result, report, output, "class_report", *within, "report_line"),
        partial(write_result, matrix, output, "confusion_matrix", *within, "y_true"),
    ]
    run_concurrently(detail.sparkSession, writes)


def publish_forecasts(
    scores: DataFrame, output: str, steps: Steps, experiment: Experiment
) -> DataFrame:
    """Format the scores of the latest rows as forecasts and overwrite ``latest_prediction``."""
    forecasts = materialize(
        format_forecasts(scores, steps[experiment.interval], experiment.horizon)
    )
    write_result(forecasts, output, "latest_prediction", "symbol", "model")
    return forecasts


def select_model(
    samples: DataFrame,
    output: str,
    steps: Steps,
    experiment: Experiment,
    source: str,
    *,
    refit_all: bool = False,
) -> SelectionResult:
    """Rank the baseline and the classifiers, and save the best classifier fitted on all samples.

    By default only the best classifier is refitted. With ``refit_all``, every classifier is
    refitted concurrently with the per-fold fits.
    """
    counts = require_both_classes(samples)
    validation = run_walk_forward(samples, experiment, refit=refit_all)
    if validation.bounds.isEmpty():
        raise InsufficientDataError(
            f"{counts.samples} samples are too few for {experiment.folds} folds"
        )
    detail = validation.detail()
    summary = materialize(metrics.build_leaderboard(detail))

    def save_best_model() -> dict[str, Classifier]:
        best = metrics.select_best_models(summary).first()
        log.info(
            "best model: %s; best classifier: %s",
            best.best_overall_model,
            best.best_ml_model,
        )
        best_specs = [
            spec for spec in experiment.classifiers if spec.name == best.best_ml_model
        ]
        models = validation.final_models or fit_on_all(samples, best_specs)
        Bundles(samples.sparkSession, output).save(
            models[best.best_ml_model],
            experiment,
            steps,
            source,
            name=best.best_ml_model,
            train_size=counts.samples,
            best_overall=best.best_overall_model,
        )
        return models

    writes = [save_best_model, partial(write_evaluation, detail, summary, output)]
    final_models, _ = run_concurrently(samples.sparkSession, writes)
    return SelectionResult(detail, summary, final_models, counts.samples)


def fit_and_save(
    samples: DataFrame,
    spec: ModelSpec,
    output: str,
    steps: Steps,
    experiment: Experiment,
    source: str,
    best_overall: str | None = None,
) -> Bundles:
    """Fit the given classifier on all samples and save it in ``output``."""
    train_size = require_both_classes(samples).samples
    model = fit_on_all(samples, [spec])[spec.name]
    bundles = Bundles(samples.sparkSession, output)
    bundles.save(
        model,
        experiment,
        steps,
        source,
        name=spec.name,
        train_size=train_size,
        best_overall=best_overall,
    )
    return bundles


def forecast_latest(
    store: DataFrame,
    output: str,
    steps: Steps = STANDARD_STEPS,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """Fit every classifier on all samples and forecast each symbol, without cross-validation."""
    labelled = materialize(load_labelled(store, steps, experiment))
    latest_rows = forecast_inputs(labelled)
    samples = select_samples(labelled)
    require_both_classes(samples)
    models = fit_on_all(samples, experiment.classifiers)
    return publish_forecasts(
        score_with_models(latest_rows, models), output, steps, experiment
    )


def train(
    store: DataFrame,
    output: str,
    steps: Steps = STANDARD_STEPS,
    experiment: Experiment = Experiment(),
    source: str = "feature store",
) -> DataFrame:
    """Run the full training job and return per-symbol forecasts with model validation metrics.

    Writes ``label_distribution``, ``cv_detail``, ``cv_summary``, ``models``, ``class_report``,
    ``confusion_matrix`` and ``latest_prediction`` to ``output``.
    """
    selected = checked_selection(store, experiment.interval, experiment.symbol)
    labelled = materialize(load_labelled(selected, steps, experiment))
    samples = select_samples(labelled)

    def write_label_distribution() -> None:
        write_result(
            materialize(count_labels(labelled)),
            output,
            "label_distribution",
            *SERIES_KEYS,
        )

    tasks = [
        partial(
            select_model, samples, output, steps, experiment, source, refit_all=True
        ),
        partial(forecast_inputs, labelled),
        write_label_distribution,
    ]
    (detail, summary, models, train_size), latest_rows, _ = run_concurrently(
        store.sparkSession, tasks
    )
    writes = [
        partial(
            publish_forecasts,
            score_with_models(latest_rows, models),
            output,
            steps,
            experiment,
        ),
        partial(write_last_fold_report, detail, summary, output, experiment.folds),
    ]
    forecasts, _ = run_concurrently(store.sparkSession, writes)
    validation_columns = (*metrics.SELECTION_ORDER, "model_rank", "saved")
    forecast_columns = forecasts.drop("symbol", "model").columns
    ranked = forecasts.join(summary, "model")
    return ranked.selectExpr(
        "symbol",
        "model",
        f"{train_size}L AS samples",
        *forecast_columns,
        *validation_columns,
    )
