"""Score feature rows with fitted models and the baseline rule."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wickcast.functions.calls import MOMENTUM_PREDICTION, class_name, predicted_class
from wickcast.functions.times import epoch_to_timestamp
from wickcast.models.blocks import to_matrix
from wickcast.models.ensembles import Ensemble, with_ensemble_score
from wickcast.models.fitted import LinearModel
from wickcast.models.fitting import Classifier, TrainingSplit, FittedModels
from wickcast.schema import FEATURES, KEY_COLUMNS, LABEL
from wickcast.settings import BASELINE, HORIZON, WINDOW

# SQL expressions that derive the predicted class and both class probabilities from ``prob_up``.
PREDICTION_COLUMNS = (
    f"{class_name(predicted_class('prob_up'))} AS prediction",
    "1 - prob_up AS prob_down",
    "prob_up",
)


def with_prob_up(
    df: DataFrame,
    model: Classifier,
    features: Sequence[str] = FEATURES,
    name: str = "prob_up",
) -> DataFrame:
    """Add the predicted probability of the up class, valid only for rows with no missing features.

    Pooled models are evaluated entirely in the JVM.
    """
    if isinstance(model, Ensemble):
        return with_ensemble_score(df, model, features, name)
    if isinstance(model, LinearModel):
        terms = zip(features, model.means, model.scales, model.coefficients)
        margin = " + ".join(
            f"({x} - {mean}D) / {scale}D * {coef}D" for x, mean, scale, coef in terms
        )
        return df.withColumn(
            name, F.expr(f"1 / (1 + exp(-({margin} + {model.intercept}D)))")
        )

    @F.arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(model.prob_up(to_matrix(vectors)))

    return df.withColumn(name, score(F.expr(f"array({', '.join(features)})")))


def cut_of(fold: Row) -> TrainingSplit:
    """Return the training split for a row of ``operators.folds.compute_fold_bounds``."""
    return TrainingSplit(fold.fold, fold.train_to)


def score_folds(df: DataFrame, folds: Sequence[Row], fitted: FittedModels) -> DataFrame:
    """Score the complete rows of each test period with the baseline and with that fold's models.

    The result has the key columns, ``fold``, ``model``, ``y_true``, ``y_pred`` and ``y_prob``.
    """
    fold_dfs = [
        score_with_models(df.limit(0), {}, (*KEY_COLUMNS, LABEL)).withColumn(
            "fold", F.lit(0)
        )
    ]
    for fold in folds:
        test_df = df.filter(F.col("ts").between(fold.test_from, fold.test_to))
        models = {
            name: model
            for (split, name), model in fitted.items()
            if split == cut_of(fold)
        }
        scores_df = score_with_models(test_df, models, (*KEY_COLUMNS, LABEL))
        fold_dfs.append(scores_df.withColumn("fold", F.lit(fold.fold)))
    return reduce(DataFrame.union, fold_dfs).selectExpr(
        *KEY_COLUMNS,
        "fold",
        "model",
        f"{LABEL} AS y_true",
        f"{predicted_class('prob_up')} AS y_pred",
        f"if(model = '{BASELINE}', NULL, prob_up) AS y_prob",
    )


def score_with_models(
    df: DataFrame,
    models: Mapping[str, Classifier],
    keep_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Return one ``prob_up`` per complete row and ``model``, including the baseline."""
    prob_columns = [f"prob_up_{index}" for index in range(len(models))]
    for name, model in zip(prob_columns, models.values()):
        df = with_prob_up(df, model, name=name)
    probabilities = F.array(F.expr(f"double({MOMENTUM_PREDICTION})"), *prob_columns)
    prob_by_model = F.map_from_arrays(F.lit([BASELINE, *models]), probabilities)
    return df.select(*keep_columns, F.explode(prob_by_model).alias("model", "prob_up"))


def format_forecasts(
    scores_df: DataFrame, step: int, horizon: int = HORIZON
) -> DataFrame:
    """Format scores as predictions, with the input window's start and the forecast's end time."""
    return scores_df.selectExpr(
        "symbol",
        "model",
        "ts",
        f"{epoch_to_timestamp(f'ts - {(WINDOW - 1) * step}')} AS window_start",
        f"{epoch_to_timestamp(f'ts + {horizon * step}')} AS forecast_end",
        *PREDICTION_COLUMNS,
        f"if(model = '{BASELINE}', 'Baseline hard prediction', 'ML model') AS note",
    )
