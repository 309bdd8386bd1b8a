"""MLlib random forests and gradient-boosted trees, trained on samples pooled across series."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.models.fitted import Model, single_class_model
from wickcast.models.specs import BoostingSpec, ForestSpec
from wickcast.operators.scaling import class_weights
from wickcast.schema import FEATURES, KEY_COLUMNS, LABEL
from wickcast.session import get_shared_dir

Ensemble = RandomForestRegressionModel | GBTClassificationModel

_VECTOR = "ensemble_input"
_SCORE = "ensemble_score"
# Rows per task grow with the square root of the sample count, from the first value to the second.
_TASK_ROWS = (32_000, 250_000)


def fit_ensemble(
    samples: DataFrame, spec: ForestSpec | BoostingSpec
) -> Ensemble | Model:
    """Fit an ensemble with balanced class weights on ``samples`` from a single interval.

    MLlib samples rows by position. Partitioning and sort order here depend only on the data, so
    the model is reproducible on any cluster. MLlib picks candidate split thresholds from a sample
    of about ``max(spec.bins ** 2, 10_000)`` rows.
    """
    class_stats = sorted(
        class_weights(samples, ["interval_name"]).collect(), key=lambda row: row[LABEL]
    )
    if len(class_stats) == 1:
        return single_class_model(class_stats[0][LABEL])
    weight_col = (
        "balanced_weight" if isinstance(spec, ForestSpec) else "boosting_weight"
    )
    n_rows = sum(row.samples for row in class_stats)
    n_partitions = math.ceil(
        max(math.sqrt(n_rows / _TASK_ROWS[0]), n_rows / _TASK_ROWS[1])
    )
    training = (
        samples.repartition(n_partitions, *KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
        .select(
            _build_feature_vector(FEATURES).alias(_VECTOR),
            F.col(LABEL).alias("label"),
            F.get(F.lit([row[weight_col] for row in class_stats]), LABEL).alias(
                "weight"
            ),
        )
        .persist()
    )
    # Boosting checkpoints its margins to the shared directory to truncate their lineage.
    get_shared_dir(samples.sparkSession)
    try:
        return _build_estimator(spec).fit(training)
    finally:
        training.unpersist()


def with_ensemble_score(
    rows: DataFrame, model: Ensemble, features: Sequence[str], name: str
) -> DataFrame:
    """Add the probability of an up move as column ``name``. NULL features are treated as 0."""
    is_forest = isinstance(model, RandomForestRegressionModel)
    score = F.col(_SCORE) if is_forest else vector_to_array(F.col(_SCORE))[1]
    scored = model.transform(rows.withColumn(_VECTOR, _build_feature_vector(features)))
    return scored.withColumn(name, score).drop(_VECTOR, _SCORE)


def _build_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'ifnull({x}, 0D)' for x in features)})")
    )


def _build_estimator(
    spec: ForestSpec | BoostingSpec,
) -> RandomForestRegressor | GBTClassifier:
    common_params = {
        "featuresCol": _VECTOR,
        "weightCol": "weight",
        "maxDepth": spec.depth,
        "maxBins": spec.bins,
        "featureSubsetStrategy": str(spec.split_features),
        "seed": spec.seed,
    }
    if isinstance(spec, ForestSpec):
        # On 0/1 labels, regression splits match Gini splits and leaves hold the positive rate.
        # The classifier would merge leaves that predict the same class, coarsening probabilities.
        return RandomForestRegressor(
            numTrees=spec.trees,
            minInstancesPerNode=spec.min_leaf,
            predictionCol=_SCORE,
            **common_params,
        )
    booster = GBTClassifier(
        maxIter=spec.trees,
        stepSize=spec.learning_rate,
        subsamplingRate=spec.row_share,
        # A unit-weight sample contributes at most 0.25 to a child's weight (Hessian sum).
        minInstancesPerNode=max(1, math.ceil(4 * spec.min_child_weight)),
        # Trees built since the last checkpoint are serialized with every task.
        checkpointInterval=5,
        predictionCol="",
        **common_params,
    )
    return booster.setRawPredictionCol("").setProbabilityCol(_SCORE)
