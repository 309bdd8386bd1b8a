"""Test the classifiers on synthetic samples with a known signal."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.brute_force import (
    reference_boosting_margins,
    reference_logistic_probabilities,
    pairwise_roc_auc,
)
from tests.builders import (
    START_EPOCH_SECONDS,
    INTERVAL_SECONDS,
    make_synthetic_samples,
    synthetic_log_odds,
)
from wickcast.models import blocks, ensembles, fitting
from wickcast.models.fitted import sigmoid
from wickcast.models.fitting import TrainingSplit, fit_models, fit_on_all
from wickcast.models.passes import SummaryStatsFit, fit_block, is_running
from wickcast.models.scoring import with_prob_up
from wickcast.models.specs import CLASSIFIERS, BoostingSpec, ForestSpec, Logistic
from wickcast.operators.folds import compute_fold_bounds
from wickcast.schema import FEATURES, LABEL
from wickcast.session import materialize

TRAINING = make_synthetic_samples(3_000)
HELD_OUT = make_synthetic_samples(1_000, seed=1)


def to_block(samples: pa.Table) -> blocks.Block:
    sampling_hashes = np.random.default_rng(0).integers(
        0, blocks.SAMPLING_HASH_RANGE, len(samples)
    )
    return blocks.Block.of(
        np.column_stack(
            [samples["ts"], samples[LABEL], sampling_hashes, *samples.select(FEATURES)]
        )
    )


def predict_probabilities(spark, model, rows: pa.Table) -> np.ndarray:
    scored_df = with_prob_up(spark.createDataFrame(rows), model).select("ts", "prob_up")
    return scored_df.toArrow().sort_by("ts")["prob_up"].to_numpy()


@pytest.fixture(scope="module")
def samples(spark):
    return materialize(spark.createDataFrame(TRAINING))


@pytest.fixture(scope="module")
def fitted(samples):
    return fit_on_all(samples, CLASSIFIERS)


@pytest.mark.parametrize("spec", CLASSIFIERS, ids=lambda spec: spec.name)
def test_holdout_auc_for_distributed_and_local_fits(spark, fitted, spec):
    """All models approach the true linear signal's AUC; boosting exceeds it by fitting the nonlinearity."""
    test, (linear_log_odds, _) = to_block(HELD_OUT), synthetic_log_odds(
        HELD_OUT.to_pandas()
    )
    auc_offset = {Logistic: -0.01, ForestSpec: -0.005, BoostingSpec: 0.025}[type(spec)]
    min_auc = pairwise_roc_auc(test.label, linear_log_odds) + auc_offset
    for model in (fitted[spec.name], fit_block(to_block(TRAINING), spec)):
        assert (
            pairwise_roc_auc(test.label, predict_probabilities(spark, model, HELD_OUT))
            > min_auc
        )


def test_logistic_regression_converges_to_reference_solution(fitted):
    training = to_block(TRAINING)
    test = to_block(HELD_OUT)
    for model, penalty in (
        (fitted[Logistic.name], 1),
        (fit_block(training, Logistic(penalty=100)), 100),
    ):
        expected = reference_logistic_probabilities(
            training.x, training.label, test.x, penalty
        )
        np.testing.assert_allclose(model.prob_up(test.x), expected, atol=1e-6)


def test_logistic_regression_with_single_positive_outlier():
    block = to_block(TRAINING.slice(0, 60))
    block.label[:], block.label[7], block.x[7, 0] = 0, 1, 1e9
    expected = reference_logistic_probabilities(block.x, block.label, block.x)
    np.testing.assert_allclose(
        fit_block(block, Logistic()).prob_up(block.x), expected, atol=1e-6
    )


def test_pooled_ensembles_use_configured_tree_and_bin_counts(fitted):
    forest = fitted[ForestSpec.name]
    boosted = fitted[BoostingSpec.name]
    assert (forest.getNumTrees, boosted.getNumTrees, boosted.getMaxBins()) == (
        300,
        500,
        256,
    )


def test_local_boosting_matches_reference_on_exact_quantiles():
    block = to_block(TRAINING.slice(0, 400))
    spec = BoostingSpec(
        trees=6, learning_rate=0.3, row_share=1, feature_share=1, l1=0, bins=8
    )
    thresholds = np.quantile(block.x, np.arange(1, 8) / 8, axis=0, method="lower").T
    margins = reference_boosting_margins(
        block.x, block.label, thresholds, spec.trees, spec.depth, spec.learning_rate
    )
    np.testing.assert_allclose(
        fit_block(block, spec).prob_up(block.x), sigmoid(margins), atol=1e-4
    )


@pytest.mark.parametrize(
    "spec", [ForestSpec(trees=40), BoostingSpec(trees=40)], ids=lambda s: s.name
)
def test_trees_are_independent_of_sample_partitioning(spec):
    block, fit = to_block(TRAINING), SummaryStatsFit(spec)
    shards = [
        (block.rows(*bounds), {}) for bounds in ((1_700, 3_000), (0, 3), (3, 1_700))
    ]
    while is_running(fit):
        fit = fit.advance(sum(fit.terms(*shard) for shard in shards))
    np.testing.assert_equal(fit._asdict(), fit_block(block, spec)._asdict())


def test_distributed_and_local_forests_agree_and_balance_classes(spark, fitted):
    training = to_block(TRAINING)
    distributed_probs, local_probs = (
        predict_probabilities(spark, m, TRAINING)
        for m in (fitted[ForestSpec.name], fit_block(training, ForestSpec()))
    )
    assert np.abs(distributed_probs - local_probs).mean() < 0.02
    for probs in (distributed_probs, local_probs):
        down_mean, up_mean = (probs[training.label == label].mean() for label in (0, 1))
        assert down_mean + up_mean == pytest.approx(1, abs=0.01)


def test_fit_is_independent_of_future_samples_partitioning_and_parallelism(
    spark, samples, monkeypatch
):
    specs = (Logistic(), ForestSpec(trees=10), BoostingSpec(trees=8))
    split = TrainingSplit(1, START_EPOCH_SECONDS + 999 * INTERVAL_SECONDS)
    for module in (fitting, ensembles):
        monkeypatch.setattr(module, "_TASK_ROWS", (100, 1_000))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    expected_models = fit_on_all(spark.createDataFrame(TRAINING.slice(0, 1_000)), specs)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 7)
    split_models = fit_models(samples.repartition(5), [split], specs)
    for name, model in expected_models.items():
        actual, expected = (
            predict_probabilities(spark, m, HELD_OUT)
            for m in (split_models[split, name], model)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-7)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_is_predicted_with_probability_one(samples, label):
    block = to_block(TRAINING)._replace(label=np.full(len(TRAINING), label))
    models = fit_on_all(samples.withColumn(LABEL, F.lit(label)), CLASSIFIERS)
    for model in (*models.values(), *(fit_block(block, spec) for spec in CLASSIFIERS)):
        assert set(model.prob_up(block.x)) == {label}


@pytest.fixture(scope="module")
def opposed(spark):
    """Build series with opposite feature-label relationships, plus one too short for folds."""
    series_tables = [
        make_synthetic_samples(700, "A"),
        make_synthetic_samples(500, "B", 2, sign=-1),
        make_synthetic_samples(300, "C", 3),
    ]
    return materialize(
        spark.createDataFrame(
            pa.concat_tables([*series_tables, make_synthetic_samples(20, "D", 4)])
        )
    )
