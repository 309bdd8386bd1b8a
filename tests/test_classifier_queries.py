"""Test the classifier queries against a reference solver and their expected invariants."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import reference_logistic_probabilities, pairwise_roc_auc
from tests.builders import FAST_CLASSIFIERS
from tests.comparing import run_sql
from wickcast.models.specs import CLASSIFIERS, BoostingSpec, ForestSpec, Logistic
from wickcast.operators.metrics import METRICS, SELECTION_ORDER
from wickcast.queries import classifiers, samples_sql, scores_sql, store_sql
from wickcast.schema import FEATURES, LABEL
from wickcast.settings import BASELINE

FEATURE_COLUMNS = list(FEATURES)
MODEL_NAMES = {BASELINE, *(spec.name for spec in CLASSIFIERS)}


@pytest.fixture(scope="module")
def quarter_hours(data_dir):
    def query_15m_rows(sql: str, condition: str = "true") -> pd.DataFrame:
        filtered_sql = f"FROM ({sql}) WHERE interval_name = '15m' AND {condition}"
        return run_sql(data_dir, filtered_sql).to_pandas()

    return query_15m_rows


@pytest.fixture(scope="module")
def optimum(quarter_hours):
    """Provide probabilities by symbol and timestamp from a reference fit on all samples."""
    samples = quarter_hours(samples_sql.SAMPLES)

    def predict(pdf: pd.DataFrame) -> pd.Series:
        pdf = pdf.assign(
            prob_up=reference_logistic_probabilities(
                samples[FEATURE_COLUMNS], samples[LABEL], pdf[FEATURE_COLUMNS]
            )
        )
        return index_by_candle(pdf).prob_up

    return predict


@pytest.fixture(scope="module")
def fold_optimum(quarter_hours):
    """Provide the test samples with probabilities from a reference fit on each fold."""
    splits = quarter_hours(samples_sql.POOLED_SPLITS)

    def predict_folds(penalty: float = 1) -> pd.DataFrame:
        scored_folds = []
        for _, fold in splits.groupby("fold"):
            train = fold[~fold.is_test]
            test = fold[fold.is_test]
            scored_folds.append(
                test.assign(
                    prob_up=reference_logistic_probabilities(
                        train[FEATURE_COLUMNS],
                        train[LABEL],
                        test[FEATURE_COLUMNS],
                        penalty,
                    )
                )
            )
        return index_by_candle(pd.concat(scored_folds))

    return predict_folds


def index_by_candle(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index(["symbol", "ts"]).sort_index()


def assert_close(actual: pd.Series, expected: pd.Series) -> None:
    pd.testing.assert_series_equal(
        actual, expected, check_exact=False, atol=1e-6, rtol=0
    )


def mean_fold_auc(scores: pd.DataFrame) -> float:
    return np.mean(
        [
            pairwise_roc_auc(fold[LABEL], fold.prob_up)
            for _, fold in scores.groupby("fold")
        ]
    )


def assert_ranked(summary: pd.DataFrame) -> None:
    ranked = summary.round(9).sort_values(
        [*SELECTION_ORDER, "model"], ascending=[False] * 3 + [True]
    )
    assert list(ranked.model_rank) == list(range(1, len(ranked) + 1))
    assert list(ranked[ranked.saved].model) == list(
        ranked[ranked.model != BASELINE].model[:1]
    )


def assert_forecasts(actual: pd.DataFrame, latest: pd.DataFrame) -> None:
    expected = [
        (symbol, ts, model)
        for symbol, ts in index_by_candle(latest).index
        for model in MODEL_NAMES
    ]
    assert sorted(zip(actual.symbol, actual.ts, actual.model)) == sorted(expected)
    open_time = pd.to_datetime(actual.ts, unit="s", utc=True)
    assert set(open_time - actual.window_start) == {pd.Timedelta(minutes=225)}
    assert set(actual.forecast_end - open_time) == {pd.Timedelta(minutes=240)}
    assert (actual.prob_down == 1 - actual.prob_up).all()
    assert (actual.prediction == np.where(actual.prob_up > 0.5, "UP", "DOWN")).all()
    assert ((actual.note == "ML model") == (actual.model != BASELINE)).all()
    baseline_probs = index_by_candle(actual[actual.model == BASELINE]).prob_up
    assert (baseline_probs == (index_by_candle(latest).window_return > 0)).all()


def test_logistic_walk_forward(spark, data_dir, fold_optimum):
    actual = index_by_candle(
        classifiers.logistic_walk_forward(spark, data_dir).toPandas()
    )
    expected = fold_optimum()
    for name in ("fold", LABEL, "prob_up"):
        assert_close(actual[name], expected[name])


@pytest.mark.parametrize(
    "query", [classifiers.forest_walk_forward, classifiers.boosted_walk_forward]
)
def test_tree_auc_is_comparable_to_logistic_regression(
    spark, data_dir, fold_optimum, query
):
    actual = index_by_candle(query(spark, data_dir).toPandas())
    logistic = fold_optimum()
    assert_close(actual.fold, logistic.fold)
    assert (actual.prediction == (actual.prob_up > 0.5)).all()
    assert mean_fold_auc(actual) > max(0.55, mean_fold_auc(logistic) - 0.1)


def test_walk_forward_evaluation(spark, data_dir, fold_optimum):
    actual = classifiers.walk_forward_evaluation(
        spark, data_dir, specs=FAST_CLASSIFIERS
    ).toPandas()
    reference = fold_optimum()
    assert len(actual) == 20 and set(actual.model) == MODEL_NAMES
    assert actual[list(METRICS)].stack().between(0, 1).all()
    actual = actual.set_index(["model", "fold"]).sort_index()
    assert actual.roc_auc[Logistic.name].mean() == pytest.approx(
        mean_fold_auc(reference), abs=1e-4
    )
    baseline_correct = ((reference.window_return > 0) == reference[LABEL]).groupby(
        reference.fold
    )
    assert list(actual.accuracy[BASELINE]) == pytest.approx(
        list(baseline_correct.mean())
    )
    assert list(actual.test_size[ForestSpec.name]) == list(baseline_correct.size())


def test_penalty_search(spark, data_dir, fold_optimum):
    actual = (
        classifiers.logistic_penalty_search(spark, data_dir)
        .orderBy("penalty_rank")
        .toPandas()
    )
    assert sorted(actual.penalty) == list(classifiers.PENALTIES)
    assert actual.macro_f1.is_monotonic_decreasing
    for row in actual.itertuples():
        reference = fold_optimum(row.penalty)
        assert (row.test_rows, row.roc_auc) == pytest.approx(
            (len(reference), mean_fold_auc(reference)), abs=1e-4
        )


def test_boosting_candidates_vary_depth_and_rate_one_at_a_time():
    boosting_specs = [
        spec for spec in classifiers.TREE_CANDIDATES if isinstance(spec, BoostingSpec)
    ]
    hyperparameters = [(spec.depth, spec.learning_rate) for spec in boosting_specs]
    assert hyperparameters == [(3, 0.04), (2, 0.04), (2, 0.01)]


def test_tree_search(spark, data_dir):
    specs = tuple(
        replace(spec, trees=spec.trees // 50) for spec in classifiers.TREE_CANDIDATES
    )
    actual = classifiers.tree_parameter_search(spark, data_dir, specs=specs).toPandas()
    tree_results = actual[actual.model != BASELINE]
    assert tree_results.roc_auc.is_unique and tree_results.roc_auc.mean() > 0.55
    assert len(actual) == len(classifiers.TREE_CANDIDATES) + 1
    assert sorted(actual[actual.best_of_family].family) == [
        BoostingSpec.name,
        ForestSpec.name,
        BASELINE,
    ]
    assert_ranked(actual)


def test_logistic_coefficients_reproduce_reference_fit(
    spark, data_dir, quarter_hours, optimum
):
    terms = (
        classifiers.logistic_coefficients(spark, data_dir).toPandas().set_index("term")
    )
    samples = quarter_hours(samples_sql.SAMPLES)
    feature_terms = terms.loc[FEATURE_COLUMNS]
    z = (
        index_by_candle(samples)[FEATURE_COLUMNS] - feature_terms.feature_mean
    ) / feature_terms.feature_scale
    margin = z @ feature_terms.coefficient + terms.coefficient["intercept"]
    assert_close((1 / (1 + np.exp(-margin))).rename("prob_up"), optimum(samples))


@pytest.mark.parametrize(
    ("query", "rows"),
    [(classifiers.saved_model_scoring, "STORED")],
)
def test_saved_model_scores_every_complete_row(
    spark, data_dir, quarter_hours, optimum, query, rows
):
    complete_rows = quarter_hours(getattr(store_sql, rows), store_sql.IS_COMPLETE)
    assert_close(
        index_by_candle(query(spark, data_dir).toPandas()).prob_up,
        optimum(complete_rows),
    )


def test_final_model_bundle(spark, data_dir, quarter_hours):
    (bundle,) = classifiers.final_model_bundle(
        spark, data_dir, specs=FAST_CLASSIFIERS
    ).collect()
    mean_f1 = (
        run_sql(data_dir, scores_sql.LEADERBOARD)
        .to_pandas()
        .groupby("model")
        .macro_f1.mean()
    )
    assert bundle[:2] == (mean_f1.idxmax(), mean_f1.drop(BASELINE).idxmax())
    assert bundle[2:5] == (
        "15m",
        len(quarter_hours(samples_sql.SAMPLES)),
        ",".join(FEATURES),
    )
    assert bundle[5:-1] == (
        16,
        16,
        15,
        0.0015,
        5,
        16,
        "DOWN",
        "UP",
        ",".join(SELECTION_ORDER),
    )
    assert bundle.train_auc > 0.6


def test_per_series_logistic_forecast(spark, data_dir):
    series_keys = ["symbol", "interval_name"]
    latest = (
        run_sql(data_dir, store_sql.LATEST_COMPLETE_ROWS)
        .to_pandas()
        .set_index(series_keys)
    )
    expected = {
        key: (
            len(group),
            group[LABEL].sum(),
            *reference_logistic_probabilities(
                group[FEATURE_COLUMNS], group[LABEL], latest.loc[[key], FEATURE_COLUMNS]
            ),
        )
        for key, group in run_sql(data_dir, samples_sql.SAMPLES)
        .to_pandas()
        .groupby(series_keys)
        if group[LABEL].nunique() == 2
    }
    actual = classifiers.per_series_logistic_forecast(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert (row.samples, row.ups, row.prob_up) == pytest.approx(
            expected[row[:2]], abs=1e-6
        )


def test_per_series_latest_forecast(spark, data_dir, quarter_hours):
    actual = (
        classifiers.per_series_latest_forecast(spark, data_dir).toArrow().to_pandas()
    )
    samples = quarter_hours(samples_sql.SAMPLES)
    latest = quarter_hours(store_sql.LATEST_COMPLETE_ROWS)
    samples = samples[samples.groupby("symbol")[LABEL].transform("nunique") == 2]
    is_trained = actual.symbol.isin(samples.symbol)
    assert_forecasts(actual[is_trained], latest[latest.symbol.isin(samples.symbol)])
    assert set(actual.symbol) == set(latest.symbol)
    assert set(actual[~is_trained].model) == {BASELINE}

    logistic_probs = actual[actual.model == Logistic.name].set_index("symbol").prob_up
    for symbol, group in samples.groupby("symbol"):
        (expected,) = reference_logistic_probabilities(
            group[FEATURE_COLUMNS],
            group[LABEL],
            latest[latest.symbol == symbol][FEATURE_COLUMNS],
        )
        assert logistic_probs[symbol] == pytest.approx(expected, abs=1e-6)


def test_per_series_model_selection(spark, data_dir, quarter_hours):
    actual = classifiers.per_series_model_selection(spark, data_dir).toPandas()
    baseline = quarter_hours(samples_sql.BASELINE_BY_SERIES).groupby("symbol")
    for name in SELECTION_ORDER:
        assert_close(
            actual[actual.model == BASELINE].set_index("symbol").sort_index()[name],
            baseline[name].mean(),
        )
    for _, summary in actual.groupby("symbol"):
        assert set(summary.model) == MODEL_NAMES
        assert_ranked(summary)

    aucs = actual.pivot(index="symbol", columns="model", values="roc_auc")
    assert (aucs.drop(columns=BASELINE).mean() > 0.52).all()
    for symbol, group in quarter_hours(samples_sql.SERIES_SPLITS).groupby("symbol"):
        splits = [
            (fold[~fold.is_test], fold[fold.is_test])
            for _, fold in group.groupby("fold")
        ]
        if all(subset[LABEL].nunique() == 2 for split in splits for subset in split):
            expected_aucs = [
                pairwise_roc_auc(
                    test[LABEL],
                    reference_logistic_probabilities(
                        train[FEATURE_COLUMNS], train[LABEL], test[FEATURE_COLUMNS]
                    ),
                )
                for train, test in splits
            ]
            assert aucs[Logistic.name][symbol] == pytest.approx(
                np.mean(expected_aucs), abs=1e-3
            )
