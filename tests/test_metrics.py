import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import pairwise_roc_auc
from tests.builders import table
from wickcast.operators import metrics
from wickcast.operators.auc import binned_auc, exact_auc
from wickcast.settings import BASELINE, SEGMENT_ROWS

SCORES_SCHEMA = "model string, y_true int, y_pred int, y_prob double"
SUMMARY_SCHEMA = "run_id int, model string, macro_f1 double, balanced_accuracy double, roc_auc double"

# Maps confusion matrix counts (tn, fp, fn, tp) to (accuracy, balanced accuracy, macro F1).
EXPECTED_METRICS = {
    (1161, 1109, 1184, 1037): (0.489423, 0.489180, 0.489034),
    (396, 1874, 323, 1898): (0.510799, 0.514510, 0.449189),
    (1975, 253, 1842, 421): (0.533511, 0.536241, 0.470060),
    (31, 2295, 9, 2156): (0.486974, 0.504585, 0.338979),
    (1503, 725, 1253, 1010): (0.559564, 0.560453, 0.554191),
}


def evaluate_by_model(spark, rows):
    return {
        row.model: row
        for row in metrics.evaluate(
            table(spark, SCORES_SCHEMA, rows), ["model"]
        ).collect()
    }


@pytest.fixture
def many_ranges(spark, set_limit):
    """Simulate large inputs by lowering the segment size and disabling AQE partition coalescing."""
    set_limit(SEGMENT_ROWS, 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_known_confusion_matrices(spark, many_ranges):
    rows = [
        (str(counts), label, prediction, None)
        for counts in EXPECTED_METRICS
        for (label, prediction), count in zip(metrics.CONFUSION_CELLS.values(), counts)
        for _ in range(count)
    ]
    actual = evaluate_by_model(spark, rows)
    for counts, expected in EXPECTED_METRICS.items():
        row = actual[str(counts)]
        assert (row.accuracy, row.balanced_accuracy, row.macro_f1) == pytest.approx(
            expected, abs=1e-6
        )
        assert row.hard_scores and row.roc_auc == row.balanced_accuracy


def test_ties_missing_classes_and_invalid_scores(spark):
    rows = [("ties", y, y, p) for y, p in ((0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9))]
    rows += [("zeros", 0, 0, 0.0), ("zeros", 1, 0, -0.0)]
    rows += [
        ("all up", 1, 1, 0.7),
        ("all up", 1, 1, 0.8),
        ("one miss", 1, 1, 0.7),
        ("one miss", 1, 0, 0.2),
    ]
    for model, invalid_score in (("nan", float("nan")), ("hole", None)):
        rows += [(model, 0, 0, 0.1), (model, 1, 1, 0.9), (model, 1, 1, invalid_score)]
    actual = evaluate_by_model(spark, rows)

    aucs = {
        model: row.roc_auc for model, row in actual.items() if row.roc_auc is not None
    }
    assert aucs == {"ties": 0.875, "zeros": 0.5}
    assert (
        actual["all up"].macro_f1,
        actual["all up"].balanced_accuracy,
        actual["all up"].f1_down,
    ) == (1, 1, 0)
    assert (actual["one miss"].macro_f1, actual["one miss"].balanced_accuracy) == (
        1 / 3,
        0.5,
    )


def test_exact_auc_across_many_score_ranges(spark, many_ranges):
    rng = np.random.default_rng(3)
    group = rng.choice(3, 3_000, p=[0.8, 0.19, 0.01])
    label = rng.integers(0, 2, 3_000)
    score = np.where(
        rng.random(3_000) < 0.3, 0, (rng.standard_cauchy(3_000) + label).round(2)
    )
    scores_df = spark.createDataFrame(
        pa.table({"g": group, "label": label, "score": score})
    )
    actual = dict(
        exact_auc(scores_df, ["g"], "label", "score").select("g", "roc_auc").collect()
    )
    assert actual == pytest.approx(
        {g: pairwise_roc_auc(label[group == g], score[group == g]) for g in range(3)}
    )


def test_binned_auc_is_within_tolerance_when_scores_fall_in_one_bin(spark):
    rng = np.random.default_rng(4)
    label = rng.integers(0, 2, 2_000)
    score = (rng.random(2_000) + label / 2) / 1.5
    rows = [("spread", int(y), 0, p) for y, p in zip(label, score)]
    rows += [("crowded", int(y), 0, 0.5 + p * 1e-7) for y, p in zip(label, score)]
    rows += [("one class", 1, 1, 1.0)]
    actual_df = binned_auc(
        table(spark, SCORES_SCHEMA, rows),
        ["model"],
        "y_true",
        "y_prob",
        tolerance=0.002,
    )
    expected_auc = pytest.approx(pairwise_roc_auc(label, score), abs=0.002)
    expected = {"spread": expected_auc, "crowded": expected_auc, "one class": None}
    assert dict(actual_df.select("model", "roc_auc").collect()) == expected


def test_ranking_applies_tiebreakers_in_order_and_never_saves_baseline(spark):
    expected_rows = [
        (1, BASELINE, 0.6, 0.1, 0.1),
        (1, "z", 0.5, 0.6, 0.1),
        (1, "y", 0.5, 0.5, 0.6),
        (1, "B", 0.5, 0.5, 0.5),
        (1, "a", 0.5 + 1e-12, 0.5, 0.5),
        (1, "A", 0.5, 0.5, None),
        (2, BASELINE, 0.5, 0.5, 0.5),
    ]
    ranked_df = metrics.rank_models(
        table(spark, SUMMARY_SCHEMA, reversed(expected_rows)), ["run_id"]
    )
    assert [
        row[:5] for row in ranked_df.orderBy("run_id", "model_rank").collect()
    ] == expected_rows
    best_models = sorted(
        map(tuple, metrics.select_best_models(ranked_df, ["run_id"]).collect())
    )
    assert best_models == [
        (1, BASELINE, "z", 0.5, True),
        (2, BASELINE, None, None, True),
    ]
