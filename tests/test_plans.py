"""Test column pruning, predicate pushdown and shuffles in the physical plans."""

import re

import pytest

from tests.builders import table
from wickcast.models.specs import Experiment
from wickcast.operators import segments
from wickcast.plans.training_job import load_labelled
from wickcast.queries import SYMBOL, features, feed, samples, scores
from wickcast.settings import SEGMENT_ROWS, STANDARD_STEPS
from wickcast.sources.tables import read_table


@pytest.fixture
def plan_of(spark, small_data_dir, capsys, monkeypatch):
    """Explain queries with multiple partitions, since a single one satisfies any grouping key."""
    monkeypatch.setattr(segments, "_LEAST_TASK_ROWS", 1)

    def explain_query(query) -> str:
        query(spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)


def test_labels_scan_only_keys_and_close(plan_of):
    expected = {"store_id", "symbol", "interval_name", "ts", "close"}
    assert get_scanned_columns(plan_of(samples.forward_labels)) == expected


def test_kline_page_json_is_parsed_once(plan_of):
    assert plan_of(feed.kline_closed_range).count("from_json") == 1


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.feature_table, 1),
        (features.rolling_stats, 1),
        (samples.forward_labels, 1),
        (samples.label_distribution, 1),
        (feed.candle_resample, 2),
        (scores.fold_metrics, 2),
        (scores.fold_roc_auc, 2),
    ],
)
def test_number_of_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(get_shuffled_columns(plan)) == shuffles and "SinglePartition" not in plan


def test_large_group_scores_are_shuffled_once(plan_of, set_limit):
    set_limit(SEGMENT_ROWS, 70)
    shuffles = get_shuffled_columns(plan_of(samples.feature_label_auc))
    assert ["score#" in columns for columns in shuffles] == [True, False, False]


def test_training_symbol_filter_is_pushed_down(plan_of):
    def labelled_query(spark, data_dir):
        features_df = read_table(spark, data_dir, "feature_store")
        return load_labelled(features_df, STANDARD_STEPS, Experiment(symbol=SYMBOL))

    assert f"EqualTo(symbol,{SYMBOL})" in plan_of(labelled_query)
