"""Tests that corpus queries return the same rows after their shuffle output is lost."""

import pytest

from tests.llm.corpora import to_sorted_tuples
from tests.test_lost_work import simulate_executor_loss
from wickcast.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.deduplicated_passages,
        queries.exact_copies,
        queries.near_copies,
        queries.source_mix,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, small_data_dir, query):
    result_df = query(spark, small_data_dir)
    expected = to_sorted_tuples(result_df.collect())
    simulate_executor_loss(spark)
    assert expected and to_sorted_tuples(result_df.collect()) == expected
