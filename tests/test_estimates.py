"""Test approximate queries against exact results and their documented error bounds."""

import numpy as np
import pytest

from tests.builders import (
    START_EPOCH_SECONDS,
    make_candle,
    candles,
    make_synthetic_samples,
)
from tests.comparing import assert_same_rows, run_sql
from wickcast.operators import profiling
from wickcast.operators.candles import monthly_coverage
from wickcast.operators.exponential import EMA_COLUMNS, filter_recent_days
from wickcast.queries import (
    features,
    features_sql,
    feed,
    feed_sql,
    scores,
    scores_sql,
)
from wickcast.schema import FEATURES, SERIES_KEYS
from wickcast.settings import DAY


def test_approx_latest_ema_error_is_within_one_millionth_of_max_close(spark, data_dir):
    exact = run_sql(data_dir, features_sql.EXACT_LATEST_EMAS).to_pandas()
    actual = features.approx_latest_ema(spark, data_dir).toPandas()
    exact, actual = (
        pdf.set_index([*SERIES_KEYS, "ts", "close"]).sort_index()
        for pdf in (exact, actual)
    )
    assert actual.index.equals(exact.index)
    assert (actual.macd == actual.ema12 - actual.ema26).all()
    for name in EMA_COLUMNS:
        assert ((actual[name] - exact[name]).abs() <= 1e-6 * exact.greatest_close).all()


def test_filter_recent_days_retains_enough_candles_when_latest_is_duplicated(spark):
    dense = [make_candle(i, 100, "dense") for i in range(2_000)]
    sparse = [
        make_candle(0, 100, "sparse", ts=START_EPOCH_SECONDS - i * 500 * DAY)
        for i in range(150)
    ]
    candles_df = candles(
        spark, [*dense, *dense[-1:] * 500, *sparse, make_candle(0, 100, "single")]
    )
    retained_ts = (
        filter_recent_days(candles_df, 100).toPandas().groupby("symbol").ts.agg(set)
    )
    assert retained_ts["single"] == {START_EPOCH_SECONDS}
    assert retained_ts["sparse"] == {bar["ts"] for bar in sparse[:100]}
    assert (
        {bar["ts"] for bar in dense[-100:]}
        <= retained_ts["dense"]
        < {bar["ts"] for bar in dense[-400:]}
    )


def test_approx_pooled_auc(spark, data_dir):
    exact = run_sql(data_dir, scores_sql.EXACT_POOLED_AUC)
    assert_same_rows(scores.approx_pooled_auc(spark, data_dir), exact, tolerance=0.001)


def test_small_feed_coverage_is_exact(spark, data_dir):
    exact = run_sql(data_dir, feed_sql.EXACT_COVERAGE)
    assert_same_rows(feed.approx_feed_coverage(spark, data_dir), exact)


def test_large_feed_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 50000) AS symbol", "'1s' AS interval_name", "id AS ts"
    )
    coverage = monthly_coverage(df).first()
    coverage_with_duplicates = monthly_coverage(df.union(df).repartition(5)).first()
    assert coverage[-2:] == coverage_with_duplicates[-2:]
    assert coverage[-2:] == pytest.approx((50_000, 300_000), rel=0.05)


def test_correlations_merge_across_partitions_without_losing_precision(spark):
    samples = make_synthetic_samples(500)
    actual = profiling.feature_correlations(
        spark.createDataFrame(samples).repartition(7)
    ).toPandas()
    exact = samples.select(FEATURES).to_pandas().assign(ma7=np.nan).corr()
    expected = [exact.loc[a, b] for a, b in zip(actual.feature_a, actual.feature_b)]
    assert len(actual) == 990
    np.testing.assert_allclose(actual.correlation, expected, atol=1e-9)
