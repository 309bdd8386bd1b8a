"""Tests for cleaning, retention, labeling, cross-validation folds and scaling."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    START_EPOCH_SECONDS,
    INTERVAL_SECONDS,
    make_candle,
    candles,
    make_synthetic_samples,
    table,
)
from wickcast.operators import folds, labels, scaling
from wickcast.operators.cleaning import clean_values
from wickcast.schema import FEATURES, LABEL, SERIES_KEYS
from wickcast.settings import SEGMENT_ROWS, STANDARD_STEPS


def make_sequential_series(spark, **lengths):
    """Build series of the given lengths with sequential timestamps starting at 0."""
    return table(spark, "symbol string, length bigint", lengths.items()).selectExpr(
        "symbol", "'15m' AS interval_name", "explode(sequence(0L, length - 1)) AS ts"
    )


@pytest.fixture(scope="module")
def complete_rows(spark):
    df = spark.createDataFrame(make_synthetic_samples(200).drop_columns(LABEL))
    return df.selectExpr("*", "timestamp_seconds(ts) AS iso", "ts AS store_id")


def test_clean_values_casts_strings_and_treats_naive_timestamps_as_utc(spark):
    raw_values = [("1.5", "3.0"), ("abc", "3.5"), ("inf", "1e10"), ("NaN", None)]
    # This wall-clock time does not exist in the session time zone.
    df = table(spark, "RSI string, trades string", raw_values).selectExpr(
        "*", "TIMESTAMP_NTZ '2024-03-10 02:30:00.25' AS iso"
    )
    actual = clean_values(df).selectExpr("rsi", "trades", "unix_millis(iso)").collect()
    assert [row[:2] for row in actual] == [(1.5, 3)] + [(None, None)] * 3
    assert actual[0][2] == 1_710_037_800_250


def test_labels_use_strict_thresholds_and_do_not_span_gaps(spark):
    next_closes = {"above": 126, "at top": 125, "at bottom": 75, "below": 74}
    rows = [make_candle(0, 100, symbol) for symbol in next_closes]
    rows += [make_candle(1, close, symbol) for symbol, close in next_closes.items()]
    rows += [
        make_candle(0, 100, "gap"),
        make_candle(2, 200, "gap"),
        make_candle(0, 0, "zero"),
        make_candle(1, 9, "zero"),
    ]
    rows += [make_candle(i, 100**i, "unlisted", interval_name="15M") for i in (0, 1)]
    labeled_df = labels.with_labels(
        candles(spark, rows), STANDARD_STEPS, horizon=1, threshold=0.25
    )
    actual = (
        labeled_df.where(f"ts = {START_EPOCH_SECONDS}")
        .select("symbol", "valid_future_window", LABEL)
        .collect()
    )
    assert {row.symbol: row[1:] for row in actual} == {
        "above": (True, 1),
        "at top": (True, None),
        "at bottom": (True, None),
        "below": (True, 0),
        "gap": (False, None),
        "zero": (True, None),
        "unlisted": (False, None),
    }


def test_fold_sizes(spark, set_limit):
    set_limit(SEGMENT_ROWS, 5_000)
    samples_df = make_sequential_series(
        spark, year=26_947, even=600, enough=77, short=96, tiny=5
    )
    actual = (
        folds.compute_fold_bounds(samples_df, SERIES_KEYS)
        .toPandas()
        .sort_values("fold")
    )
    assert actual.groupby("symbol").train_size.agg(list).to_dict() == {
        "year": [4_476, 8_967, 13_458, 17_949, 22_440],
        "even": [84, 184, 284, 384, 484],
        "enough": [1, 13, 25, 37, 49],
    }
    assert set(zip(actual.symbol, actual.test_size)) == {
        ("year", 4_491),
        ("even", 100),
        ("enough", 12),
    }
    assert set(actual.test_from - actual.train_to) == {17}


def test_cv_readiness_reports_first_failed_check(spark):
    df = make_sequential_series(
        spark,
        no_samples=600,
        one_class=600,
        too_short=90,
        one_class_fold=600,
        ready=600,
    )
    label_expr = """CASE symbol WHEN 'one_class' THEN 1
                           WHEN 'ready' THEN int(ts > 82)
                           ELSE int(ts > 83) END"""
    labeled_df = df.selectExpr(
        "*", f"{label_expr} AS {LABEL}", "symbol != 'no_samples' AS is_complete"
    )
    actual = folds.check_cv_readiness(labeled_df).collect()
    assert len(actual) == 5
    assert all(row.status == row.symbol for row in actual)


def test_scaling_and_class_weights_use_only_training_data(spark):
    split_df = spark.createDataFrame(make_synthetic_samples(300)).selectExpr(
        "*", f"ts >= {START_EPOCH_SECONDS + 200 * INTERVAL_SECONDS} AS is_test"
    )
    split_df = split_df.withColumn("ma7", F.expr("if(is_test, 5.1D, ma7)"))
    scaled = scaling.standardize(split_df, ["interval_name"]).toPandas()
    train = scaled[scaled.side == "train"]
    test = scaled[scaled.side == "test"]
    varying_cols = [f"z_{name}" for name in FEATURES if name != "ma7"]
    assert list(train[varying_cols].mean()) == pytest.approx([0] * 44, abs=1e-7)
    assert list(train[varying_cols].std(ddof=0)) == pytest.approx([1] * 44)
    assert (set(train.z_ma7), set(test.z_ma7)) == ({0}, {5})
    assert list(train.groupby(LABEL).weight.sum()) == pytest.approx([100, 100])
    assert test.weight.isna().all()


def test_scales_from_partial_aggregates_match_per_fold_computation(spark):
    samples_df = spark.createDataFrame(make_synthetic_samples(300))
    # Constant within the first folds' training sets, but not across them.
    samples_df = samples_df.withColumn(
        "ma25", F.expr(f"double(ts >= {START_EPOCH_SECONDS + 84 * INTERVAL_SECONDS})")
    )
    bounds_df = folds.compute_fold_bounds(samples_df, SERIES_KEYS)
    actual = (
        folds.compute_fold_scales(samples_df, bounds_df, SERIES_KEYS)
        .toPandas()
        .sort_values("feature_no")
    )
    features = samples_df.toPandas().set_index("ts").sort_index()[list(FEATURES)]
    for fold in bounds_df.collect():
        train = features.loc[: fold.train_to]
        test = features.loc[fold.test_from : fold.test_to]
        scale = train.std(ddof=0).where(train.nunique() > 1, 1)
        fold_stats = actual[actual.fold == fold.fold]
        assert list(fold_stats.train_mean) == pytest.approx(
            list(train.mean()), rel=1e-12
        )
        assert list(fold_stats.train_scale) == pytest.approx(list(scale), rel=1e-8)
        drift = (test.mean() - train.mean()) / scale
        assert list(fold_stats.test_mean_z) == pytest.approx(list(drift), abs=1e-7)
