import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force import exponential_moving_average
from tests.builders import (
    START_EPOCH_SECONDS,
    INTERVAL_SECONDS,
    make_candle,
    candles,
    make_mean_reverting_candles,
)
from tests.comparing import assert_same_rows
from wickcast.errors import SchemaError
from wickcast.operators import exponential
from wickcast.operators.cleaning import IS_COMPLETE
from wickcast.operators.features import compute_features
from wickcast.operators.labels import with_labels
from wickcast.operators.rolling import RollingStatistic
from wickcast.schema import (
    EXPORT_COLUMNS,
    FEATURES,
    KEY_COLUMNS,
    LABEL,
    require_columns,
)
from wickcast.session import materialize
from wickcast.settings import SEGMENT_ROWS, STANDARD_STEPS

ROW_NUMBERS = range(1, 201)
# First non-null row of each feature within a series. Unlisted features are non-null from row 1.
FEATURES_BY_FIRST_VALID_ROW = {
    2: "close_return_1 volume_change",
    7: "ma7 distance_ma7",
    15: "rsi",
    16: """window_open window_high window_low window_return window_range window_body_size
           window_volume_sum window_volume_mean window_volume_std volume_ratio_16 up_candle_ratio
           close_position""",
    17: "mean_15m_return std_15m_return max_15m_return min_15m_return volatility_16",
    20: "bb_upper bb_lower bb_width",
    25: "ma25 distance_ma25",
    33: "volatility_32",
    99: "ma99 distance_ma99",
}


@pytest.fixture(scope="module")
def bars(spark):
    def make_flat_candle(index, symbol, **overrides):
        return make_candle(index, 100.1, symbol, open=100.1, low=100.1, **overrides)

    rows = [make_candle(i, 100 + i, "rise") for i in ROW_NUMBERS]
    rows += [
        make_candle(i, 400 - i, "fall", open=401 - i, high=401 - i, low=400 - i)
        for i in ROW_NUMBERS
    ]
    rows += [make_flat_candle(i, "flat") for i in ROW_NUMBERS]
    rows += [
        make_candle(i, 100 + i, "idle bar", volume=0 if i == 150 else 10)
        for i in ROW_NUMBERS
    ]
    rows += [make_candle(i, 100 + i, "gap") for i in ROW_NUMBERS if i != 150]
    rows += make_mean_reverting_candles(50, "halted") + [
        make_flat_candle(i, "halted", volume=0) for i in range(50, 80)
    ]
    rows += [
        make_candle(i, 0 if i == 40 else 100 + i, "zero close") for i in range(1, 80)
    ]
    return candles(spark, rows)


@pytest.fixture(scope="module")
def featured(bars):
    return materialize(compute_features(bars))


@pytest.fixture(scope="module")
def series(featured):
    pdf = featured.drop("iso").toPandas()
    pdf.index = (pdf.ts - START_EPOCH_SECONDS) // INTERVAL_SECONDS
    return {symbol: group.sort_index() for symbol, group in pdf.groupby("symbol")}


def test_each_feature_is_null_until_its_window_is_full(series):
    expected = dict.fromkeys(FEATURES, 1)
    expected |= {
        name: row
        for row, names in FEATURES_BY_FIRST_VALID_ROW.items()
        for name in names.split()
    }
    assert {
        name: series["rise"][name].first_valid_index() for name in FEATURES
    } == expected


def test_features_match_hand_computed_values(series):
    expected_at_99 = {
        "window_open": 183,
        "ma7": 196,
        "ma25": 187,
        "ma99": 150,
        "rsi": 100,
    }
    expected_at_99 |= {"close_position": 1, "bb_upper": 189.5 + 2 * math.sqrt(35)}
    expected_at_2 = {
        "ema12": 101.153846,
        "ema26": 101.074074,
        "macd": 0.079772,
        "macd_signal": 0.015954,
    }
    assert dict(series["rise"].loc[99, list(expected_at_99)]) == pytest.approx(
        expected_at_99
    )
    assert dict(series["rise"].loc[2, list(expected_at_2)]) == pytest.approx(
        expected_at_2, abs=1e-6
    )
    assert list(series["rise"].loc[1, ["ema12", "macd", "macd_signal"]]) == [101, 0, 0]
    assert list(
        series["fall"].loc[99, ["rsi", "close_position", "up_candle_ratio"]]
    ) == [0, 0, 0]


@pytest.mark.parametrize("symbol", ["flat", "halted"])
def test_constant_window_has_zero_variance_regardless_of_history(series, symbol):
    last_row = series[symbol].iloc[-1]
    assert list(
        last_row[["rsi", "bb_width", "volatility_16", "window_volume_std"]]
    ) == [50, 0, 0, 0]
    assert last_row.bb_upper == last_row.bb_lower
    assert math.isnan(last_row.close_position)


def test_zero_close_nulls_windows_containing_next_return(series):
    is_null = series["zero close"].mean_15m_return.loc[17:].isna()
    assert list(is_null[is_null].index) == list(range(41, 57))


def test_labels_spanning_a_dropped_row_are_null(featured):
    labelled_df = with_labels(featured.where(IS_COMPLETE), STANDARD_STEPS).select(
        "symbol", LABEL
    )
    counts = (
        labelled_df.toPandas().groupby("symbol")[LABEL].agg(["size", "count", "sum"])
    )
    assert counts.T.to_dict("list") == {
        "rise": [102, 86, 86],
        "fall": [102, 86, 0],
        "idle bar": [101, 69, 69],
        "gap": [101, 69, 69],
    }


def test_window_functions_match_arrow_implementation(bars, featured):
    non_ema_features = [
        name for name in FEATURES if name not in exponential.EMA_COLUMNS
    ]
    for names in (
        non_ema_features[:24],
        non_ema_features[24:31],
        non_ema_features[31:],
    ):
        assert_same_rows(
            compute_features(bars, names), featured.select(*KEY_COLUMNS, *names)
        )


def test_feature_subset_uses_one_shuffle_and_no_arrow_udf(bars, capsys):
    compute_features(bars, ["ma99", "rsi"], version=["arrival_id"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "InArrow" not in plan


def test_full_feature_table_uses_one_shuffle(bars, capsys):
    compute_features(bars, version=["arrival_id"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_features_are_independent_of_future_candles_other_series_and_row_order(
    bars, featured
):
    predicate = (
        f"symbol = 'halted' AND ts < {START_EPOCH_SECONDS + 45 * INTERVAL_SECONDS}"
    )
    shuffled_df = bars.where(predicate).repartition(5).sortWithinPartitions("volume")
    assert_same_rows(
        compute_features(shuffled_df), featured.where(predicate), tolerance=1e-13
    )


def test_segmented_emas_match_recurrence_after_extreme_outlier(spark, set_limit):
    set_limit(SEGMENT_ROWS, 4_000)
    close = 100 + np.random.default_rng(2).normal(size=30_000).cumsum()
    close[15_000] = 1e200
    df = spark.createDataFrame(
        pa.table({"ts": np.arange(len(close)), "close": close})
    ).selectExpr("'HOT' AS symbol", "'1s' AS interval_name", "*")
    actual = compute_features(df, exponential.EMA_COLUMNS).toPandas().sort_values("ts")

    fast_ema = exponential_moving_average(close, 12)
    slow_ema = exponential_moving_average(close, 26)
    expected = np.c_[
        fast_ema,
        slow_ema,
        fast_ema - slow_ema,
        exponential_moving_average(fast_ema - slow_ema, 9),
    ]
    np.testing.assert_allclose(
        actual[list(exponential.EMA_COLUMNS)], expected, rtol=1e-9, atol=1e-9
    )


def test_overflow_produces_nulls(spark):
    rows = [
        make_candle(i, 1e308 if i % 2 else 1e-308, volume=1e308) for i in range(120)
    ]
    values = compute_features(candles(spark, rows)).select(*FEATURES).toArrow()
    assert all(np.isfinite(column.drop_null()).all() for column in values.columns)


@given(
    st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1, max_size=30),
    st.integers(2, 6),
)
def test_rolling_statistics_match_reference(values, size):
    segment = pa.table({"x": pa.array(values, pa.float64())})
    windows = [values[max(0, end - size) : end] for end in range(1, len(values) + 1)]
    reference_funcs = {"sum": sum, "mean": np.mean, "max": max, "min": min}
    reference_funcs["std"] = lambda window: np.std(window, ddof=1)
    for name, statistic in reference_funcs.items():
        expected = [
            np.nan if len(w) < size or None in w else statistic(w) for w in windows
        ]
        np.testing.assert_allclose(
            RollingStatistic(name, "x", size).of(segment), expected, atol=1e-7
        )


def test_required_columns(featured):
    require_columns(featured.withColumnRenamed("rsi", "RSI"), EXPORT_COLUMNS)
    with pytest.raises(SchemaError, match=r"missing columns: \['rsi'\]"):
        require_columns(featured.drop("rsi"), EXPORT_COLUMNS)
    with pytest.raises(SchemaError, match=r"repeated columns: \['ma7'\]"):
        require_columns(featured.selectExpr("*", "1 AS MA7"), EXPORT_COLUMNS)
