"""Test backtest trades and permutation importances against loop-based reference results."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import reference_logistic_probabilities
from tests.builders import FAST_CLASSIFIERS, table
from tests.comparing import run_sql
from wickcast.models.specs import Logistic
from wickcast.queries import classifiers, samples_sql, store_sql
from wickcast.schema import FEATURES, LABEL
from wickcast.settings import BASELINE

FEATURE_COLUMNS = list(FEATURES)
BARS_SCHEMA = "symbol string, interval_name string, ts bigint, high double, low double, close double"


def simulate_trade_exit(
    bars: pd.DataFrame, entry_ts: int, entry_price: float, direction: int
) -> tuple | None:
    trade_exit = None
    lower = entry_price * 0.99
    upper = entry_price * 1.01
    for bar in (
        bars[(bars.ts > entry_ts) & (bars.ts <= entry_ts + 14_400)]
        .sort_values("ts")
        .itertuples()
    ):
        if bar.high > 0 and bar.low > 0 and bar.close > 0:
            levels = [(lower, bar.low <= lower), (upper, bar.high >= upper)]
            for (level, is_reached), reason in zip(
                levels[::direction], ("stop", "target")
            ):
                if is_reached:
                    return bar.ts, level, reason
            trade_exit = bar.ts, bar.close, "time"
    return trade_exit


def test_backtest_trades_every_complete_test_row(spark, data_dir, tmp_path):
    actual = classifiers.walk_forward_backtest(
        spark, data_dir, output=str(tmp_path), specs=(Logistic(),)
    ).toPandas()
    bars, splits = (
        run_sql(data_dir, f"FROM ({sql}) WHERE interval_name = '15m'").to_pandas()
        for sql in (store_sql.STORED, samples_sql.POOLED_SPLITS)
    )
    expected = []
    complete_bars = bars[bars.close > 0].dropna(subset=FEATURE_COLUMNS)
    for fold, fold_rows in splits.groupby("fold"):
        train = fold_rows[~fold_rows.is_test]
        test_timestamps = fold_rows[fold_rows.is_test].ts
        entries = complete_bars[
            complete_bars.ts.between(test_timestamps.min(), test_timestamps.max())
        ]
        is_up = (
            reference_logistic_probabilities(
                train[FEATURE_COLUMNS], train[LABEL], entries[FEATURE_COLUMNS]
            )
            > 0.5
        )
        for model, signals in (
            (BASELINE, entries.window_return > 0),
            (Logistic.name, is_up),
        ):
            for row, side in zip(entries.itertuples(), np.where(signals, 1, -1)):
                if trade_exit := simulate_trade_exit(
                    bars[bars.symbol == row.symbol], row.ts, row.close, side
                ):
                    net_return = side * (trade_exit[1] / row.close - 1) - 0.002
                    expected.append(
                        (
                            model,
                            row.symbol,
                            row.ts,
                            fold,
                            side,
                            row.close,
                            *trade_exit,
                            net_return,
                        )
                    )
    assert sorted(actual.itertuples(index=False)) == sorted(expected)

    summary = pd.concat(map(pd.read_csv, tmp_path.glob("trade_summary/*.csv")))
    total_returns = summary[summary.fold.isna()].set_index("model").total_net_return
    assert len(summary) == 2 * 6
    assert total_returns.to_dict() == pytest.approx(
        actual.groupby("model").net_return.sum().to_dict()
    )


def test_feature_importance_covers_every_classifier_and_feature(spark, small_data_dir):
    actual = classifiers.feature_importance(
        spark, small_data_dir, FAST_CLASSIFIERS
    ).toPandas()
    expected = [
        (spec.name, feature) for spec in FAST_CLASSIFIERS for feature in FEATURES
    ]
    assert sorted(zip(actual.model, actual.feature)) == sorted(expected)
