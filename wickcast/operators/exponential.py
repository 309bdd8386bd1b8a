"""Exponential moving averages (EMAs) of the close, MACD and its signal line.

An EMA is initialised with the first value and uses a smoothing factor of ``2 / (span + 1)``.
Window functions cannot express this recurrence, so it runs in pandas, one segment at a time.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.functions.numbers import named
from wickcast.functions.times import floor_to_grid
from wickcast.operators.cleaning import keep_top_n, keep_latest
from wickcast.operators.rolling import Recurrence
from wickcast.schema import SERIES_KEYS
from wickcast.session import broadcast_if_small, materialize
from wickcast.settings import DAY

FAST, SLOW, SIGNAL = 12, 26, 9
EMA_COLUMNS = ("ema12", "ema26", "macd", "macd_signal")
# Previously computed values for a series' first row, used to resume the EMAs instead of restarting.
SEED_COLUMNS = {f"seed_{name}": name for name in ("ema12", "ema26", "macd_signal")}


def _decay_factor(span: int) -> float:
    return 1 - 2 / (span + 1)


# After this many rows, the weight of all earlier rows underflows to zero in a double. A segment
# with this lookback includes every close that can affect the result.
EMA_LOOKBACK = math.ceil(
    (math.log(math.ulp(0.0)) - math.log(2)) / math.log(_decay_factor(SLOW))
)


def _compute_emas(segment: pa.Table) -> list[np.ndarray]:
    def compute_ema(values: np.ndarray, span: int, seed_col: str) -> np.ndarray:
        if seed_col in segment.column_names and segment[seed_col][0].is_valid:
            values = np.append(segment[seed_col][0].as_py(), values[1:])
        return pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()

    close = segment["close"].to_numpy()
    fast = compute_ema(close, FAST, "seed_ema12")
    slow = compute_ema(close, SLOW, "seed_ema26")
    return [
        fast,
        slow,
        fast - slow,
        compute_ema(fast - slow, SIGNAL, "seed_macd_signal"),
    ]


EMA_RECURRENCE = Recurrence(("close", *SEED_COLUMNS), EMA_COLUMNS, _compute_emas)


def filter_recent_days(df: DataFrame, min_candles: int) -> DataFrame:
    """Keep enough recent days of each series to cover its latest ``min_candles`` candles.

    Each timestamp is hashed into a 64-bit bitmap for its day. The bit count is a lower bound on
    the distinct timestamps, regardless of duplicates, so older history is pruned without being
    shuffled.
    """
    window_spec = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY day_ts DESC"
    cutoffs_df = materialize(
        df.groupBy(*SERIES_KEYS, F.expr(f"{floor_to_grid('ts', DAY)} AS day_ts"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, pmod(hash(ts), 64)))) AS at_least"))
        .selectExpr("*", f"sum(at_least) OVER ({window_spec}) - at_least AS newer")
        .where(f"newer < {min_candles}")
        .groupBy(*SERIES_KEYS)
        .agg(F.min("day_ts").alias("start_ts"))
    )
    joined_df = df.join(broadcast_if_small(cutoffs_df), list(SERIES_KEYS))
    return joined_df.where("ts >= start_ts").drop("start_ts")


def estimate_latest_emas(
    bars_df: DataFrame, tolerance: float = 1e-6, *, version: Sequence[str] = ()
) -> DataFrame:
    """Estimate each series' latest ``EMA_COLUMNS`` from a warm-up window instead of full history.

    For a single row the recurrence reduces to an aggregate: the residual (close minus EMA) is the
    sum of the price changes, each decayed by its age. The signal line is an EMA of EMAs, which by
    partial fractions is a fixed linear combination of three such residuals.

    The window is sized so that the error is at most ``tolerance`` times the series' maximum
    absolute close, since the truncated residual is at most twice that close.
    """
    fast_weight, slow_weight = (
        (1 - _decay_factor(SIGNAL))
        * _decay_factor(span)
        / (_decay_factor(span) - _decay_factor(SIGNAL))
        for span in (FAST, SLOW)
    )
    max_error_factor = 4 * (fast_weight + slow_weight)
    warmup_rows = (
        math.ceil(
            math.log(tolerance / max_error_factor) / math.log(_decay_factor(SLOW))
        )
        + 1
    )
    previous_close = (
        f"lead(close) OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY ts DESC)"
    )
    residuals = {
        f"{name}_gap": f"coalesce(sum(move * pow({_decay_factor(span)}D, recency)), 0D)"
        for name, span in (("fast", FAST), ("slow", SLOW), ("signal", SIGNAL))
    }
    ema_exprs = {
        "ema12": "close - fast_gap",
        "ema26": "close - slow_gap",
        "macd": "ema12 - ema26",
        "macd_signal": (
            f"{fast_weight}D * (signal_gap - fast_gap) - {slow_weight}D * (signal_gap - slow_gap)"
        ),
    }
    recent_df = keep_latest(filter_recent_days(bars_df, warmup_rows), *version)
    return (
        keep_top_n(recent_df, warmup_rows, ["ts"], SERIES_KEYS)
        .selectExpr("*", f"close - {previous_close} AS move")
        .groupBy(*SERIES_KEYS)
        .agg(
            *map(
                F.expr,
                named({"ts": "max(ts)", "close": "max_by(close, ts)", **residuals}),
            )
        )
        .selectExpr(*SERIES_KEYS, "ts", "close", *named(ema_exprs))
    )
