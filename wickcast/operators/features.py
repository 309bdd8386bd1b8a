"""Compute the 39 technical features for each candle.

Every feature is backward-looking and computed within a single series. An incomplete window, a
missing input or division by zero yields NULL, so the first complete row of a series is its 99th.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickcast.functions.numbers import finite_or_null, named, positive_part
from wickcast.functions.times import epoch_to_timestamp
from wickcast.functions.windows import difference, lag, lead, relative_change
from wickcast.operators import exponential
from wickcast.operators.rolling import (
    NO_RECURRENCE,
    RollingStatistic,
    with_rolling_statistics,
)
from wickcast.operators.segments import split_into_segments
from wickcast.schema import EXPORT_COLUMNS, KEY_COLUMNS, RAW_VALUE_COLUMNS, SERIES_KEYS
from wickcast.settings import WINDOW

MA_WINDOWS = (7, 25, 99)
RSI_WINDOW = 14
BAND_WINDOW = 20
BAND_DEVIATIONS = 2
# Number of preceding rows required by the longest non-exponential window.
LOOKBACK = max(MA_WINDOWS) - 1

# Per-candle and lag-based expressions, evaluated before the rolling statistics.
_INTERMEDIATE_EXPRS = {
    "rise": positive_part(difference("close")),
    "fall": positive_part(f"-{difference('close')}"),
    "up_candle": "if(close > open, 1, 0)",
    "close_return_1": relative_change("close"),
    "volume_change": relative_change("volume"),
    "window_open": lag("open", WINDOW - 1),
}

# Rolling statistics over the raw and intermediate columns.
_ROLLING_STATS = {
    "window_high": RollingStatistic("max", "high", WINDOW),
    "window_low": RollingStatistic("min", "low", WINDOW),
    "window_volume_sum": RollingStatistic("sum", "volume", WINDOW),
    "window_volume_std": RollingStatistic("std", "volume", WINDOW),
    "up_candle_ratio": RollingStatistic("mean", "up_candle", WINDOW),
    "mean_15m_return": RollingStatistic("mean", "close_return_1", WINDOW),
    "std_15m_return": RollingStatistic("std", "close_return_1", WINDOW),
    "max_15m_return": RollingStatistic("max", "close_return_1", WINDOW),
    "min_15m_return": RollingStatistic("min", "close_return_1", WINDOW),
    "volatility_32": RollingStatistic("std", "close_return_1", 2 * WINDOW),
    **{f"ma{size}": RollingStatistic("mean", "close", size) for size in MA_WINDOWS},
    "mean_rise": RollingStatistic("mean", "rise", RSI_WINDOW),
    "mean_fall": RollingStatistic("mean", "fall", RSI_WINDOW),
    "band_middle": RollingStatistic("mean", "close", BAND_WINDOW),
    "band_deviation": RollingStatistic("std", "close", BAND_WINDOW),
}

# Row-level feature expressions.
_FEATURE_EXPRS = {
    "candle_return": "try_divide(close - open, open)",
    "candle_range_pct": "try_divide(high - low, open)",
    "candle_body_pct": "try_divide(abs(close - open), open)",
    "window_close": "close",
    "window_return": "try_divide(close - window_open, window_open)",
    "window_range": "try_divide(window_high - window_low, window_open)",
    "window_body_size": "try_divide(abs(close - window_open), window_open)",
    "close_position": "try_divide(close - window_low, window_high - window_low)",
    "window_volume_mean": f"window_volume_sum / {WINDOW}",
    "volume_ratio_16": f"try_divide(volume, window_volume_sum / {WINDOW})",
    "volatility_16": "std_15m_return",
    "rsi": """CASE WHEN mean_fall > 0 THEN 100 - 100 / (1 + try_divide(mean_rise, mean_fall))
                   WHEN mean_rise > 0 THEN 100D
                   WHEN mean_rise = 0 THEN 50D END""",
    "bb_upper": f"band_middle + {BAND_DEVIATIONS} * band_deviation",
    "bb_lower": f"band_middle - {BAND_DEVIATIONS} * band_deviation",
    "bb_width": f"try_divide({2 * BAND_DEVIATIONS} * band_deviation, band_middle)",
    **{f"distance_ma{n}": f"try_divide(close - ma{n}, ma{n})" for n in MA_WINDOWS},
}


def compute_features(
    bars: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    *,
    version: Sequence[str] = (),
) -> DataFrame:
    """Return one row per bar with its key and ``columns`` (features or columns of ``bars``).

    Values in ``bars`` must be finite. Candles are deduplicated by keeping the highest ``version``.
    Only the windows required by the requested columns are computed.
    """
    return _compute_segment_features(
        lambda lookback: split_into_segments(bars, before=lookback, version=version),
        columns,
    )


def split_into_chunks(
    bars: DataFrame,
    partition_expr: str,
    chunk_size: int,
    *,
    version: Sequence[str] = (),
) -> DataFrame:
    """Split each series into self-contained chunks of at most ``chunk_size`` bars.

    Each chunk also includes the preceding ``LOOKBACK`` bars, and its first row holds the EMA
    seeds. A chunk is a sixth of the size of its features in bytes, so chunks are shuffled instead
    of the computed features.

    A chunk's own bars share one value of ``partition_expr``; that value and their first timestamp
    form its ``segment`` key. Bars flagged ``is_earlier`` are used only as lookback. Bars after the
    last ``is_stored`` bar go into separate chunks, flagged ``is_new``.
    """
    passthrough_columns = [*KEY_COLUMNS, *version, *RAW_VALUE_COLUMNS]
    recurrence = exponential.EMA_RECURRENCE
    seed_columns = exponential.SEED_COLUMNS

    def split_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("ts")
        ema_values = dict(zip(recurrence.outputs, recurrence.compute(segment)))
        ts, partition_ids, is_own, is_earlier, is_stored = (
            segment[name].to_numpy()
            for name in ("ts", "cell", "is_own", "is_earlier", "is_stored")
        )
        is_new = ~np.logical_or.accumulate(is_stored[::-1])[::-1]
        own_indices = np.flatnonzero(is_own & ~is_earlier)
        is_chunk_start = np.arange(len(own_indices)) % chunk_size == 0
        is_chunk_start[1:] |= (np.diff(partition_ids[own_indices]) != 0) | np.diff(
            is_new[own_indices]
        )
        starts = own_indices[is_chunk_start]
        ends = own_indices[np.roll(is_chunk_start, -1)] + 1
        lengths = ends - np.maximum(starts - LOOKBACK, 0)
        start_per_row = starts.repeat(lengths)
        indices = np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(lengths)
        is_after_seed_row = indices > np.maximum(start_per_row - LOOKBACK, 0)
        seeds = (
            pa.array(ema_values[name][indices], mask=is_after_seed_row)
            for name in seed_columns.values()
        )
        chunk_keys = pa.StructArray.from_arrays(
            [partition_ids[start_per_row], ts[start_per_row]], ["cell", "ts"]
        )
        columns = [
            *segment.select(passthrough_columns).take(indices).columns,
            *seeds,
            chunk_keys,
            indices >= start_per_row,
            is_new[start_per_row],
        ]
        return pa.table(columns, schema.names)

    segments = split_into_segments(
        bars, before=exponential.EMA_LOOKBACK, version=version
    )
    segments = segments.selectExpr("*", f"bigint({partition_expr}) AS cell").drop(
        "row_no", "series_rows"
    )
    schema = segments.selectExpr(
        *passthrough_columns,
        *(f"double(NULL) AS {name}" for name in seed_columns),
        "cast(NULL AS struct<cell: bigint, ts: bigint>) AS segment",
        "is_own",
        "true AS is_new",
    ).schema
    return segments.groupBy(*SERIES_KEYS, "segment").applyInArrow(split_segment, schema)


def compute_chunk_features(
    chunks: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Compute features as in ``compute_features``, from the output of ``split_into_chunks``.

    Chunks already partitioned by series and segment are not shuffled again.
    """
    return _compute_segment_features(lambda lookback: chunks, columns)


def _compute_segment_features(
    get_segments: Callable[[int], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute ``columns``, calling ``get_segments`` with the number of lookback rows they need."""
    feature_exprs = {"iso": epoch_to_timestamp("ts")} | {
        x: finite_or_null(_FEATURE_EXPRS.get(x, x))
        for x in _INTERMEDIATE_EXPRS | _FEATURE_EXPRS
    }
    output_exprs = {name: feature_exprs.get(name, name) for name in columns}
    # Spark cannot prune columns through a Python UDF, so leave out the unused ones up front.
    referenced_names = set(re.findall(r"\w+", " ".join(output_exprs.values())))
    statistics = {
        name: statistic
        for name, statistic in _ROLLING_STATS.items()
        if name in referenced_names
    }
    rolling_inputs = {statistic.column for statistic in statistics.values()}
    intermediate_exprs = {
        name: expr
        for name, expr in _INTERMEDIATE_EXPRS.items()
        if name in referenced_names | rolling_inputs
    }
    if referenced_names.isdisjoint(exponential.EMA_COLUMNS):
        lookback, recurrence = LOOKBACK, NO_RECURRENCE
    else:
        lookback = exponential.EMA_LOOKBACK
        recurrence = exponential.EMA_RECURRENCE

    segments = get_segments(lookback).selectExpr("*", *named(intermediate_exprs))
    keep_columns = [name for name in segments.columns if name in referenced_names]
    return with_rolling_statistics(
        segments, keep_columns, statistics, recurrence
    ).selectExpr(*KEY_COLUMNS, *named(output_exprs))


def compute_lag_lead_values(df: DataFrame, *, version: Sequence[str] = ()) -> DataFrame:
    """Compute lag and lead values and the changes between consecutive rows of each series."""
    lag_lead_exprs = {
        "close_lag_1": lag("close"),
        "open_lag_15": lag("open", 15),
        "close_lead_16": lead("close", 16),
        "close_diff": difference("close"),
        "close_change": relative_change("close"),
        "volume_change": relative_change("volume"),
    }
    return (
        split_into_segments(df, before=15, after=16, version=version)
        .selectExpr(*KEY_COLUMNS, "is_own", *named(lag_lead_exprs))
        .filter("is_own")
        .drop("is_own")
    )


def compute_rolling_statistics(
    df: DataFrame,
    column: str,
    window_sizes: Sequence[int],
    *,
    version: Sequence[str] = (),
) -> DataFrame:
    """Compute the sum, mean, sample std, max and min of ``column`` per row and window size."""
    stat_names = ("sum", "mean", "std", "max", "min")
    statistics = {
        f"{stat}_{size}": RollingStatistic(stat, column, size)
        for size in window_sizes
        for stat in stat_names
    }
    df = split_into_segments(df, before=max(window_sizes) - 1, version=version)
    stack_args = ", ".join(
        f"{size}, " + ", ".join(f"{stat}_{size}" for stat in stat_names)
        for size in window_sizes
    )
    aliases = ", ".join(f"{column}_{stat}" for stat in stat_names)
    return with_rolling_statistics(df, (), statistics).selectExpr(
        *KEY_COLUMNS,
        f"stack({len(window_sizes)}, {stack_args}) AS (window_size, {aliases})",
    )
