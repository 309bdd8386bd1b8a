"""Rolling statistics over trailing windows of a series."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from wickcast.functions.numbers import finite_or_null, named
from wickcast.functions.windows import SEGMENT_WINDOW_SPEC
from wickcast.schema import KEY_COLUMNS, SERIES_KEYS

# Spark re-aggregates a sliding window frame for every row. Above this many values per row,
# processing the segment in NumPy was measured to be several times faster.
_WINDOW_FRAME_BUDGET = 200


class RollingStatistic(NamedTuple):
    """A rolling sum, mean, sample std, max or min over a column's last ``size`` values.

    The result is missing unless the window contains ``size`` non-null values.
    """

    statistic: str
    column: str
    size: int

    def sql(self) -> str:
        """Return the statistic as a SQL window expression over a segmented series."""
        frame = f"OVER ({SEGMENT_WINDOW_SPEC} ROWS {self.size - 1} PRECEDING)"
        is_full_window = f"count({self.column}) {frame} = {self.size}"
        return f"if({is_full_window}, {self.statistic}({self.column}) {frame}, NULL)"

    def of(self, segment: pa.Table) -> np.ndarray:
        """Compute the statistic for a time-ordered segment, using NaN for missing values.

        Each window is aggregated independently, as in SQL. Running totals would accumulate
        rounding errors, so results over constant values would no longer be exactly zero.
        """
        values = segment[self.column].to_numpy()
        padded = np.concatenate([np.full(self.size - 1, np.nan), values])
        windows = sliding_window_view(padded, len(values))
        if self.statistic != "std":
            return getattr(windows, self.statistic)(axis=0)
        mean = values + sum(lagged - values for lagged in windows) / self.size
        return np.sqrt(
            sum((lagged - mean) ** 2 for lagged in windows) / (self.size - 1)
        )


class Recurrence(NamedTuple):
    """A computation over a time-ordered segment that window functions cannot express."""

    inputs: Sequence[str]
    outputs: Sequence[str]
    compute: Callable[[pa.Table], Sequence[np.ndarray]]


NO_RECURRENCE = Recurrence((), (), lambda segment: ())


def with_rolling_statistics(
    segments: DataFrame,
    keep_columns: Sequence[str],
    statistics: Mapping[str, RollingStatistic],
    recurrence: Recurrence = NO_RECURRENCE,
) -> DataFrame:
    """Return the key, ``keep_columns``, statistics and recurrence outputs for ``is_own`` rows.

    Uses SQL window functions unless the total frame size exceeds ``_WINDOW_FRAME_BUDGET`` or a
    recurrence already requires a Python UDF. Neither path adds a shuffle.
    """
    passthrough_columns = list(dict.fromkeys([*KEY_COLUMNS, *keep_columns]))
    if (
        not recurrence.outputs
        and sum(s.size for s in statistics.values()) <= _WINDOW_FRAME_BUDGET
    ):
        window_exprs = {name: statistic.sql() for name, statistic in statistics.items()}
        return (
            segments.selectExpr(*passthrough_columns, "is_own", *named(window_exprs))
            .filter("is_own")
            .selectExpr(
                *passthrough_columns,
                *named({name: finite_or_null(name) for name in statistics}),
            )
        )

    computed_columns = [*statistics, *recurrence.outputs]

    def add_statistics(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("ts")
        results = [
            *(s.of(segment) for s in statistics.values()),
            *recurrence.compute(segment),
        ]
        arrays = [pa.array(values, mask=~np.isfinite(values)) for values in results]
        table = pa.table(
            segment.select(passthrough_columns).columns + arrays,
            passthrough_columns + computed_columns,
        )
        return table.filter(segment["is_own"])

    rolling_inputs = [statistic.column for statistic in statistics.values()]
    input_columns = {
        *passthrough_columns,
        "segment",
        "is_own",
        *recurrence.inputs,
        *rolling_inputs,
    }
    segments = segments.select(
        *(name for name in segments.columns if name in input_columns)
    )
    fields = [segments.schema[name] for name in passthrough_columns]
    fields += [StructField(name, DoubleType()) for name in computed_columns]
    return segments.groupBy(*SERIES_KEYS, "segment").applyInArrow(
        add_statistics, StructType(fields)
    )
