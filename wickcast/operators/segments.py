"""Skew-resistant partitioning for ordered windows over long time series.

A window partitioned by series puts each series in one task, and a single series may be a large
part of the table. To avoid this skew, long series are split into *segments* with a bounded row
count, each padded with the overlapping rows its window frames need. Frames are row-based and
series have gaps, so segment boundaries are derived from row counts rather than elapsed time.

The data rows are shuffled once, and deduplication by version reuses that shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.operators.cleaning import keep_latest
from wickcast.schema import SERIES_KEYS
from wickcast.session import broadcast_if_small, get_target_parallelism, materialize
from wickcast.settings import SEGMENT_ROWS

# A series has at most one row per second, so a time range bounds the row count. Rows are counted
# per *slot* (a time bucket smaller than a segment) and joined to their segments per *era* (a
# coarser bucket that can span several segments).
_SLOTS_PER_SEGMENT = 16
_SLOTS_PER_ERA = 256
# Deduplicate before the shuffle if the duplicates and superseded versions in any segment exceed
# this multiple of the segment size.
_SKEW_FACTOR = 2
# When each core already processes many segments' worth of rows, series of up to this many segments
# are not split. This skips the segment join for two years of 5- or 15-minute candles.
_MAX_UNSPLIT_SEGMENTS = 4
# The shuffle partition count scales with the input, bounded by rows per task and tasks per core.
_LEAST_TASK_ROWS = 4_000
_MAX_TASKS_PER_CORE = 16


def split_into_segments(
    rows: DataFrame,
    *,
    before: int = 0,
    after: int = 0,
    version: Sequence[str] = (),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Partition ``rows`` for window frames of ``before`` preceding and ``after`` following rows.

    Rows are deduplicated on ``ts``, keeping the highest ``version``. Without a version, ``ts``
    must be unique within each series. Four columns are added:

    * ``segment``: partition windows by this and the keys, as in ``functions.windows``;
    * ``row_no``: the 1-based row number within the full series;
    * ``series_rows``: the row count of the full series;
    * ``is_own``: false for overlap rows. Filter on it once the windows are computed.

    The input is scanned first to count keys and timestamps, so materialize it if it is expensive
    to compute or may change between reads.
    """
    size = SEGMENT_ROWS.of(rows.sparkSession)
    partition_clause = f"PARTITION BY {', '.join(keys)}, segment"
    row_no = f"bigint(row_number() OVER ({partition_clause} ORDER BY ts))"
    series_rows = f"count(*) OVER ({partition_clause})"

    stats = _collect_series_stats(rows, keys, size)
    if stats.maybe_long is None:
        unsplit = rows.repartition(stats.tasks, *keys).selectExpr("*", "0L AS segment")
        unsplit = _deduplicate_by_version(unsplit, partition_clause, version)
        return unsplit.selectExpr(
            "*",
            "true AS is_own",
            f"{row_no} AS row_no",
            f"{series_rows} AS series_rows",
        )

    slots = _aggregate_long_series_slots(
        rows.filter(stats.maybe_long), keys, size, stats.longest_whole
    )
    segment_ranges = materialize(
        _build_segment_ranges(slots, keys, size, before, after)
    )
    if version and _has_oversized_segments(segment_ranges, keys, size):
        rows = keep_latest(rows, *version, keys=(*keys, "ts"))
    segmented = _replicate_to_segments(rows, segment_ranges, keys, size).repartition(
        stats.tasks, *keys, "segment"
    )
    row_offset = f"first(rows_before) OVER ({partition_clause} ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    return (
        _deduplicate_by_version(segmented, partition_clause, version)
        .selectExpr(
            "*",
            f"coalesce({row_offset}, 0) + {row_no} AS row_no",
            f"coalesce(counted_rows, {series_rows}) AS series_rows",
        )
        .drop("rows_before", "counted_rows")
    )


class _SeriesStats(NamedTuple):
    """Partitioning parameters derived from per-series row counts."""

    tasks: int
    longest_whole: int
    # SQL predicate matching every series longer than ``longest_whole``, with a few possible false
    # positives. None if no series is that long.
    maybe_long: str | None


def _collect_series_stats(
    rows: DataFrame, keys: Sequence[str], size: int
) -> _SeriesStats:
    """Count rows per series, hashing long series into a 64-bit mask for a fixed-size result."""
    series_bit = f"shiftleft(1L, pmod(hash({', '.join(keys)}), 64))"
    limits = (size, _MAX_UNSPLIT_SEGMENTS * size)
    mask_exprs = (
        f"bit_or({series_bit}) FILTER (WHERE count > {limit})" for limit in limits
    )
    total_rows, *masks = (
        rows.groupBy(*keys)
        .count()
        .selectExpr("ifnull(sum(count), 0)", *mask_exprs)
        .first()
    )

    cores = get_target_parallelism(rows.sparkSession)
    tasks_per_core = min(max(total_rows // (cores * size), 1), _MAX_TASKS_PER_CORE)
    limit_index = 1 if tasks_per_core == _MAX_TASKS_PER_CORE else 0
    return _SeriesStats(
        tasks=min(cores * tasks_per_core, 1 + total_rows // _LEAST_TASK_ROWS),
        longest_whole=limits[limit_index],
        maybe_long=(
            f"({series_bit} & {masks[limit_index]}L) != 0"
            if masks[limit_index]
            else None
        ),
    )


def _slot_expr(size: int) -> str:
    return f"(ts div {max(1, size // _SLOTS_PER_SEGMENT)})"


def _aggregate_long_series_slots(
    rows: DataFrame, keys: Sequence[str], size: int, longest_whole: int
) -> DataFrame:
    """Compute the row count, distinct timestamp count and row offset per slot of each long series.

    This is the only window over a full series, and it runs on one aggregated row per slot.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return (
        rows.groupBy(*keys, F.expr(f"{_slot_expr(size)} AS slot"))
        .agg(F.count("*").alias("arrivals"), F.size(F.collect_set("ts")).alias("times"))
        .selectExpr(
            "*",
            f"sum(times) OVER ({partition_clause} ORDER BY slot) - times AS rows_before",
            f"sum(times) OVER ({partition_clause}) AS counted_rows",
            f"max(times) OVER ({partition_clause}) AS fullest_slot",
            f"sum(arrivals) OVER ({partition_clause}) > {longest_whole} AS is_long",
        )
        .filter("is_long")
    )


def _build_segment_ranges(
    slots: DataFrame, keys: Sequence[str], size: int, before: int, after: int
) -> DataFrame:
    """Compute each segment's slot range, with and without overlap, per long series and era.

    A slot is assigned to the segment of its first row, so it may extend past that segment's end.
    """
    lookahead = f"(fullest_slot - 1 + {after})" if after else "0"
    first_segment = f"greatest(rows_before - {lookahead}, 0) div {size}"
    last_segment = (
        f"(least(rows_before + times + {before}, counted_rows) - 1) div {size}"
    )
    own_slot = f"if(rows_before div {size} = segment, slot, NULL)"
    return (
        slots.selectExpr(
            "*",
            f"slot div {_SLOTS_PER_ERA} AS era",
            f"explode(sequence({first_segment}, {last_segment})) AS segment",
        )
        .groupBy(*keys, "era", "segment", "counted_rows")
        .agg(
            F.expr("min(slot) AS first_slot"),
            F.expr("max(slot) AS last_slot"),
            F.expr(f"min({own_slot}) AS first_own_slot"),
            F.expr(f"max({own_slot}) AS last_own_slot"),
            F.expr("min(rows_before) AS rows_before"),
            F.expr("sum(arrivals - times) AS copies"),
        )
    )


def _has_oversized_segments(
    segment_ranges: DataFrame, keys: Sequence[str], size: int
) -> bool:
    duplicate_counts = segment_ranges.groupBy(*keys, "segment").agg(
        F.sum("copies").alias("copies")
    )
    return not duplicate_counts.filter(f"copies > {_SKEW_FACTOR * size}").isEmpty()


def _replicate_to_segments(
    rows: DataFrame, segment_ranges: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Replicate each row to every segment that needs it. Short series are assigned segment 0."""
    join_conditions = [
        *(f"source.{key} = route.{key}" for key in keys),
        f"{_slot_expr(size)} div {_SLOTS_PER_ERA} = route.era",
        f"{_slot_expr(size)} >= route.first_slot AND {_slot_expr(size)} <= route.last_slot",
    ]
    is_owned = (
        f"{_slot_expr(size)} >= first_own_slot AND {_slot_expr(size)} <= last_own_slot"
    )
    return (
        rows.alias("source")
        .join(
            broadcast_if_small(segment_ranges).alias("route"),
            F.expr(" AND ".join(join_conditions)),
            "left",
        )
        .selectExpr(
            "source.*",
            "coalesce(route.segment, 0) AS segment",
            f"route.segment IS NULL OR ({is_owned}) IS TRUE AS is_own",
            "rows_before",
            "counted_rows",
        )
    )


def _deduplicate_by_version(
    rows: DataFrame, partition_clause: str, version: Sequence[str]
) -> DataFrame:
    if not version:
        return rows
    next_ts = f"lead(ts) OVER ({partition_clause} ORDER BY ts, {', '.join(version)})"
    flagged = rows.selectExpr("*", f"ts <=> {next_ts} AS superseded")
    return flagged.filter("NOT superseded").drop("superseded")
