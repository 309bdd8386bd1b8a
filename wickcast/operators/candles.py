"""Data quality checks and aggregations for the raw candle feed, which may contain duplicates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.functions.numbers import all_not_null, named
from wickcast.functions.times import floor_to_grid, utc_date, utc_month
from wickcast.functions.windows import lead
from wickcast.operators.cleaning import clean_values, listed, with_step
from wickcast.operators.segments import split_into_segments
from wickcast.schema import KEY_COLUMNS, PRICE_COLUMNS, RAW_VALUE_COLUMNS, SERIES_KEYS
from wickcast.settings import HORIZON, Steps

# A sketch keeps the 2^14 smallest hashes: exact up to that count, within 0.8% (one sigma) beyond.
_SKETCH_BITS = 14


def get_latest_versions(candles_df: DataFrame) -> DataFrame:
    """Return the latest full record for each candle, with its number of ``versions``."""
    latest_df = candles_df.groupBy(*KEY_COLUMNS).agg(
        F.max("arrival_id").alias("arrival_id"),
        *(
            F.max_by(name, "arrival_id").alias(name)
            for name in ("iso", *RAW_VALUE_COLUMNS)
        ),
        F.count_distinct("arrival_id").alias("versions"),
    )
    return clean_values(latest_df)


def find_invalid_records(candles_df: DataFrame, steps: Steps) -> DataFrame:
    """Return records that would drop or distort feature rows, with one flag per quality check."""
    prices = ", ".join(PRICE_COLUMNS)
    checks = {
        "missing_value": f"NOT {all_not_null(RAW_VALUE_COLUMNS)}",
        "bad_price": f"least({prices}) <= 0",
        "bad_amount": "volume < 0 OR trades < 0",
        "bad_range": f"high < greatest({prices}) OR low > least({prices})",
        "off_grid": "step IS NULL OR ts % step != 0",
    }
    flags = {name: f"({condition}) IS TRUE" for name, condition in checks.items()}
    return (
        with_step(clean_values(candles_df), steps)
        .selectExpr("arrival_id", *KEY_COLUMNS, *named(flags))
        .filter(" OR ".join(flags))
        .distinct()
    )


def find_gaps(
    bars_df: DataFrame,
    steps: Steps,
    horizon: int = HORIZON,
    *,
    version: Sequence[str] = (),
) -> DataFrame:
    """Find consecutive bars more than one step apart and count the labels each gap invalidates."""
    return (
        split_into_segments(listed(bars_df, steps), after=1, version=version)
        .selectExpr("*", f"{lead('ts')} AS next_ts")
        .filter("is_own AND next_ts - ts > step")
        .selectExpr(
            *KEY_COLUMNS,
            "next_ts",
            "(next_ts - ts - 1) div step AS missing_bars",
            f"int(least(row_no, {horizon})) AS spanning_labels",
        )
    )


def daily_revisions(candles_df: DataFrame, steps: Steps) -> DataFrame:
    """Count early and late arrivals, and duplicated and revised candles, per series and UTC day."""
    change_conditions = (
        f"NOT min_by({x}, arrival_id) <=> max_by({x}, arrival_id)"
        for x in RAW_VALUE_COLUMNS
    )
    delay = "(unix_micros(received_at) - (ts + step) * 1000000) / 1e6"
    candle_stats_df = (
        listed(clean_values(candles_df), steps)
        .selectExpr(
            "arrival_id", *KEY_COLUMNS, *RAW_VALUE_COLUMNS, "step", f"{delay} AS delay"
        )
        .distinct()
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr(f"{' OR '.join(change_conditions)} AS changed"),
            F.expr("count_if(delay < 0) AS running"),
            F.expr("count_if(delay > step) AS late"),
            F.expr("max(delay) AS delay"),
        )
    )
    return candle_stats_df.groupBy(
        *SERIES_KEYS, F.expr(f"{utc_date('ts')} AS open_date")
    ).agg(
        F.expr("sum(versions) AS arrivals"),
        F.expr("count(*) AS candle_count"),
        F.expr("count_if(versions > 1) AS repeated"),
        F.expr("count_if(changed) AS revised"),
        F.expr("sum(running) AS running"),
        F.expr("sum(late) AS late"),
        F.expr("max(delay) AS max_delay_seconds"),
    )


def monthly_coverage(candles_df: DataFrame) -> DataFrame:
    """Summarise feed coverage per interval and UTC month, with approximate distinct counts.

    A sketch depends only on the set of values, so duplicates and row order do not affect estimates.
    """

    def approx_distinct(columns: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({columns}), {_SKETCH_BITS}))"

    return candles_df.groupBy(
        "interval_name", F.expr(f"{utc_month('ts')} AS month_start")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr(f"{approx_distinct('symbol')} AS symbol_count"),
        F.expr(f"{approx_distinct('symbol, ts')} AS candle_count"),
    )


def roll_up(
    bars_df: DataFrame, step: int | str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Aggregate unique bars into candles of ``step`` seconds, counting the ``bars`` in each."""
    return (
        bars_df.groupBy(*keys, F.expr(f"{floor_to_grid('ts', step)} AS bucket_ts"))
        .agg(
            F.expr("min_by(open, ts) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, ts) AS close"),
            F.expr("sum(volume) AS volume"),
            F.expr("sum(trades) AS trades"),
            F.expr("count(*) AS bars"),
        )
        .withColumnRenamed("bucket_ts", "ts")
    )


def resample(bars_df: DataFrame, steps: Steps) -> DataFrame:
    """Resample unique bars to every longer interval in ``steps``.

    Bars are repartitioned by a time span that every interval divides (a day for the usual ones)
    before being exploded per target, so the exploded rows are aggregated without a shuffle.
    """
    span = math.lcm(*steps.values())
    targets = F.map_from_arrays(F.lit(list(steps)), F.lit(list(steps.values())))
    exploded_df = (
        listed(bars_df, steps)
        .selectExpr("*", f"{floor_to_grid('ts', span)} AS span_ts")
        .repartition(*SERIES_KEYS, "span_ts")
        .select("*", F.explode(targets).alias("target_interval", "target_step"))
        .filter("target_step > step")
    )
    temp_columns = ("span_ts", "step", "target_step")
    return (
        roll_up(
            exploded_df, "target_step", (*SERIES_KEYS, "target_interval", *temp_columns)
        )
        .selectExpr("*", "bars * step = target_step AS is_full")
        .drop(*temp_columns)
    )


def bars_from_trades(trades_df: DataFrame, interval: str, step: int) -> DataFrame:
    """Build bars from rows of ``symbol``, ``traded_at``, ``trade_id`` and ``price``."""
    sort_key = "struct(traded_at, trade_id, price)"
    bar_ts = floor_to_grid("unix_seconds(traded_at)", step)
    return trades_df.groupBy(
        "symbol", F.lit(interval).alias("interval_name"), F.expr(f"{bar_ts} AS ts")
    ).agg(
        F.expr(f"min({sort_key}).price AS open"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr(f"max({sort_key}).price AS close"),
        F.expr("count(*) AS trades"),
    )
