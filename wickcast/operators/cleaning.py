"""Deduplicate rows by key, cast column types and normalise missing values to NULL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.functions.numbers import (
    all_finite,
    all_not_null,
    finite_or_null,
    exact_int_or_null,
)
from wickcast.functions.times import as_utc
from wickcast.schema import FEATURES, INTEGER_FEATURES, KEY_COLUMNS, RAW_VALUE_COLUMNS
from wickcast.settings import Steps

IS_COMPLETE = all_not_null(FEATURES)


def keep_latest(
    df: DataFrame, *version: str, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Keep the highest-``version`` row per key. With no version columns, assume rows are unique."""
    return keep_top_n(df, 1, version, keys).drop("recency") if version else df


def keep_top_n(
    df: DataFrame, n: int, order_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Keep the top ``n`` rows per key by descending ``order_by``, ranked from 1 in ``recency``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so even a heavily
    skewed key shuffles only ``n`` rows from each task.
    """
    sort_order = ", ".join(f"{name} DESC" for name in order_by)
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {sort_order})"
    return df.selectExpr("*", f"{rank} AS recency").filter(f"recency <= {n}")


def clean_values(df: DataFrame) -> DataFrame:
    """Parse ``iso`` as UTC and coerce any feature columns to finite numbers or NULL.

    String features are cast to numbers. All other columns pass through unchanged.
    """
    return df.selectExpr(
        *(_clean_column_expr(name, sql_type) for name, sql_type in df.dtypes)
    )


def _clean_column_expr(name: str, sql_type: str) -> str:
    expr = column = f"`{name}`"
    double_expr = column if sql_type == "double" else f"try_cast({column} AS double)"
    if name.lower() == "iso":
        expr = as_utc(column, sql_type)
    elif name.lower() in INTEGER_FEATURES:
        expr = (
            column if sql_type in ("int", "bigint") else exact_int_or_null(double_expr)
        )
    elif name.lower() in FEATURES:
        expr = finite_or_null(double_expr)
    return column if expr == column else f"{expr} AS {column}"


def get_version_columns(store_df: DataFrame) -> tuple[str, ...]:
    """Return the version columns used to deduplicate a store: ``store_id``, if present."""
    return ("store_id",) if "store_id" in map(str.lower, store_df.columns) else ()


def get_current_rows(store_df: DataFrame) -> DataFrame:
    """Return the current, cleaned row for each key in a feature store."""
    return clean_values(
        keep_latest(store_df, *get_version_columns(store_df)).drop("store_id")
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest, cleaned change for each key in a change log of feature batches."""
    return clean_values(
        keep_latest(changes_df.drop("batch_id", "written_at"), "change_id")
    )


def filter_valid_candles(candles_df: DataFrame) -> DataFrame:
    """Keep records with finite prices, volume and trades.

    This prevents an invalid record from superseding an older valid one.
    """
    return candles_df.filter(all_finite(RAW_VALUE_COLUMNS))


def with_step(df: DataFrame, steps: Steps) -> DataFrame:
    """Add ``step``, the candle length in seconds, or NULL if the interval is not in ``steps``."""
    lookup = F.map_from_arrays(
        F.lit(list(steps)).cast("array<string>"),
        F.lit(list(steps.values())).cast("array<bigint>"),
    )
    return df.select("*", F.try_element_at(lookup, "interval_name").alias("step"))


def listed(df: DataFrame, steps: Steps) -> DataFrame:
    """Filter to the intervals in ``steps`` and add the ``step`` column."""
    return with_step(df.filter(F.col("interval_name").isin(list(steps))), steps)


def select_series(df: DataFrame, interval: str, symbol: str | None = None) -> DataFrame:
    """Filter to one interval and, optionally, one symbol."""
    df = df.filter(F.col("interval_name") == interval)
    return df if symbol is None else df.filter(F.col("symbol") == symbol)
