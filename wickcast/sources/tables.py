"""Readers for input tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wickcast.session import WIDE_ROW_SETTINGS, set_defaults
from wickcast.settings import Steps

MAX_INTERVALS = 1_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    set_defaults(spark, WIDE_ROW_SETTINGS)
    return spark.read.parquet(table_path(data_dir, name))


def read_steps(spark: SparkSession, data_dir: str) -> Steps:
    """Read candle durations by interval. There are few enough to inline as query plan literals."""
    intervals = (
        spark.read.schema("interval_name string, step_seconds bigint")
        .parquet(table_path(data_dir, "bar_intervals"))
        .take(MAX_INTERVALS + 1)
    )
    if len(intervals) > MAX_INTERVALS:
        raise ValueError(f"bar_intervals lists more than {MAX_INTERVALS} intervals")
    return dict(sorted(intervals, key=lambda interval: interval.step_seconds))
