"""Readers and writers for series-partitioned files and job results.

Only CSV outputs are overwritten, because downstream consumers read them from a fixed path.
They are written to library-managed subdirectories, so nothing else at a location is affected.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickcast.schema import (
    EXPORT_COLUMNS,
    EXPORT_HEADER,
    FEATURE_FIELDS,
    KEY_COLUMNS,
    PAGE_SCHEMA,
    SERIES_KEYS,
    require_columns,
)

FEATURE_EXPORT = "feature_export"
_CSV_OPTIONS = {
    "header": True,
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}


def land_pages(pages: DataFrame, location: str) -> None:
    """Append fetched pages to the landing zone, partitioned by series."""
    pages.hint("rebalance", *SERIES_KEYS).write.partitionBy(*SERIES_KEYS).parquet(
        location, mode="append"
    )


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read pages from the landing zone. Filters on the series keys use partition pruning."""
    return _fill_null_series(spark.read.schema(PAGE_SCHEMA).parquet(location))


def write_feature_export(
    rows: DataFrame, location: str, *, keep_other_series: bool = False
) -> None:
    """Write features as CSV, overwriting either the whole export or only the series in ``rows``.

    A long series is written by several tasks. Both rows and file names are in time order.
    """
    (
        require_columns(rows, EXPORT_COLUMNS)
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
        .selectExpr(
            *SERIES_KEYS,
            *(c if c.islower() else f"{c.lower()} AS {c}" for c in EXPORT_HEADER),
        )
        .write.partitionBy(*SERIES_KEYS)
        .options(**_CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic" if keep_other_series else "static")
        .csv(f"{location}/{FEATURE_EXPORT}", mode="overwrite")
    )


def read_feature_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the feature export, failing on a header mismatch or malformed record."""
    df = (
        spark.read.schema(
            f"iso timestamp, {FEATURE_FIELDS}, symbol string, interval_name string"
        )
        .options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .csv(f"{location}/{FEATURE_EXPORT}")
    )
    return _fill_null_series(df).select(*SERIES_KEYS, *EXPORT_COLUMNS)


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw lines from untrusted, series-partitioned CSV files for ``operators.imports``.

    ``file_id`` increases with file modification time. ``line_no`` is 1 for the header and increases
    through the file, with gaps at input split boundaries.
    """
    mtime_expr = "unix_seconds(_metadata.file_modification_time)"
    row_number_expr = (
        "row_number() OVER (PARTITION BY file_id, split_start ORDER BY read_no)"
    )
    lines = spark.read.schema("value string, symbol string, interval_name string").text(
        location
    )
    lines_with_metadata = lines.selectExpr(
        *SERIES_KEYS,
        "value AS line",
        f"shiftleft({mtime_expr}, 31) + pmod(xxhash64(_metadata.file_path), {2**31}) AS file_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_no",
    )
    return _fill_null_series(lines_with_metadata).selectExpr(
        "file_id", f"split_start + {row_number_expr} AS line_no", *SERIES_KEYS, "line"
    )


def write_result(rows: DataFrame, location: str, name: str, *order: str) -> None:
    """Overwrite the CSV result ``name`` with ``rows``, sorted by the ``order`` columns."""
    rows.orderBy(*order).write.options(**_CSV_OPTIONS).csv(
        f"{location}/{name}", mode="overwrite"
    )


def write_table(rows: DataFrame, location: str, name: str) -> DataFrame:
    """Append ``rows`` to the Parquet table ``name`` and read back the new partition.

    Earlier runs are preserved. The ``written`` partition column identifies runs and sorts by time.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{location}/{name}/written={run_id}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fill_null_series(rows: DataFrame) -> DataFrame:
    """Restore empty series keys. They are never NULL, but Spark reads empty partition values so."""
    return rows.fillna("", subset=list(SERIES_KEYS))
