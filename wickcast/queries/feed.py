"""Queries over collector output: landed kline pages and the raw candle feed."""

from pyspark.sql import DataFrame, SparkSession

from wickcast.operators import candles, klines
from wickcast.operators.cleaning import keep_latest, filter_valid_candles
from wickcast.plans.feature_job import quarantine_faults
from wickcast.queries import AS_OF
from wickcast.schema import KEY_COLUMNS, RAW_VALUE_COLUMNS
from wickcast.session import with_logged_metrics, output_path
from wickcast.sources.files import land_pages, read_pages
from wickcast.sources.tables import read_steps, read_table


def kline_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid kline entries into typed candles and log skipped page and entry counts."""
    pages = klines.distinct_pages(read_table(spark, data_dir, "kline_pages"))
    message = "left out %d pages and %d entries"
    entries = with_logged_metrics(
        klines.parse_entries(pages), message, *klines.fault_counts()
    )
    return klines.candles_of(entries).drop("fetched_at")


def kline_closed_range(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, output: str | None = None
) -> DataFrame:
    """Write pages partitioned by series, then read back the last two years of closed candles."""
    landing_path = output_path(spark, output, "pages")
    land_pages(read_table(spark, data_dir, "kline_pages"), landing_path)
    decoded = klines.candles_of(klines.parse_entries(read_pages(spark, landing_path)))
    closed = klines.in_closed_range(decoded, read_steps(spark, data_dir), as_of)
    return keep_latest(closed, *klines.ENTRY_ORDER).select(
        *KEY_COLUMNS, "iso", *RAW_VALUE_COLUMNS
    )


def kline_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Quarantine and return failed fetches, unparseable pages and bad entries, with reasons."""
    entries = klines.landed_entries(read_table(spark, data_dir, "kline_pages"))
    quarantined = quarantine_faults(
        entries, output_path(spark, output, "faults"), strict=strict
    )
    return quarantined.drop("raw_text", "fetched_at")


def fetch_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's resume offset for each series after a stop or a failed request."""
    pages = read_table(spark, data_dir, "kline_pages")
    return klines.resume_points(pages, read_steps(spark, data_dir))


def backfill_requests(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Return the page requests needed to backfill gaps in the last two years of each series."""
    pages = read_table(spark, data_dir, "kline_pages")
    return klines.missing_pages(pages, read_steps(spark, data_dir), as_of)


def candle_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each candle with its version count."""
    return candles.get_latest_versions(read_table(spark, data_dir, "candles"))


def candle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with missing values, invalid prices or amounts, or misaligned timestamps."""
    feed = read_table(spark, data_dir, "candles")
    return candles.find_invalid_records(feed, read_steps(spark, data_dir))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps to backfill in each series. Gaps stretch windows and cause missing labels."""
    valid_candles = filter_valid_candles(read_table(spark, data_dir, "candles"))
    return candles.find_gaps(
        valid_candles, read_steps(spark, data_dir), version=["arrival_id"]
    )


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, late, duplicate and revised records per day to size the rerun lookback."""
    feed = read_table(spark, data_dir, "candles")
    return candles.daily_revisions(feed, read_steps(spark, data_dir))


def candle_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to every longer interval for use by lower-frequency jobs."""
    bars = keep_latest(
        filter_valid_candles(read_table(spark, data_dir, "candles")), "arrival_id"
    )
    return candles.resample(bars, read_steps(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and candle counts per interval and month from the raw feed."""
    return candles.monthly_coverage(read_table(spark, data_dir, "candles"))
