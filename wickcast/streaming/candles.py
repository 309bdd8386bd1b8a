"""Streaming jobs that maintain the candle, feature, label and momentum tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickcast.functions.calls import class_name
from wickcast.functions.times import epoch_to_timestamp, floor_to_grid
from wickcast.operators import klines
from wickcast.operators.candles import roll_up
from wickcast.operators.cleaning import (
    keep_top_n,
    keep_latest,
    listed,
    filter_valid_candles,
    with_step,
)
from wickcast.plans.feature_job import quarantine_faults, quarantine_table
from wickcast.plans.refresh import FeatureTable, LabelTable
from wickcast.schema import (
    CANDLE_SCHEMA,
    KEY_COLUMNS,
    PAGE_SCHEMA,
    RAW_VALUE_COLUMNS,
    SERIES_KEYS,
)
from wickcast.session import run_concurrently, materialize
from wickcast.settings import HORIZON, STANDARD_STEPS, WINDOW, Steps
from wickcast.sources.keyed_table import KeyedTable
from wickcast.streaming.job import StreamJob


class PageIngest(StreamJob):
    """Ingests closed candles from landed pages, quarantining bad records instead of failing."""

    schema = PAGE_SCHEMA

    def __init__(
        self, spark: SparkSession, location: str, steps: Steps = STANDARD_STEPS
    ) -> None:
        super().__init__(spark, location)
        self.steps = steps
        self.candles = KeyedTable(
            spark, f"{location}/candles", version=klines.ENTRY_ORDER
        )
        self.faults = quarantine_table(spark, location)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        entries = materialize(klines.landed_entries(batch))
        closed_candles = klines.closed_when_fetched(
            klines.candles_of(entries), self.steps
        )
        latest_candles = keep_latest(
            closed_candles.drop("fetched_at"), *klines.ENTRY_ORDER
        )
        writes = [
            lambda: quarantine_faults(entries, self.location),
            lambda: self.candles.upsert(latest_candles),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self.candles.read().select(
            *KEY_COLUMNS, "page_id", "iso", *RAW_VALUE_COLUMNS
        )


class LiveResample(StreamJob):
    """Resamples candles to a longer interval, recomputing a bucket when any of its bars changes."""

    schema = CANDLE_SCHEMA

    def __init__(
        self, spark: SparkSession, location: str, step: int = STANDARD_STEPS["4h"]
    ) -> None:
        super().__init__(spark, location)
        self.step = step
        self.bars = KeyedTable(spark, f"{location}/bars", version=["arrival_id"])
        self.buckets = KeyedTable(spark, f"{location}/buckets")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_candles = filter_valid_candles(batch).select(
            *KEY_COLUMNS, "arrival_id", *RAW_VALUE_COLUMNS
        )
        updates = materialize(keep_latest(valid_candles, "arrival_id"))
        self.bars.upsert(updates)

        bucket_expr = f"{floor_to_grid('ts', self.step)} AS bucket_start"
        changed_buckets = updates.selectExpr(*SERIES_KEYS, bucket_expr).distinct()
        # A bucket may span multiple table periods.
        period = self.bars.manifest().period_seconds
        bucket_end = f"bucket_start + {self.step - 1}"
        periods_expr = f"explode(sequence({floor_to_grid('bucket_start', period)}, {bucket_end}, {period}L))"
        periods = changed_buckets.selectExpr("*", f"{periods_expr} AS period_ts")
        range_starts = periods.selectExpr(
            *SERIES_KEYS, "greatest(period_ts, bucket_start) AS ts"
        )
        candidate_bars = self.bars.read_near(range_starts, self.step)
        bucket_bars = candidate_bars.selectExpr("*", bucket_expr).join(
            changed_buckets, [*SERIES_KEYS, "bucket_start"], "left_semi"
        )
        self.buckets.upsert(roll_up(bucket_bars, self.step))

    def read(self) -> DataFrame:
        return self.buckets.read()


class LiveFeatures(StreamJob):
    """Maintains the feature table, recomputing all rows affected by late or revised candles."""

    schema = CANDLE_SCHEMA

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.features = FeatureTable(spark, f"{location}/features")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.features.refresh(batch)

    def read(self) -> DataFrame:
        return self.features.read()


class LiveLabels(StreamJob):
    """Labels each bar once its horizon candle arrives, and relabels when candles are revised."""

    schema = CANDLE_SCHEMA

    def __init__(
        self, spark: SparkSession, location: str, steps: Steps = STANDARD_STEPS
    ) -> None:
        super().__init__(spark, location)
        self.labels = LabelTable(spark, f"{location}/labels", steps)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.labels.refresh(batch)

    def read(self) -> DataFrame:
        return self.labels.read()


class LiveMomentum(StreamJob):
    """Maintains the baseline prediction per series, with only the latest 16 closed bars as state.

    Bars are never retracted, so a bar evicted from the window cannot re-enter it.
    """

    schema = CANDLE_SCHEMA
    _BAR = ("ts", "arrival_id", "open", "close")

    def __init__(
        self, spark: SparkSession, location: str, steps: Steps = STANDARD_STEPS
    ) -> None:
        super().__init__(spark, location)
        self.steps = steps
        self.calls = KeyedTable(spark, f"{location}/calls", keys=SERIES_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_candles = listed(filter_valid_candles(stream), self.steps)
        return valid_candles.filter("unix_seconds(received_at) >= ts + step").select(
            *SERIES_KEYS, *self._BAR
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.calls.exists():
            batch = materialize(batch)
            series = batch.select(*SERIES_KEYS).distinct()
            previous_state = self.calls.read_near(batch).join(
                series, list(SERIES_KEYS), "left_semi"
            )
            batch = batch.unionByName(
                previous_state.selectExpr(*SERIES_KEYS, "inline(bars)")
            )
        windows = (
            keep_top_n(keep_latest(batch, "arrival_id"), WINDOW, ["ts"], SERIES_KEYS)
            .groupBy(*SERIES_KEYS)
            .agg(F.sort_array(F.collect_list(F.struct(*self._BAR))).alias("bars"))
            .selectExpr("*", "bars[0] AS oldest", f"get(bars, {WINDOW - 1}) AS newest")
        )
        window_return = "try_divide(newest.close - oldest.open, oldest.open)"
        predictions = with_step(windows, self.steps).selectExpr(
            *SERIES_KEYS,
            "newest.ts",
            f"{epoch_to_timestamp(f'newest.ts + {HORIZON} * step')} AS forecast_end",
            f"{window_return} AS window_return",
            f"{class_name(f'int({window_return} > 0)')} AS prediction",
            "bars",
        )
        self.calls.upsert(predictions)

    def read(self) -> DataFrame:
        return self.calls.read().filter("ts IS NOT NULL").drop("bars")
