"""Tests for streaming jobs with out-of-order, duplicate and revised records across restarts."""

from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    START_EPOCH_SECONDS,
    INTERVAL_SECONDS,
    make_candle,
    candles,
    to_api_kline,
    make_page,
    make_synthetic_samples,
    table,
    make_mean_reverting_candles,
)
from tests.comparing import assert_same_rows
from wickcast.operators.cleaning import filter_valid_candles
from wickcast.operators.features import compute_features
from wickcast.settings import DAY
from wickcast.streaming.candles import (
    LiveFeatures,
    LiveLabels,
    LiveMomentum,
    LiveResample,
    PageIngest,
)
from wickcast.streaming.store import LiveStore


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the landing directory and run a new job instance until it catches up."""

    def run_job(job_cls, rows, *args):
        job = job_cls(spark, str(tmp_path), *args)
        landing_dir = f"{tmp_path}/landing"
        if rows:
            table(spark, job.schema, rows).coalesce(1).write.parquet(
                landing_dir, mode="append"
            )
        job.start(landing_dir).awaitTermination()
        return job.read()

    return run_job


def test_features_handle_late_data_gaps_and_batch_failure(spark, deliver):
    class FailingLiveFeatures(LiveFeatures):
        def apply(self, batch, batch_id):
            self.features.rows.upsert = lambda df: 1 / 0
            super().apply(batch, batch_id)

    # Insert a 100-day gap after every 40 bars so that windows span several partitions.
    bars = [
        {**bar, "ts": bar["ts"] + i // 40 * 100 * DAY}
        for i, bar in enumerate(make_mean_reverting_candles(260))
    ]
    revised_bar = {**bars[170], "arrival_id": 900, "close": 150.0}
    invalid_bar = {**bars[171], "arrival_id": 901, "close": float("nan")}
    late_bars = [*bars[:5], bars[170], make_candle(0, 7, "NEW", arrival_id=902)]

    deliver(LiveFeatures, bars[5:200])
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        deliver(FailingLiveFeatures, [*bars[200:], revised_bar, invalid_bar])
    for new_bars, all_bars in (
        ([], [*bars[5:], revised_bar]),
        (late_bars, [*bars, revised_bar, *late_bars]),
    ):
        expected = compute_features(
            filter_valid_candles(candles(spark, all_bars)), version=["arrival_id"]
        )
        assert_same_rows(deliver(LiveFeatures, new_bars), expected)


def test_redelivered_page_does_not_duplicate_candles_or_faults(
    spark, deliver, tmp_path
):
    newer_page = make_page(2, [to_api_kline(make_candle(0, 102)), []])
    deliver(PageIngest, [newer_page])
    actual = deliver(
        PageIngest,
        [
            make_page(1, [to_api_kline(make_candle(0, 101))]),
            newer_page,
            make_page(3, "["),
        ],
    )
    assert [(row.page_id, row.close) for row in actual.collect()] == [(2, 102)]
    faults_df = PageIngest(spark, str(tmp_path)).faults.read()
    assert sorted(row.reason for row in faults_df.collect()) == [
        "bad_body",
        "short_entry",
    ]


def test_labels_are_emitted_updated_and_retracted(deliver):
    def ingest_and_get_labels(rows):
        label_rows = deliver(LiveLabels, rows).collect()
        return {
            (row.ts - START_EPOCH_SECONDS) // INTERVAL_SECONDS: row.target_up_4h
            for row in label_rows
        }

    bars = [make_candle(i, 100 + i) for i in range(19)]
    assert ingest_and_get_labels(bars[:9] + bars[10:]) == {}
    assert ingest_and_get_labels([bars[9], make_candle(18, 50, arrival_id=99)]) == {
        0: 1,
        1: 1,
        2: 0,
    }
    misaligned_bar = make_candle(0, 100, ts=START_EPOCH_SECONDS + 1, arrival_id=100)
    assert ingest_and_get_labels([misaligned_bar, bars[18]]) == {1: 1, 2: 0}


def test_resample_recomputes_bucket_high_after_revision(deliver):
    spike = make_candle(1, 500)
    correction = make_candle(1, 102, arrival_id=9)
    assert deliver(LiveResample, [spike, make_candle(2, 103)]).first().high == 500
    (bucket,) = deliver(
        LiveResample, [correction, spike, make_candle(0, 101)]
    ).collect()
    assert bucket[2:] == (START_EPOCH_SECONDS, 100, 103, 100, 103, 30, 9, 3)


def test_momentum_requires_sixteen_closed_bars(deliver):
    bars = [make_candle(i, 101 + i) for i in range(17)]
    unclosed_bar = {**bars[16], "received_at": bars[16]["received_at"] - 1}
    assert deliver(LiveMomentum, [*bars[1:16], unclosed_bar]).isEmpty()
    assert deliver(LiveMomentum, bars[:1]).first()[-2:] == (0.16, "UP")
    assert deliver(LiveMomentum, [make_candle(0, 1, arrival_id=99)]).first()[-2:] == (
        None,
        None,
    )


def make_feature_changes(*changes):
    """Build feature rows from ``(row_index, change_id, rsi)`` tuples."""
    rows = make_synthetic_samples(3).to_pylist()
    return [
        {**rows[row_index], "change_id": change_id, "rsi": rsi}
        for row_index, change_id, rsi in changes
    ]


def test_store_ignores_stale_changes(deliver):
    deliver(LiveStore, make_feature_changes((0, 5, 50.0), (1, 1, 10.0)))
    actual = deliver(
        LiveStore,
        make_feature_changes((0, 4, 40.0), (1, 2, float("inf")), (1, 1, 10.0)),
    )
    assert [(row.change_id, row.rsi) for row in actual.orderBy("ts").collect()] == [
        (5, 50),
        (2, None),
    ]
