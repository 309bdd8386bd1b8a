"""Test how many rows a live feed micro-batch shuffles for change detection."""

from tests.builders import candles, make_mean_reverting_candles
from wickcast.streaming.candles import LiveFeatures


def test_change_detection_compares_only_rows_that_may_already_exist(
    spark, tmp_path, monkeypatch
):
    def spy_changes(manifest, batch):
        compared_counts.append(batch.count())
        return original_changes(manifest, batch)

    job = LiveFeatures(spark, str(tmp_path))
    bars = make_mean_reverting_candles(500)
    compared_counts = []
    original_changes = job.features.rows._changes
    monkeypatch.setattr(job.features.rows, "_changes", spy_changes)
    revised_bar = {**bars[190], "arrival_id": 900, "close": 150.0}
    for batch_id, batch_rows in enumerate((bars[:200], [revised_bar, *bars[200:]])):
        job.apply(candles(spark, batch_rows), batch_id)
    assert compared_counts == [0, 10]
    assert job.read().count() == len(bars)
