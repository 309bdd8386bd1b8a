import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import table
from wickcast.functions.windows import lag, lead
from wickcast.operators.segments import split_into_segments
from wickcast.session import get_target_parallelism
from wickcast.settings import SEGMENT_ROWS

SCHEMA = "symbol string, interval_name string, ts bigint, version int"


@pytest.mark.parametrize("segment_rows", [3, 64, 10_000])
def test_window_results_are_independent_of_segment_boundaries(
    spark, set_limit, segment_rows
):
    set_limit(SEGMENT_ROWS, segment_rows)
    rng = np.random.default_rng(1)
    # Cover a bursty series with long gaps and a pre-epoch start, a single row and a regular series.
    ts_by_symbol = {
        "bursts": (rng.choice([1, 1, 1, 2, 900, 10**7], 500).cumsum() - 10**8).tolist(),
        "single": [5],
        "regular": list(range(-40, 40)),
    }
    rows = [
        (symbol, "1s", ts, n)
        for symbol in ts_by_symbol
        for ts in ts_by_symbol[symbol]
        for n in range(1 + ts % 3)
    ]
    segments_df = split_into_segments(
        table(spark, SCHEMA, rows), before=7, after=5, version=["version"]
    )
    actual = segments_df.selectExpr(
        "symbol",
        "ts",
        "version",
        "row_no",
        "series_rows",
        lag("ts", 7),
        lead("ts", 5),
        "is_own",
    ).where("is_own")

    expected = [
        (
            symbol,
            ts,
            ts % 3,
            i + 1,
            len(timestamps),
            ([None] * 7 + timestamps)[i],
            (timestamps + [None] * 5)[i + 5],
            True,
        )
        for symbol, timestamps in ts_by_symbol.items()
        for i, ts in enumerate(timestamps)
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_window_partition_size_is_bounded_under_skew(spark, set_limit):
    set_limit(SEGMENT_ROWS, 1_600)
    skewed_df = spark.range(100_000).selectExpr(
        "'HOT' AS symbol", "'1s' AS interval_name", "id AS ts"
    )
    sizes = (
        split_into_segments(skewed_df, before=98, after=16)
        .groupBy("segment")
        .count()
        .toPandas()["count"]
    )
    assert len(sizes) == 63
    assert sizes.max() <= 1_600 + 98 + 16 + 2 * 100


def test_large_input_increases_parallelism_without_splitting_medium_series(
    spark, set_limit
):
    set_limit(SEGMENT_ROWS, 1_600)
    parallelism = get_target_parallelism(spark)
    total_rows = 16 * parallelism * 1_600
    df = spark.range(total_rows).selectExpr(
        "if(id < 5000, 'MIDDLING', 'HOT') AS symbol",
        "'1s' AS interval_name",
        "id AS ts",
    )
    owned_df = (
        split_into_segments(df, before=98)
        .where("is_own")
        .selectExpr("*", "spark_partition_id() task")
    )
    agg_exprs = map(F.expr, ("count(*)", "max(segment)", "count(DISTINCT task)"))
    hot_stats, medium_stats = (
        owned_df.groupBy("symbol").agg(*agg_exprs).orderBy("symbol").collect()
    )
    assert medium_stats[1:] == (5_000, 0, 1)
    assert hot_stats[1] == total_rows - 5_000 and hot_stats[3] > parallelism


def test_duplicates_are_reduced_before_shuffle(spark, set_limit, capsys):
    set_limit(SEGMENT_ROWS, 100)
    duplicates_df = spark.range(30_000).selectExpr(
        "'HOT' AS symbol",
        "'1s' AS interval_name",
        "least(id, 9) AS ts",
        "id AS version",
    )
    segments_df = split_into_segments(duplicates_df, version=["version"])
    segments_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert sorted(row.version for row in segments_df.collect()) == [*range(9), 29_999]


def test_empty_input(spark):
    assert split_into_segments(table(spark, SCHEMA, []), before=3).count() == 0
