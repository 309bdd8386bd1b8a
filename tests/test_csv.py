"""CSV export and import. The damaged lines here are made up for the tests."""

from tests.builders import (
    START_EPOCH_SECONDS,
    INTERVAL_SECONDS,
    candles,
    table,
    make_mean_reverting_candles,
)
from tests.comparing import assert_same_rows
from wickcast.operators import imports
from wickcast.operators.cleaning import IS_COMPLETE
from wickcast.operators.features import compute_features
from wickcast.schema import EXPORT_HEADER
from wickcast.session import materialize
from wickcast.sources.files import (
    write_feature_export,
    read_feature_export,
    write_result,
)

CSV_HEADER = ",".join(EXPORT_HEADER)
LINES_SCHEMA = (
    "file_id bigint, line_no bigint, symbol string, interval_name string, line string"
)


def line(iso="2024-01-01 00:00:00", names=EXPORT_HEADER, **cells):
    return ",".join({"iso": iso, **cells}.get(name, "1") for name in names)


def files(spark, *contents):
    rows = [
        (file_id, line_no, "AAA", "15m", text)
        for file_id, lines in enumerate(contents)
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    return table(spark, LINES_SCHEMA, rows)


def test_export_is_sorted_lossless_and_respects_overwrite_scope(spark, tmp_path):
    candles_df = candles(
        spark,
        make_mean_reverting_candles(400, "long")
        + make_mean_reverting_candles(110, "short", seed=1),
    )
    features_df = materialize(
        compute_features(candles_df).filter(IS_COMPLETE).repartition(4)
    )
    (tmp_path / "notes.txt").write_text("not part of the export")
    write_feature_export(features_df, str(tmp_path))
    assert_same_rows(
        read_feature_export(spark, str(tmp_path)), features_df.drop("ts"), tolerance=0
    )

    file_contents = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("*/*=long/*/*.csv"))
    ]
    assert {lines[0] for lines in file_contents} == {CSV_HEADER}
    csv_rows = [text.split(",") for lines in file_contents for text in lines[1:]]
    assert [row[0] for row in csv_rows] == sorted(row[0] for row in csv_rows)
    assert (csv_rows[0][0], csv_rows[0][6]) == ("2024-01-02 00:30:00+00:00", "3")

    latest_df = features_df.filter(
        f"ts = {START_EPOCH_SECONDS + 399 * INTERVAL_SECONDS}"
    )
    write_feature_export(latest_df, str(tmp_path), keep_other_series=True)
    counts_df = read_feature_export(spark, str(tmp_path)).groupBy("symbol").count()
    assert dict(counts_df.collect()) == {"long": 1, "short": 12}
    write_feature_export(latest_df, str(tmp_path))
    assert read_feature_export(spark, str(tmp_path)).count() == 1
    assert (tmp_path / "notes.txt").exists()


def test_write_result_sorts_and_overwrites_previous_output(spark, tmp_path):
    for count in (9, 3):
        write_result(spark.range(count).repartition(3), str(tmp_path), "ranking", "id")
    assert [path.read_text() for path in tmp_path.glob("ranking/*.csv")] == [
        "id\n0\n1\n2\n"
    ]


def test_header_check(spark):
    reordered_header = " , ".join(reversed(EXPORT_HEADER)).upper() + ",,Note,note,Extra"
    lines_df = files(
        spark,
        [reordered_header, "", "x"],
        [CSV_HEADER.replace("RSI", "ma7")],
        [None, line()],
    )
    actual = sorted(map(tuple, imports.check_headers(lines_df).collect()))
    assert actual == [
        (0, "", "", "extra,note", True, 2),
        (1, "rsi", "ma7", "", False, 0),
        (2, ",".join(sorted(CSV_HEADER.lower().split(","))), "", "", False, 1),
    ]


def test_import_parses_utc_offsets_and_rejects_invalid_timestamps(spark):
    valid = {" 2024-01-01 05:30:01+05:30 ": 1, "2023-12-31 23:30:02-00:30": 2}
    valid |= {"2024-03-10 02:30:00": 69 * 86_400 + 9_000}
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00+05:75",
    ]
    csv_lines = [
        CSV_HEADER,
        *map(line, [*valid, *invalid]),
        CSV_HEADER,
        line() + ",1",
        "",
    ]
    validated_df = imports.validate_lines(files(spark, csv_lines, ["iso,open", line()]))

    assert sorted(
        row.ts - START_EPOCH_SECONDS
        for row in imports.parse_accepted_lines(validated_df).collect()
    ) == [*valid.values()]
    reason_counts_df = (
        imports.get_rejected_lines(validated_df).groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "bad_time": len(invalid) + 1,
        "wrong_cell_count": 2,
        "bad_header": 2,
    }


def test_import_matches_columns_by_name_and_deduplicates_to_latest_line(spark):
    names = ["note", *reversed(EXPORT_HEADER)]
    cells = {
        "open": " -1.5e2 ",
        "high": "inf",
        "low": "nan",
        "close": "1.2.3",
        "volume": "1e999",
    }
    cells |= {
        "trades": "12.0",
        "up_candle": "0.5",
        "MA7": ".5",
        "MA25": "",
        "MA99": "5%",
    }
    later_file = [",".join(names), line(names=names), line(names=names, **cells)]
    lines_df = files(spark, [CSV_HEADER, line(), line(), line()], later_file)
    (row,) = (
        imports.parse_accepted_lines(imports.validate_lines(lines_df))
        .select(*cells)
        .collect()
    )
    assert tuple(row) == (-150, None, None, None, None, 12, None, 0.5, None, None)
