"""Parse feature rows from legacy CSV files, whose headers and values may be malformed.

The input has one row per line: ``file_id``, ``line_no`` (1 is the header), the series keys and
``line``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.functions.numbers import named, parse_decimal, exact_int_or_null
from wickcast.functions.times import epoch_to_timestamp, parse_epoch_seconds
from wickcast.operators.cleaning import keep_latest
from wickcast.schema import (
    EXPORT_COLUMNS,
    FEATURES,
    INTEGER_FEATURES,
    KEY_COLUMNS,
    SERIES_KEYS,
)
from wickcast.session import broadcast_if_small, materialize

_REQUIRED_COLUMNS_EXPR = f"array({', '.join(map(repr, EXPORT_COLUMNS))})"
_HEADER_NAMES_EXPR = "transform(split(header, ','), cell -> lower(trim(cell)))"
_HEADER_CHECK_EXPRS = {
    "missing": f"array_except({_REQUIRED_COLUMNS_EXPR}, names)",
    "repeated": f"filter({_REQUIRED_COLUMNS_EXPR}, wanted -> size(filter(names, name -> name = wanted)) > 1)",
    "extra": f"array_remove(array_except(names, {_REQUIRED_COLUMNS_EXPR}), '')",
}
_IS_VALID_HEADER = f"sort_array(filter(names, name -> name IN {EXPORT_COLUMNS})) = sort_array({_REQUIRED_COLUMNS_EXPR})"


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing, duplicate and extra columns, and whether its header is valid."""
    check_exprs = {
        name: f"array_join(sort_array({expr}), ',')"
        for name, expr in _HEADER_CHECK_EXPRS.items()
    }
    return (
        lines.groupBy("file_id")
        .agg(
            F.expr("max(if(line_no = 1, line, '')) AS header"),
            F.expr("count_if(line_no != 1) AS data_lines"),
        )
        .selectExpr("*", f"{_HEADER_NAMES_EXPR} AS names")
        .selectExpr(
            "file_id",
            *named(check_exprs),
            f"{_IS_VALID_HEADER} AS passed",
            "data_lines",
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``ts``, its file's column indices (``places``) and any rejection ``reason``.

    If a file has an invalid header, all of its lines are rejected, including the header.
    """
    column_indices = f"transform({_REQUIRED_COLUMNS_EXPR}, wanted -> int(array_position(names, wanted)) - 1)"
    file_layouts = materialize(
        lines.filter("line_no = 1")
        .selectExpr("file_id", "line AS header")
        .selectExpr("file_id", f"{_HEADER_NAMES_EXPR} AS names")
        .selectExpr(
            "file_id",
            "size(names) AS width",
            f"if({_IS_VALID_HEADER}, {column_indices}, NULL) AS places",
        )
    )
    reason = """CASE WHEN places IS NULL THEN 'bad_header'
                     WHEN cell_count != width THEN 'wrong_cell_count'
                     WHEN ts IS NULL THEN 'bad_time' END"""
    return (
        lines.join(
            broadcast_if_small(file_layouts, row_weight=len(FEATURES)),
            "file_id",
            "left",
        )
        .filter("line_no > 1 OR places IS NULL")
        .selectExpr("*", "split(line, ',') AS cells")
        # Use a generator (stack) so the split is evaluated once, not in every downstream filter.
        .selectExpr(
            "*",
            "stack(1, size(cells), trim(get(cells, places[0]))) AS (cell_count, time_cell)",
        )
        .selectExpr("*", f"{parse_epoch_seconds('time_cell')} AS ts")
        .selectExpr(
            "file_id", "line_no", *KEY_COLUMNS, "line", "places", f"{reason} AS reason"
        )
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter("reason IS NOT NULL").select(
        "file_id", "line_no", *SERIES_KEYS, "reason", "line"
    )


def parse_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Parse the accepted lines into typed feature store rows.

    Rows are deduplicated by keeping the highest ``file_id``, then the highest ``line_no``.
    """
    numbers_expr = f"transform(texts, text -> {parse_decimal('text')})"
    feature_exprs = {
        name: (
            exact_int_or_null(f"numbers[{index}]")
            if name in INTEGER_FEATURES
            else f"numbers[{index}]"
        )
        for index, name in enumerate(FEATURES, start=1)
    }
    return (
        keep_latest(validated_lines.filter("reason IS NULL"), "file_id", "line_no")
        .selectExpr(*KEY_COLUMNS, "places", "split(line, ',') AS cells")
        .selectExpr(
            *KEY_COLUMNS,
            "stack(1, transform(places, place -> trim(cells[place]))) AS texts",
        )
        .selectExpr(*KEY_COLUMNS, f"{numbers_expr} AS numbers")
        .selectExpr(
            *KEY_COLUMNS, f"{epoch_to_timestamp('ts')} AS iso", *named(feature_exprs)
        )
    )
