"""Compare each query's output with its reference SQL."""

from pathlib import Path

import duckdb
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.stated_queries import REFERENCE_SQL_BY_QUERY
from wickcast.queries import features, samples, scores


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query])
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.fixture(scope="module")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Copy the tables, injecting NULLs and names that are edge cases for paths and databases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    edge_case_symbols = [
        "A",
        "A ",
        "a",
        "007",
        "x/y=%2F",
        "",
        "đồng",
        "far too long for the database",
    ]
    null_moduli = {"close": 97, "trades": 211, "y_true": 53, "body": 31, "value": 41}
    for source in Path(data_dir).glob("*.parquet"):
        relation = duckdb.read_parquet(str(source))
        replacements = [
            f"if(hash(t) % {modulus} = 0, NULL, {name}) AS {name}"
            for name, modulus in null_moduli.items()
            if name in relation.columns
        ]
        if "symbol" in relation.columns:
            symbol_counts = (
                relation.aggregate("symbol, count(*) AS n")
                .order("n DESC, symbol")
                .fetchall()
            )
            symbol_mapping = dict(
                zip(
                    (symbol for symbol, _ in symbol_counts if symbol), edge_case_symbols
                )
            )
            replacements.append(
                f"coalesce((MAP {symbol_mapping})[symbol], symbol) AS symbol"
            )
            replacements.append("replace(interval_name, '1m', '1M') AS interval_name")
        columns = f"* REPLACE ({', '.join(replacements)})" if replacements else "*"
        relation.query("t", f"SELECT {columns} FROM t").write_parquet(
            str(output_dir / source.name)
        )
    return str(output_dir)
