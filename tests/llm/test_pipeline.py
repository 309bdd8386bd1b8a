import re

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_lines,
    generate_text,
    with_conflicting_columns,
)
from wickcast.session import materialize


def test_each_stage_processes_previous_stage_output(spark):
    multiline_text = "\n".join(generate_lines(30, 0))
    single_line_text = generate_text(20_000, 1)
    rows = [
        (1, multiline_text, "xa", "web"),
        (1, multiline_text, "xa", "web"),
        (2, multiline_text, "xa", "web"),
        (3, single_line_text, None, "web"),
        (4, f"{single_line_text} more", "xa", "web"),
        (5, None, "xa", "web"),
        (6, "", "xa", None),
        (7, "buy now " * 40, "xa", "web"),
        (8, "\n".join([*generate_lines(30, 8), multiline_text]), "xa", "web"),
        (None, generate_text(50, 9), "xa", None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).selectExpr("*", "length(text) AS n_chars")
    )
    docs = docs.selectExpr("*", "'extra' AS removed_chunks")
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
        assert_conflicting_columns_preserved(results[-1])

    ids = [sorted(row.doc_id or 0 for row in result) for result in results]
    assert ids[:3] == [[0, 1, 1, 2, 3, 4, 8], [0, 1, 1, 3, 4, 8], [0, 1, 3, 8]]
    assert ids[3].count(0) == 2 and set(ids[3]) == set(ids[2]) and ids[4] == ids[3]
    deduplicated_row = next(row for row in results[1] if row.doc_id == 8)
    assert (
        deduplicated_row.n_chars
        == len(deduplicated_row.text)
        < 1.3 * len(multiline_text)
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in results[-1])


def test_run_returns_token_ids(spark, small_data_dir):
    result = corpus_pipeline.run(spark, small_data_dir)
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert {row["count"] for row in result.groupBy("doc_id").count().collect()} == {
        1,
        2,
    }


def test_run_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", ["quality_rules", "line_dedup", "source_mixing"])
def test_native_stages_avoid_python_udfs_and_shuffle_documents_once(
    spark, small_data_dir, name
):
    docs = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_data_dir)
        result.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert len(re.findall(r"- Exchange hashpartitioning\(xxhash64\(doc_id", plan)) == 1
