import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    to_sorted_tuples,
    generate_lines,
    with_conflicting_columns,
)
from wickcast.llm.line_chunks import line_chunks, remove_repeated_chunks


def collect_line_chunks(spark, texts, *chunk_args):
    docs = make_documents_df(spark, enumerate(texts)).orderBy("doc_id")
    return [
        row[0] for row in docs.select(line_chunks(F.col("text"), *chunk_args)).collect()
    ]


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunking_is_lossless_and_shift_resistant(spark, min_lines):
    shared_lines = generate_lines(80, "shared")
    texts = [
        "\n".join(generate_lines(n, n) + shared_lines + generate_lines(3, -n))
        for n in range(6)
    ]
    chunks_per_doc = collect_line_chunks(spark, texts, min_lines)
    assert ["\n".join(chunks) for chunks in chunks_per_doc] == texts
    assert (
        min(chunk.count("\n") + 1 for chunks in chunks_per_doc for chunk in chunks)
        >= min_lines
    )
    common_chunks = set.intersection(*map(set, chunks_per_doc))
    assert sum(chunk.count("\n") + 1 for chunk in common_chunks) >= 80 - 6 * min_lines


def test_blank_lines_attach_to_preceding_line(spark):
    assert collect_line_chunks(spark, ["a\n\n \nb\n", "a\n\n\n", "", None]) == [
        ["a\n\n \nb\n"],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "hash_values", [2**62, 5], ids=["full hashes", "colliding hashes"]
)
def test_keeps_only_first_occurrence_of_each_chunk(spark, monkeypatch, hash_values):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: F.pmod(xxhash64(*cols), F.lit(hash_values))
    )
    rng = random.Random(0)
    blocks = ["\n".join(generate_lines(rng.randint(1, 14), n)) for n in range(50)]
    texts = ["\n".join(rng.choices(blocks, k=rng.randint(1, 4))) for _ in range(60)]

    seen, expected = set(), []
    for text, chunks in zip(texts, collect_line_chunks(spark, texts)):
        new_chunks = [chunk for chunk in dict.fromkeys(chunks) if chunk not in seen]
        seen.update(new_chunks)
        expected.append(
            ("\n".join(new_chunks) if chunks else text, len(chunks) - len(new_chunks))
        )
    cleaned_df = remove_repeated_chunks(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert [(row.text, row.removed_chunks) for row in cleaned_df.collect()] == expected
    assert sum(removed for _, removed in expected) > 30


def test_short_duplicate_blocks_between_distinct_lines_are_mostly_retained(spark):
    lengths = (2, 3, 4, 5, 6, 10, 30)
    texts = []
    blocks = {}
    for length in lengths * 100:
        block = blocks[len(texts) + 1] = generate_lines(length, f"block {len(texts)}")
        for n in (len(texts), len(texts) + 1):
            texts.append(
                generate_lines(5, f"before {n}")
                + block
                + generate_lines(5, f"after {n}")
            )
    removed_counts = dict.fromkeys(lengths, 0)
    for row in remove_repeated_chunks(
        make_documents_df(spark, enumerate(map("\n".join, texts)))
    ).collect():
        removed_lines = set(texts[row.doc_id]) - set(row.text.split("\n"))
        assert removed_lines <= set(blocks.get(row.doc_id, ()))
        if removed_lines:
            removed_counts[len(blocks[row.doc_id])] += len(removed_lines)
    removal_rate = {
        length: count / (100 * length) for length, count in removed_counts.items()
    }
    assert (
        removal_rate[2]
        < removal_rate[5]
        < 0.5
        < removal_rate[10]
        < 0.8
        < removal_rate[30]
    )


def test_edge_cases_and_conflicting_columns(spark):
    two_lines = "one\ntwo"
    long_text = "\n".join(generate_lines(5_000, 0))
    unchanged = [(1, two_lines), (1, two_lines), (1, "a\nb"), (2, None), (3, "")]
    unchanged += [(4, "one"), (5, "one"), (6, long_text)]
    duplicates = [(None, two_lines), (7, two_lines), (8, long_text)]
    docs = with_conflicting_columns(make_documents_df(spark, unchanged + duplicates))
    cleaned = remove_repeated_chunks(
        docs.withColumn("removed_chunks", F.lit("old"))
    ).collect()
    expected = unchanged + [(doc_id, "") for doc_id, _ in duplicates]
    assert to_sorted_tuples(row[:2] for row in cleaned) == to_sorted_tuples(expected)
    assert sum(row.removed_chunks > 0 for row in cleaned) == 3
    assert_conflicting_columns_preserved(cleaned)


def test_empty_input(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()
