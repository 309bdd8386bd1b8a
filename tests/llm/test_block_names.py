import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from wickcast.llm.block_names import find_exact_duplicates
from wickcast.llm.queries import exact_copies
from wickcast.llm.queries_sql import EXACT_DUPLICATES


def reference_exact_duplicates(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(doc_id)
    return to_sorted_tuples(
        (
            doc_id,
            min_id,
            len(ids),
            doc_id == min_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for min_id in [min(ids - {None}, default=None)]
        for doc_id in ids
    )


@pytest.mark.parametrize(
    "hash_values", [2**62, 3], ids=["full hashes", "colliding hashes"]
)
def test_distinct_texts_are_never_grouped_as_duplicates(
    spark, monkeypatch, hash_values
):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: F.pmod(xxhash64(*cols), F.lit(hash_values))
    )
    rng = random.Random(0)
    fragments = ["abc", "abc", "é", " ", "\t\n", "\0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)]
    rows = list(enumerate(texts + ["one hot text"] * 200))
    result_df = find_exact_duplicates(make_documents_df(spark, rows), block_bytes=3)
    assert to_sorted_tuples(result_df.collect()) == reference_exact_duplicates(rows)


def test_query_matches_reference_sql(spark, small_data_dir):
    assert_same_rows(
        exact_copies(spark, small_data_dir), run_sql(small_data_dir, EXACT_DUPLICATES)
    )


def test_edge_cases_and_conflicting_columns(spark):
    long_text = generate_text(60_000, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\r\n"),
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (None, "a"),
    ]
    rows += [
        (None, "c"),
        (6, "a "),
        (7, "a "),
        (8, long_text),
        (9, long_text + "."),
        (-1, long_text),
    ]
    result_df = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), block_bytes=2**17
    )
    assert to_sorted_tuples(result_df.collect()) == reference_exact_duplicates(rows)


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
