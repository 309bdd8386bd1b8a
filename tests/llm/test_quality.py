import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import run_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    to_sorted_tuples,
    generate_words,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from wickcast.llm import quality
from wickcast.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted_directly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "#\t", "\n", "\r\n", "é😀 ", "\x0b", "x y "]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 5,
        "a " * 6,
        "a " * 30_000,
        generate_text(30_000, 1) * 2,
    ]
    texts += [
        f"p q r s t {generate_text(filler_length, 2)} p q r s t"
        for filler_length in (39, 40)
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert metrics_df.select(*METRIC_COLUMNS).collect() == list(
        map(counted_directly, texts)
    )


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    def generate_code_text(seed):
        return " ".join(f"{word}|" for word in generate_words(60, seed))

    def generate_long_word_text(seed):
        return " ".join(word * 3 for word in generate_words(60, seed))

    rows = [(n, generate_text(60, n), "xa", "books") for n in range(100)]
    rows += [(n, generate_code_text(n), "xc", "code") for n in range(100, 160)]
    rows += [(n, generate_long_word_text(n), "xb", None) for n in range(160, 220)]
    rows += [
        (-1, generate_code_text(-1), "xa", "books"),
        (-2, generate_long_word_text(-2), "xa", "books"),
        (-3, generate_text(60, -3).upper(), "xa", "books"),
        (-4, generate_long_word_text(-4), "xb", "rare"),
        (-5, generate_text(60, -5), "xb", "rare"),
    ]
    rejected_rows = (
        quality.evaluate_quality(make_documents_df(spark, rows))
        .where("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.broken_rules for row in rejected_rows} == {
        -1: ["symbols"],
        -2: ["word_length"],
        -3: ["capitals"],
        -5: ["word_length"],
    }


def test_merged_sketches_approximate_overall_quartiles(spark):
    lengths = np.random.default_rng(0).integers(1, 400, 301)
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, enumerate("x" * n for n in lengths))
    )
    sketches = [
        quality.build_quantile_sketch(metrics_df.where(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    quartiles_df = quality.quartiles(sketches[0].union(sketches[1]), ["rule"])
    actual = quartiles_df.where("rule = 'word_length'").first().quartiles
    expected = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert tuple(actual) == pytest.approx((301, *expected), rel=0.01)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    passing_rows = [
        (1, generate_text(40, 1)),
        (1, generate_text(40, 1)),
        (None, generate_text(40, 2)),
        (2, generate_text(40, 3), "xa"),
    ]
    failing_rows = [(1, "too short"), (None, None), (3, "", None, "web")]
    docs = with_conflicting_columns(
        make_documents_df(spark, passing_rows + failing_rows)
    )
    quality_df = quality.evaluate_quality(docs)
    actual = quality.filter_passing_documents(docs, quality_df).collect()
    assert quality_df.count() == 7
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        row[:2] for row in passing_rows
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_quality_results_agree_with_labels(spark, data_dir):
    labels = run_sql(data_dir, "SELECT doc_id, quality FROM labels").to_pandas()
    results = quality_verdicts(spark, data_dir).toPandas().merge(labels)
    assert results[(results.quality == 1) & ~results.base_failed].kept.mean() > 0.99
    assert results[results.quality == 0].kept.mean() < 0.05
