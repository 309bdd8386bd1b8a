import random
import time
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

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
from wickcast.llm.chaining import Match, chain_matches, edit_distance
from wickcast.llm.passages import find_passages, remove_repeated_passages
from wickcast.llm.queries import deduplicated_passages


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def find_verbatim_repeats(texts):
    """Return each document's word positions covered by 50-grams seen in an earlier document."""
    first_doc_ids = {}
    covered = {doc_id: set() for doc_id in texts}
    for doc_id, words in sorted(texts.items()):
        for pos in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
                < doc_id
            ):
                covered[doc_id].update(range(pos, pos + 50))
    return covered


def assert_sound_and_complete(rows, texts):
    repeats = find_verbatim_repeats(texts)
    assert len(rows) == len(texts) and any(repeats.values())
    for row in rows:
        words = texts[row.doc_id]
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert repeats[row.doc_id] <= removed and row.removed_words == len(removed)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        for start, end, source_start, source_end, edits, source_id in row.passages:
            source = texts[source_id][source_start:source_end]
            assert source_id < row.doc_id and end - start >= 50
            assert (
                edit_distance(words[start:end], source) <= edits <= 0.2 * (end - start)
            )


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_edit_distance(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@given(
    st.lists(st.tuples(st.integers(0, 200), st.integers(0, 19)), min_size=1, max_size=7)
)
def test_first_chain_has_highest_score_of_all_ordered_subsets(match_params):
    matches = [Match(20 * i, *params) for i, params in enumerate(match_params)]

    def score(chain):
        gaps = [
            (b.start - a.start - a.reach, b.source_start - a.source_start - a.reach)
            for a, b in pairwise(chain)
        ]
        if any(min(gap) <= 0 for gap in gaps):
            return 0
        return sum(match.reach + 8 for match in chain) - 0.1 * sum(map(sum, gaps))

    chains = list(chain_matches(matches, 8, 0.1, 1_000))
    subsets = (chain for size in range(1, 8) for chain in combinations(matches, size))
    assert score(chains[0]) == pytest.approx(max(map(score, subsets)))
    assert sorted(match for chain in chains for match in chain) == matches


def test_finds_full_edited_passage_and_ignores_short_passages(spark):
    passage = generate_words(200, "passage")
    edited = [*passage[:40], "new", *passage[41:85], "two", "more", *passage[85:120]]
    edited += passage[123:]
    edited[165] = "changed"
    parts = map(" ".join, [passage, edited, passage[:49], passage[:50]])
    rows = [
        (n, f"{generate_text(70 + n, n)} {part} {generate_text(70, 9 + n)}")
        for n, part in enumerate(parts)
    ]
    actual = find_passages(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(actual) == [
        (1, 0, 71, 270, 70, 270, 7),
        (3, 0, 73, 123, 70, 120, 0),
    ]


def test_removes_all_repeats_when_earlier_documents_contain_fragments(spark):
    rng = random.Random(0)
    pool = generate_words(600, "pool")
    fragments = [
        pool[pos : pos + 40] + generate_words(20, pos) for pos in range(0, 300, 8)
    ]

    def generate_document(seed):
        words = []
        for segment in range(4):
            start = rng.randrange(550)
            words += pool[start : start + rng.randint(30, 90)]
            words += generate_words(rng.randrange(12), f"{seed}/{segment}")
            words += ["again"] * rng.choice([0, 0, 30, 70])
        return words

    texts = dict(enumerate(fragments + [generate_document(seed) for seed in range(40)]))
    docs = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    assert_sound_and_complete(remove_repeated_passages(docs).collect(), texts)


def test_finds_edited_passage_when_earlier_documents_contain_fragments(spark):
    """Cover fragments in separate documents and in one document, in original or reverse order."""
    texts, expected = [], []
    for length, layout in product((70, 200, 600), ("apart", "in order", "reversed")):
        case_name = f"{length} {layout}"
        passage = generate_words(length, case_name)
        fragments = [
            passage[pos : pos + 35] + generate_words(40, f"{case_name} {pos}")
            for pos in range(0, length, 10)
        ]
        ordered = fragments[::-1] if layout == "reversed" else fragments
        texts += fragments if layout == "apart" else [sum(ordered, [])]
        edited = [
            "changed" if pos % 40 == 30 else word for pos, word in enumerate(passage)
        ]
        for words in (passage, edited):
            texts.append(
                generate_words(60, len(texts))
                + words
                + generate_words(60, f"{len(texts)}")
            )
        span = (60, 60 + length)
        expected.append(
            (len(texts) - 1, len(texts) - 2, *span, *span, edited.count("changed"))
        )
    actual = find_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_finds_passages_with_ten_percent_of_words_edited(spark):
    rng, texts, expected = random.Random(0), [], set()
    for i in range(40):
        passage, edited = generate_words(300, f"passage {i}"), []
        edit_positions = rng.sample(range(300), 30)
        for pos, word in enumerate(passage):
            edited += (
                rng.choice([[], ["other"], [word, "more"]])
                if pos in edit_positions
                else [word]
            )
        for words in (passage, edited):
            texts.append(
                generate_words(80, len(texts))
                + words
                + generate_words(80, f"{len(texts)}")
            )
        expected.update((len(texts) - 1, 80 + pos) for pos in range(len(edited)))
    rows = find_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    detected = {(row.doc_id, pos) for row in rows for pos in range(row.start, row.end)}
    assert {(row.doc_id, row.source_id) for row in rows} == {
        (n + 1, n) for n in range(0, 80, 2)
    }
    assert len(detected & expected) > 0.95 * len(expected) and len(
        detected - expected
    ) < 0.001 * len(expected)


def count_undetected_words(spark, pairs):
    """Count the undetected words in the copy for each (passage, edited copy) pair."""
    texts = [
        generate_words(80, f"before {n}") + words + generate_words(80, f"after {n}")
        for n, words in enumerate(words for pair in pairs for words in pair)
    ]
    undetected = [set(range(80, 80 + len(edited))) for _, edited in pairs]
    for row in find_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect():
        words = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert (
            edit_distance(words, source) <= row.edits <= len(words) / 5
            and len(words) >= 50
        )
        undetected[row.doc_id // 2] -= set(range(row.start, row.end))
    return list(map(len, undetected))


def test_fully_detects_short_heavily_edited_passages(spark):
    # The edits are synthetic.
    rng, pairs = random.Random(0), []
    for length, percent, _ in product((50, 60, 100), (10, 15, 18, 20), range(20)):
        edited, passage = generate_words(length, len(pairs)), []
        edit_positions = rng.sample(range(4, length - 4), length * percent // 100)
        for pos, word in enumerate(edited):
            passage += (
                rng.choice([[], ["other"], [word, "more"]])
                if pos in edit_positions
                else [word]
            )
        pairs.append((passage, edited))
    for length in (50, 100, 1_000):
        passage = generate_words(length, f"even {length}")
        pairs.append(
            (passage, ["other" if pos % 5 == 2 else w for pos, w in enumerate(passage)])
        )
    undetected = count_undetected_words(spark, pairs)
    assert not any(
        undetected
    ), f"{sum(undetected)} words of {sum(map(bool, undetected))} passages are left"


def test_alignment_extends_far_beyond_last_anchor(spark):
    """Only the middle is anchored to the source; all other seeds occur in an earlier document."""
    passage = generate_words(4_007, "long")
    # The edits are synthetic.
    edited = [
        w if pos % 6 < 5 or 1_000 < pos < 1_040 else "other"
        for pos, w in enumerate(passage)
    ]
    fragments = [passage[pos : pos + 5] for pos in range(0, len(passage), 6)]
    texts = [[word for fragment in fragments[::-1] for word in (*fragment, "gap")]]
    texts += [generate_words(70, 1) + passage, generate_words(89, 2) + edited]
    actual = find_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert to_sorted_tuples(actual) == [
        (2, 1, 89, 4_096, 70, 4_077, edited.count("other"))
    ]


def test_query_removes_all_repeats_and_preserves_other_text(spark, data_dir):
    rows = run_sql(data_dir, "SELECT doc_id, text FROM documents").to_pylist()
    texts = {row["doc_id"]: split_words(row["text"]) for row in rows}
    assert_sound_and_complete(deduplicated_passages(spark, data_dir).collect(), texts)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(80, 0)
    long_text = generate_text(50_000, 1)
    unchanged = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, f"{generate_text(60, 2)} " * 2),
    ]
    unchanged += [(5, long_text), (7, f"zzz {text}"), (8, "echo " * 5_000)]
    duplicates = [(6, long_text), (7, text), (9, "echo " * 4_000)]
    docs = with_conflicting_columns(make_documents_df(spark, unchanged + duplicates))
    cleaned = remove_repeated_passages(docs).collect()
    expected = unchanged + [(doc_id, "") for doc_id, _ in duplicates]
    assert to_sorted_tuples(row[:2] for row in cleaned) == to_sorted_tuples(expected)
    assert_conflicting_columns_preserved(cleaned)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_search_cleans_up_shuffle_files_and_preserves_session_config(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            name
            for name in disk_manager.getAllBlocks().mkString(" ").split()
            if "shuffle" in name
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    passages_df = find_passages(
        make_documents_df(spark, [(n, generate_text(80, 0)) for n in range(3)])
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert spark.conf.getAll == conf_before
    assert sorted(row.doc_id for row in passages_df.collect()) == [1, 2]
