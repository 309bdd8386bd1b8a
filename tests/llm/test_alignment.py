"""Many chains aligned at once. The word signatures are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from wickcast.llm import chaining, passages, piles

SEARCH = passages.PassageSearchConfig()


def make_edited_copy(doc_id: int, length: int, rng: random.Random) -> dict:
    """Build a row whose text is an edited copy of its source, with an exact match in the middle."""
    vocab_size = rng.choice([3, 30, 60_000])
    edit_rate = rng.random() * 30 / length
    source = [rng.randrange(vocab_size) for _ in range(length)]

    def apply_random_edits(words: list[int]) -> list[int]:
        edits = (rng.choice([[], [61_000], [word, 61_001]]) for word in words)
        parts = (
            edit if rng.random() < edit_rate else [word]
            for word, edit in zip(words, edits)
        )
        return [word for part in parts for word in part]

    middle = length // 2
    offset = 64 * (rng.random() < 0.2)
    prefix = apply_random_edits(source[:middle])
    doc_words = (
        prefix
        + source[middle : middle + 12]
        + apply_random_edits(source[middle + 12 :])
    )
    start = offset + len(prefix)
    return {
        "doc_id": doc_id,
        "source_id": -1,
        "chain_no": 0,
        "margin": 50,
        "chains": [[[start, middle, 4, start - 10, start]]],
        "own_at": offset,
        "own": np.array(doc_words, "<u2").tobytes(),
        "source_at": 0,
        "source": np.array(source, "<u2").tobytes(),
    }


def run_alignment(rows: list[dict]) -> list[dict]:
    batches = passages._align_chains(SEARCH, iter([pa.RecordBatch.from_pylist(rows)]))
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(("count", "length"), [(300, 130), (30, 17_000)])
def test_batch_extension_is_vectorized_and_matches_per_row_results(
    count, length, monkeypatch
):
    rng = random.Random(length)
    rows = [make_edited_copy(doc_id, length, rng) for doc_id in range(count)]
    expected = [result for row in rows for result in run_alignment([row])]
    assert any(row["spans"] for row in expected) and any(
        row["unfinished"] for row in expected
    )

    scalar_calls, extend = [], chaining._extend
    monkeypatch.setattr(
        chaining, "_extend", lambda *args: scalar_calls.append(1) or extend(*args)
    )
    assert run_alignment(rows) == expected
    assert len(scalar_calls) < count


def test_sorts_hashes_that_differ_only_in_low_bits():
    random_bits = np.random.default_rng(0).integers(0, 4, (2, 1_000), np.uint64)
    hashes = random_bits[0] << 62 | random_bits[1]
    assert list(piles._argsort_hashes(hashes)) == list(
        np.argsort(hashes, kind="stable")
    )
