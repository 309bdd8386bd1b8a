"""Test short-seed bucketing and vectorized match alignment against reference implementations."""

import random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_words
from wickcast.llm import passages, piles
from wickcast.llm.chaining import (
    Match,
    ContextExhaustedError,
    TextBounds,
    align_chain,
    align_matches,
)
from wickcast.session import materialize


def test_anchors_seeds_to_first_occurrence_using_packed_rows(spark, monkeypatch):
    monkeypatch.setattr(piles, "_DEALT_AT_ONCE", 500)
    rng, first_seen = random.Random(0), {}
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(3_000)] + [7] * 3_000
    doc_ids = [-(2**63), 2**63 - 1, *range(-20, 20)]
    seeds = [
        (rng.choice(hashes), start, doc_id)
        for doc_id in doc_ids
        for start in range(200)
    ]
    for seed, start, doc_id in seeds:
        first_seen[seed] = min(first_seen.get(seed, (doc_id, start)), (doc_id, start))
    expected = [
        (n, start, *first_seen[seed])
        for seed, start, n in seeds
        if first_seen[seed][0] != n
    ]
    rng.shuffle(seeds)
    seed_dtype = piles.SEED_DTYPE

    def extract_seeds(batches):
        for batch in batches:
            records = np.rec.fromarrays(
                [column.to_numpy() for column in batch.columns], seed_dtype
            )
            yield from np.array_split(records, 9)

    def to_record_batches(bucket):
        yield pa.record_batch(
            {name: bucket[name].copy() for name in bucket.dtype.names}
        )

    seeds_df = spark.createDataFrame(
        seeds, "seed long, start int, doc_id long"
    ).repartition(2)
    packed_df = materialize(piles.build_bucketed_anchors(seeds_df, extract_seeds, 4))
    schema = "doc_id long, start int, source_id long, source_start int"
    actual = piles.map_anchor_buckets(packed_df, to_record_batches, schema, 4).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert packed_df.count() < len(expected) / 100


def test_repeated_word_text_fetches_blocks_once_instead_of_per_word(spark):
    # The degenerate texts are synthetic.
    texts = [" ".join(generate_words(30, n) + ["echo"] * 3_000) for n in range(2)]
    docs = make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    rows = passages._build_short_chains(docs, passages.PassageSearchConfig()).collect()
    assert sorted(match[0] for row in rows for match in row.matches) == list(
        range(30, 3_027)
    )
    assert len(rows) < 100


def test_vectorized_alignment_matches_sequential_alignment():
    rng, words, matches = random.Random(0), [], []
    for _ in range(300):
        text, reach, bounds = rng.choices(range(rng.choice([2, 9, 999])), k=160), 3, []
        for edit_rate in (0, rng.random() / 3):
            prefix, suffix = (
                [
                    edited
                    for word in part
                    for edited in randomly_edit_word(word, edit_rate, rng)
                ]
                for part in (
                    text[rng.randrange(81) : 80],
                    text[87 : rng.randrange(87, 161)],
                )
            )
            start = len(words)
            has_more_context = [rng.random() < 0.1 for _ in range(2)]
            words += prefix + text[80:87] + suffix
            bounds.append(
                TextBounds(start + len(prefix), start, len(words), *has_more_context)
            )
        matches.append(bounds)

    expected, exhausted_indices = [], []
    for i, (target, source) in enumerate(matches):
        chain = [Match(target.at - target.first, source.at - source.first, reach)]
        texts = (words[side.first : side.end] for side in (target, source))
        offsets = np.array([target.first, target.first, source.first, source.first, 0])
        try:
            spans = align_chain(chain, *texts, 8, 5.0, 50, *zip(target[3:], source[3:]))
            expected += [(i, tuple(offsets + span)) for span in spans]
        except ContextExhaustedError:
            exhausted_indices.append(i)

    bounds = (TextBounds(*map(np.array, zip(*column))) for column in zip(*matches))
    actual, exhausted_mask = align_matches(
        np.array(words), *bounds, np.full(300, reach), 5.0, 50
    )
    assert len(expected) > 50 and sorted(actual) == sorted(expected)
    assert (
        exhausted_indices and list(np.flatnonzero(exhausted_mask)) == exhausted_indices
    )


def randomly_edit_word(word, edit_rate, rng):
    return (
        rng.choice([[], [1_000], [word, 1_001]]) if rng.random() < edit_rate else [word]
    )


def test_bucket_count_does_not_grow_with_shuffle_partitions(spark):
    docs = make_documents_df(spark, [(1, "one short text")])
    conf_key = "spark.sql.shuffle.partitions"
    expected = piles.choose_bucket_count(docs)
    original_partitions = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 5_000)
    try:
        assert piles.choose_bucket_count(docs) == expected
    finally:
        spark.conf.set(conf_key, original_partitions)


def test_task_emits_at_most_one_packed_row_per_output_bucket():
    num_buckets, positions = 30, np.arange(100_000)
    hashes = (positions % 1_000).astype(np.uint64) * piles.HASH_BASE
    seeds = np.rec.fromarrays(
        [hashes, positions % 1_000, positions // 1_000], piles.SEED_DTYPE
    )
    bucketed = pa.Table.from_batches(piles._bucket_seeds([seeds], num_buckets))
    sorted_by_bucket = bucketed.take(
        np.argsort(bucketed["pile"].to_numpy() % num_buckets, kind="stable")
    )
    packed_anchors = pa.Table.from_batches(
        piles._anchor(num_buckets, sorted_by_bucket.to_batches())
    )
    assert len(packed_anchors) <= num_buckets
    assert (
        sum(map(len, packed_anchors["records"].to_pylist()))
        == 99_000 * piles.ANCHOR_DTYPE.itemsize
    )


def test_anchors_repeats_within_first_document_only_if_shared_with_another():
    seeds_by_task = [
        [(7, 0, 1), (7, 5, 1), (8, 1, 1), (8, 6, 1), (7, 3, 2)],
        [(7, 9, 1), (8, 8, 1)],
    ]
    batches = [
        batch
        for seeds in seeds_by_task
        for batch in piles._bucket_seeds([np.array(seeds, piles.SEED_DTYPE)], 2)
    ]
    sorted_batches = pa.Table.from_batches(batches).sort_by("pile").to_batches()
    anchors = np.concatenate(
        list(piles._iter_bucket_anchors(2, sorted_batches, within_documents=True))
    )
    assert sorted(anchors.tolist()) == [(1, 5, 1, 0), (1, 9, 1, 0), (2, 3, 1, 0)]


def test_unrelated_texts_shuffle_no_seed_rows(spark, monkeypatch):
    counts, original_anchor = [], passages._anchor
    monkeypatch.setattr(
        passages,
        "_anchor",
        lambda seeds: counts.append(seeds.count()) or original_anchor(seeds),
    )
    docs = make_documents_df(
        spark, [(n, " ".join(generate_words(500, n))) for n in range(4)]
    )
    assert passages.find_passages(docs).isEmpty()
    assert counts == [0]


def test_runs_merge_only_for_consecutive_words_on_same_diagonal():
    anchors = [
        (2, 11, 1, 1),
        (2, 10, 1, 0),
        (2, 11, 1, 1),
        (2, 12, 1, 7),
        (2, 14, 1, 9),
    ]
    (merged,) = passages._merge_runs(
        50, np.array([*anchors, (3, 15, 1, 10)], piles.ANCHOR_DTYPE)
    )
    assert [tuple(row.values()) for row in merged.to_pylist()] == [
        (2, 1, 10, 61, 0, 51, 0),
        (2, 1, 12, 62, 7, 57, 0),
        (2, 1, 14, 64, 9, 59, 0),
        (3, 1, 15, 65, 10, 60, 0),
    ]
