import random
from itertools import combinations

import pytest
import xxhash

from tests.builders import table
from tests.comparing import run_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from wickcast.llm.byte_index import find_near_duplicate_edges
from wickcast.llm.components import connected_components
from wickcast.llm.queries import near_copies
from wickcast.llm.simhash import deduplicate_by_component, find_near_duplicates


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_brute_force_comparison(spark, data_dir):
    rows = run_sql(data_dir, "SELECT doc_id, text FROM documents").to_pylist()
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = reference_connected_components(fingerprints, edges)
    expected = [
        (n, f"{fingerprints[n]:016x}", components[n], n == components[n])
        for n in fingerprints
    ]
    assert to_sorted_tuples(near_copies(spark, data_dir).collect()) == to_sorted_tuples(
        expected
    )


def make_borderline_fingerprints(size, max_distance):
    """Generate fingerprints, each `max_distance` or `max_distance + 1` bits from an earlier one."""
    rng, nodes = random.Random(0), [2**63]
    while len(nodes) < size:
        byte_positions = rng.sample(
            range(8), rng.choice([max_distance, max_distance + 1])
        )
        flip_mask = sum(1 << 8 * pos + rng.randrange(8) for pos in byte_positions)
        nodes.append(rng.choice(nodes) ^ flip_mask)
    return {node - 2**63 for node in nodes}


def assert_components_match_brute_force(spark, nodes, max_distance, **index_options):
    actual_edges = find_near_duplicate_edges(
        table(spark, "node long", zip(nodes)), max_distance, **index_options
    ).collect()
    expected_edges = [
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        nodes, actual_edges
    ) == reference_connected_components(nodes, expected_edges)


@pytest.mark.parametrize(
    ("key_bytes", "limit"), [(1, 4), (2, 4), (4, 4), (3, 7), (2, 2)]
)
def test_index_preserves_connectivity_with_sliced_posting_lists(
    spark, key_bytes, limit
):
    nodes = make_borderline_fingerprints(300, limit)
    assert_components_match_brute_force(
        spark, nodes, limit, slice_length=16, key_bytes=key_bytes
    )


@pytest.mark.parametrize(
    ("size", "limit", "crowd_length"),
    [(4_200, 4, 1), (600, 4, 30), (300, 5, 1), (300, 1, 1)],
)
def test_index_preserves_connectivity_with_oversized_posting_lists(
    spark, size, limit, crowd_length
):
    nodes = make_borderline_fingerprints(size, limit)
    assert_components_match_brute_force(
        spark, nodes, limit, slice_length=1, crowd_length=crowd_length
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((300, n) for n in range(100, 300))]
    edges += [rng.sample(range(400, 600), 2) for _ in range(120)]
    edges_df = table(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = reference_connected_components(range(600), edges)
    actual = dict(connected_components(edges_df).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(20_000, 0)
    canonical_rows = [
        (1, None),
        (3, "A b"),
        (3, "É b"),
        (4, "é b"),
        (None, generate_text(30, 1)),
        (6, long_text),
    ]
    duplicate_rows = [
        (2, " \n"),
        (3, "A b"),
        (None, "a\t\tB "),
        (7, long_text + " end"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, canonical_rows + duplicate_rows)
    )
    components_df = find_near_duplicates(docs)
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}", component)
        for (doc_id, text), component in zip(
            canonical_rows + duplicate_rows, [1, 3, 3, 4, None, 6, 1, 3, 3, 6]
        )
    ]
    actual = components_df.select("doc_id", "fingerprint", "component_id").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    deduplicated = deduplicate_by_component(docs, components_df).collect()
    assert to_sorted_tuples(row[:2] for row in deduplicated) == to_sorted_tuples(
        canonical_rows
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
