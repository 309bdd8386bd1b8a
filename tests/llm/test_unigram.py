import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.builders import table
from tests.comparing import run_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wickcast.llm.double_array import DoubleArray
from wickcast.llm.queries import PIECE_MODEL, encoded_documents, load_vocabulary
from wickcast.llm.unigram import (
    BYTE_PIECE,
    Vocabulary,
    decode,
    decode_ids,
    encode_texts,
    tokenize,
)

BYTE_PIECES = [BYTE_PIECE.format(byte) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    """Build a reference SentencePiece Unigram encoder with the same pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    model = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    type_predicates = {2: model.is_unknown, 3: model.is_control, 6: model.is_byte}
    pieces = [
        encode_field(1, model.id_to_piece(piece_id).encode())
        + struct.pack("<BfB", 0x15, score, 0x18)
        + bytes(
            [
                next(
                    (
                        piece_type
                        for piece_type, predicate in type_predicates.items()
                        if predicate(piece_id)
                    ),
                    1,
                )
            ]
        )
        for piece_id, score in enumerate(vocabulary.scores)
    ]
    # Configure a Unigram model with byte fallback that preserves whitespace.
    options = encode_field(2, b"\x18\x01\x98\x02\x01") + encode_field(
        3, b"\x18\x01\x20\x00"
    )
    return SentencePieceProcessor(
        model_proto=b"".join(encode_field(1, p) for p in pieces) + options
    )


@given(st.sets(st.binary(min_size=1, max_size=3)), st.data())
def test_trie_lookup_matches_brute_force_search(keys, data):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    text = b"".join(
        data.draw(st.lists(st.sampled_from([*sorted(keys), b"\0", b"\xff"])))
    )
    starts = np.arange(len(text))
    actual = DoubleArray.build(key_to_id).matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    assert sorted(actual.T.tolist()) == sorted(
        [i, i + len(key), key_to_id[key]]
        for key in keys
        for i in starts
        if text.startswith(key, i)
    )


def test_encoding_likelihood_matches_sentencepiece(vocabulary, library, small_data_dir):
    texts = run_sql(small_data_dir, "SELECT text FROM documents")["text"].to_pylist()
    texts += ["Hello  wide   world ", "日本語の𠮷 text\t🦜\n", "=" * 100, " "]
    actual = encode_texts(pa.array(texts), vocabulary).to_pylist()
    expected = library.encode(texts)
    for actual_ids, expected_ids in zip(actual, expected):
        assert vocabulary.scores[actual_ids].sum() == pytest.approx(
            vocabulary.scores[expected_ids].sum(), 1e-5
        )
    assert library.decode(actual) == texts


def test_segmentation_is_not_greedy_and_pieces_can_span_words():
    piece_scores = {
        "▁": -1,
        "▁a": -1,
        "▁ab": -1,
        "bc": -1,
        "c": -5,
        "x▁y": -1,
        "z": -1,
        "zz": -2,
    }
    pieces = [*piece_scores, *BYTE_PIECES]
    small_vocabulary = Vocabulary.of(pieces, [*piece_scores.values(), *[0] * 256])
    actual = encode_texts(pa.array(["abc x y é", "zzz"]), small_vocabulary).to_pylist()
    assert [[pieces[piece_id] for piece_id in ids] for ids in actual] == [
        ["▁a", "bc", "▁", "x▁y", "▁", "<0xC3>", "<0xA9>"],
        ["▁", "z", "zz"],
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a<s>\n")))
def test_round_trip_preserves_arbitrary_text(vocabulary, texts):
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert decode_ids(ids, vocabulary.surfaces).cast(pa.string()).to_pylist() == texts


def test_decode_skips_control_pieces_and_replaces_invalid_utf8(
    spark, vocabulary, library
):
    hello_ids = library.encode("Hello")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids_df = table(spark, "ids array<int>", [([1, *hello_ids, None, lead_byte_id, 2],)])
    assert ids_df.select(decode(F.col("ids"), vocabulary)).first()[0] == "Hello�"


def test_round_trip_preserves_all_documents(spark, small_data_dir):
    assert {
        row.round_trip for row in encoded_documents(spark, small_data_dir).collect()
    } == {True}


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, generate_text(100_000, 0)),
        (4, "a" * 20_000),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_tokens", F.lit("old")
    )
    encoded_df = tokenize(docs, vocabulary).withColumn(
        "again", decode(F.col("token_ids"), vocabulary)
    )
    actual = encoded_df.collect()
    assert [row.again for row in actual] == [text for _, text in rows]
    assert [(row.token_ids, row.n_tokens) for row in actual[:2]] == [(None, 0), ([], 0)]
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark, vocabulary):
    assert tokenize(make_documents_df(spark, []), vocabulary).collect() == []
