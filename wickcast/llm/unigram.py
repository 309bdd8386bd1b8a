"""SentencePiece encoding and decoding with the Unigram model (Kudo, 2018).

Each text is encoded as the pieces with the highest total log score, found by Viterbi search over
double-array trie matches. Out-of-vocabulary characters use byte fallback. Texts are not
normalized, so the round trip is lossless. No shuffle is required.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wickcast.llm.batches import (
    SLICE_BYTES,
    Texts,
    enumerate_members,
    slice_rows_by_size,
)
from wickcast.llm.double_array import DoubleArray

# SentencePiece's representations of a space, a byte and an unknown piece, and its penalty for an
# unknown character relative to the lowest piece score.
SPACE_MARKER = "▁"
BYTE_PIECE = "<0x{:02X}>"
UNKNOWN_SURFACE = " ⁇ "
FALLBACK_PENALTY = 10.0

# Use larger slices than the default, since each distinct word is encoded only once per slice.
_ENCODE_BATCH_BYTES = 4 * SLICE_BYTES


class Vocabulary(NamedTuple):
    """Surface bytes and log scores indexed by piece id, plus lookup tables for Viterbi search.

    ``joins[a, b]`` is True if byte ``b`` can follow byte ``a`` within a piece or a character.
    """

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    fallback_score: float
    trie: DoubleArray
    joins: np.ndarray

    @classmethod
    def of(
        cls,
        pieces: Sequence[str],
        scores: Sequence[float],
        control_ids: Sequence[int] = (),
        unknown_id: int | None = None,
    ) -> "Vocabulary":
        """Build a vocabulary from pieces and their log scores. All 256 byte pieces are required."""
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        byte_ids = [piece_to_id.get(BYTE_PIECE.format(byte)) for byte in range(256)]
        if None in byte_ids:
            raise ValueError("the vocabulary has no byte fallback")
        special_pieces = {
            unknown_id: UNKNOWN_SURFACE.encode(),
            **dict.fromkeys(control_ids, b""),
        }
        special_pieces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        surfaces = [
            special_pieces.get(piece_id, piece.replace(SPACE_MARKER, " ").encode())
            for piece_id, piece in enumerate(pieces)
        ]
        normal_pieces = {
            key: piece_id
            for piece_id, key in enumerate(surfaces)
            if piece_id not in special_pieces
        }
        can_follow = np.zeros((256, 256), bool)
        can_follow[:, 0x80:0xC0] = True
        for pair in {pair for key in normal_pieces for pair in zip(key, key[1:])}:
            can_follow[pair] = True
        scores = np.asarray(scores, float)
        fallback_score = (
            scores[list(normal_pieces.values())].min(initial=0.0) - FALLBACK_PENALTY
        )
        trie = DoubleArray.build(normal_pieces)
        return cls(
            pa.array(surfaces),
            scores,
            np.array(byte_ids),
            fallback_score,
            trie,
            can_follow,
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece ``.model`` file. Only the driver needs access to it.

        BPE models store negated merge ranks as integer scores. Merges are ordered by frequency,
        so the ranks are converted to log probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * np.sum(1 / ranks))
        control_ids = [
            piece_id
            for piece_id in ids
            if model.is_control(piece_id) or model.is_unused(piece_id)
        ]
        return cls.of(model.id_to_piece(ids), scores, control_ids, model.unk_id())


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the ``text`` column of ``docs``, adding ``token_ids`` and ``n_tokens``.

    NULL text yields NULL ids and empty text an empty array; both have 0 tokens. Texts are never
    truncated. Ties between encodings go to the longer final piece. Rows are encoded independently,
    regardless of ids or duplicates. Existing output columns are overwritten and all other columns
    pass through. Empty input produces empty output.
    """
    encoded = docs.withColumn("token_ids", encode(F.col("text"), vocabulary))
    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0))
    return encoded.withColumn("n_tokens", n_tokens.cast("long"))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as piece ids, prepending a space as SentencePiece does."""

    @F.arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(pc.binary_length(texts), _ENCODE_BATCH_BYTES)
        return pa.concat_arrays(
            [encode_texts(texts[rows], vocabulary) for rows in slices]
        )

    return encode_pieces(text.cast("string"))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, returning NULL for NULL input.

    Control pieces and NULL ids are skipped, invalid UTF-8 is replaced with U+FFFD, and an id
    outside the vocabulary raises an error.
    """
    surfaces = vocabulary.surfaces

    @F.arrow_udf("binary")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(pc.list_value_length(ids))
        return pa.concat_arrays([decode_ids(ids[rows], surfaces) for rows in slices])

    return F.make_valid_utf8(decode_pieces(token_ids).cast("string"))


def encode_texts(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Split texts at boundaries that no piece can span, and encode each distinct segment once."""
    texts = Texts.of(column)
    data = np.insert(texts.data, texts.first_bytes, 0x20)
    texts = Texts(
        data, texts.offsets + np.searchsorted(texts.first_bytes, texts.offsets)
    )

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = Texts(data, boundaries).to_arrow().dictionary_encode()
    pieces = _viterbi_search(Texts.of(segments.dictionary), vocabulary).take(
        segments.indices
    )
    offsets = pieces.offsets.take(np.searchsorted(boundaries, texts.offsets))
    return pa.ListArray.from_arrays(offsets, pieces.values, mask=column.is_null())


def decode_ids(ids: pa.Array, surfaces: pa.Array) -> pa.Array:
    pieces = Texts.of(surfaces.take(ids.flatten()))
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    texts = Texts(pieces.data, pieces.offsets[np.append(0, counts.cumsum())])
    prefix_spaces = texts.first_bytes[texts.data[texts.first_bytes] == 0x20]
    return pc.if_else(ids.is_valid(), texts.without(prefix_spaces).to_arrow(), None)


def _build_lattice(
    texts: Texts, text_ends: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the start, end, id and score of every matching piece and fallback byte."""
    is_char_start = texts.data & 0xC0 != 0x80
    is_char_start[texts.first_bytes] = True
    char_starts = np.flatnonzero(is_char_start)
    byte_to_char = np.cumsum(is_char_start) - 1
    pieces = vocabulary.trie.matches(texts.data, char_starts, text_ends[char_starts])

    first_char = byte_to_char[pieces[0]]
    in_vocab = np.zeros(len(char_starts), bool)
    in_vocab[first_char[first_char == byte_to_char[pieces[1] - 1]]] = True
    oov_offsets = np.flatnonzero(~in_vocab[byte_to_char])
    byte_pieces = np.array(
        [oov_offsets, oov_offsets + 1, vocabulary.byte_ids[texts.data[oov_offsets]]],
        np.int32,
    )
    scores = [
        vocabulary.scores[pieces[2]],
        vocabulary.fallback_score * is_char_start[oov_offsets],
    ]
    return *np.concatenate([pieces, byte_pieces], axis=1), np.concatenate(scores)


def _viterbi_search(texts: Texts, vocabulary: Vocabulary) -> pa.Array:
    """Run Viterbi search vectorized across all texts, one byte offset at a time."""
    row_idx, byte_idx = enumerate_members(texts.lengths)
    starts, ends, ids, scores = _build_lattice(
        texts, texts.offsets[row_idx + 1], vocabulary
    )
    best_scores = np.full(len(texts.data) + 1, -np.inf)
    backpointers = np.zeros(len(best_scores), np.int64)
    sorted_edges = np.argsort(byte_idx[starts], kind="stable")
    n_processed = 0
    for offset, count in enumerate(np.bincount(byte_idx[starts]).tolist()):
        edges = sorted_edges[n_processed : n_processed + count]
        n_processed = n_processed + count
        path_scores = scores[edges] + (best_scores[starts[edges]] if offset else 0.0)
        is_better = path_scores > best_scores[ends[edges]]
        targets = ends[edges[is_better]]
        best_scores[targets], backpointers[targets] = (
            path_scores[is_better],
            edges[is_better],
        )

    path_ids = np.full(len(texts.data), -1, np.int32)
    cursors = texts.offsets[1:]
    while len(cursors):
        edges = backpointers[cursors]
        cursors = starts[edges]
        path_ids[cursors] = ids[edges]
        cursors = cursors[byte_idx[cursors] > 0]
    piece_starts = np.flatnonzero(path_ids >= 0)
    offsets = np.searchsorted(piece_starts, texts.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, path_ids[piece_starts])
