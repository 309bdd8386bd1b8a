"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference, each full text is split
into overlapping fixed-length windows, and their probabilities are averaged, weighted by length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.llm.batches import (
    Texts,
    enumerate_members,
    lengths_to_offsets,
    slice_rows_by_size,
)
from wickcast.llm.byte_network import MAX_KERNEL_WIDTH, ByteNetwork, train_network
from wickcast.session import broadcast_if_small, materialize
from wickcast.settings import SEED

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
# Windows overlap so that the widest kernel covers every position in the text.
_STRIDE = WINDOW_BYTES - MAX_KERNEL_WIDTH + 1
_BATCH_WINDOWS = 64
_MIN_EXAMPLE_BYTES = 12


class LanguageModel(NamedTuple):
    """A trained network and its class labels. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def train_language_model(
    labelled: DataFrame,
    sample_documents: int = 8_000,
    excerpt_chars: int = 1_000,
    filters_per_width: int = 12,
    steps: int = 400,
    seed: int = SEED,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Samples at most ``sample_documents`` documents, balanced across languages, and takes an excerpt
    of ``excerpt_chars`` from each at a random offset. This bounds the data collected to the driver.
    The same rows and seed produce the same model, regardless of partitioning.
    """
    sample = _sample_by_language(labelled, sample_documents, excerpt_chars, seed)
    if sample.num_rows == 0:
        return LanguageModel((), None)
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    texts = Texts.of(sample["text"].combine_chunks())
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        """Sample windows uniformly across languages, varying their length to mimic short texts."""
        labels = rng.integers(len(languages), size=_BATCH_WINDOWS)
        rows = lengths_to_offsets(counts)[labels] + rng.integers(counts[labels])
        target_lengths = rng.integers(
            _MIN_EXAMPLE_BYTES, WINDOW_BYTES + 1, _BATCH_WINDOWS
        )
        lengths = np.minimum(target_lengths, texts.lengths[rows])
        starts = texts.offsets[rows] + rng.integers(texts.lengths[rows] - lengths + 1)
        return _extract_padded_windows(texts.data, starts, lengths), labels

    batches = (sample_batch() for _ in range(steps))
    network = train_network(batches, len(languages), filters_per_width, rng)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only ``text``.

    NULL texts and texts with no letters get ``und`` with score 0, as does every text if the model
    had no training data. Long texts are not truncated. Ties are broken by language name. Duplicate
    rows get the same result. Existing ``lang_pred`` and ``score`` columns are overwritten and all
    others pass through. Empty input produces empty output.
    """
    if model.network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = model.network.classifier()
        labels = pa.array(model.languages)
        for batch in (
            b[rows] for b in batches for rows in slice_rows_by_size(pc.binary_length(b))
        ):
            texts = Texts.of(batch)
            window_counts = np.maximum(1, -(-texts.lengths // _STRIDE))
            row_index, window_index = enumerate_members(window_counts)
            starts = texts.offsets[row_index] + window_index * _STRIDE
            lengths = np.minimum(texts.offsets[row_index + 1] - starts, WINDOW_BYTES)
            votes = (
                classify(_extract_padded_windows(texts.data, starts, lengths))
                * lengths.clip(1)[:, None]
            )
            votes = np.add.reduceat(votes, lengths_to_offsets(window_counts)[:-1])
            has_letter = pc.match_substring_regex(batch, _LETTER_PATTERN).fill_null(
                False
            )
            language = pc.if_else(
                has_letter, labels.take(votes.argmax(axis=1)), UNDETERMINED
            )
            score = pc.if_else(has_letter, votes.max(axis=1) / votes.sum(axis=1), 0.0)
            yield pa.StructArray.from_arrays([language, score], ["language", "score"])

    predictions = docs.withColumn("lang_pred", predict(F.col("text").cast("string")))
    return predictions.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )


def _sample_by_language(
    labelled: DataFrame, sample_size: int, excerpt_chars: int, seed: int
) -> pa.Table:
    docs = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    language_counts = materialize(docs.groupBy("lang").count())
    docs_per_language = sample_size / max(1, language_counts.count())
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    start = 1 + F.col("lot") % F.greatest(
        F.length("text") - excerpt_chars + 1, F.lit(1)
    )
    return (
        docs.join(broadcast_if_small(language_counts), "lang")
        .withColumn("lot", sample_hash)
        .withColumn("rank", F.col("lot") / float(2**53) * F.col("count"))
        .filter(
            (F.col("rank") < docs_per_language) & F.col("text").rlike(_LETTER_PATTERN)
        )
        .select(
            "rank",
            "lang",
            F.substring("text", start.cast("int"), excerpt_chars).alias("text"),
        )
        .orderBy("rank", "lang", "text")
        .limit(sample_size)
        .toArrow()
    )


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per span, zero-padded to ``WINDOW_BYTES``."""
    is_text = np.arange(WINDOW_BYTES) < lengths[:, None]
    windows = np.zeros(is_text.shape, np.uint8)
    windows[is_text] = data[(starts[:, None] + np.arange(WINDOW_BYTES))[is_text]]
    return windows
