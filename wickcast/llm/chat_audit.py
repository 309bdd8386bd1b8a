"""Compute digests of formatted chats to validate them against the source conversations."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickcast.llm.chat import Template

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_ROWS = 4_096


def audit_chats(examples: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse the output of ``format_chats`` and compute digests for each conversation.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is sequential, so
    a multipart conversation is streamed through a single task, one part at a time.
    """
    rows = examples.select(
        F.col("conv_id").cast("long"), "part", "parts", "formatted", "loss_spans"
    )
    multipart = rows.where("parts > 1").repartition("conv_id")
    single_part_digests, multipart_digests = (
        df.mapInArrow(
            partial(_digest_conversations, template), from_arrow_schema(_DIGEST_SCHEMA)
        )
        for df in (
            rows.where("parts = 1"),
            multipart.sortWithinPartitions("conv_id", F.asc_nulls_last("part")),
        )
    )
    return single_part_digests.union(multipart_digests)


def _digest_conversations(
    template: Template, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(template, *chat)
        for chat in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*rows)), schema=_DIGEST_SCHEMA)


def _digest_conversation(
    template: Template, conv_id: int | None, parts: Iterable[dict]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
