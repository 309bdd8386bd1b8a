"""Convert chat event logs into formatted training examples with a loss mask.

A log has one row per event: ``conv_id``, the message's ``position`` in the conversation and its
``message_id``, the event's ``seq`` and ``kind``, and a ``role`` and ``text``. The kinds are:

* ``open``, ``edit`` and ``regenerate`` reset the message's text to the event's text;
* ``delta`` appends to it;
* ``delete`` removes the message until its text is reset.

Conversations are split into *parts* by position so that a very long one does not become a hot key.
Sorting, aggregation and rendering share a single shuffle on conversation and part.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickcast.llm.text import null_to_empty
from wickcast.session import broadcast_if_small, materialize

EVENT_KINDS = ("open", "delta", "edit", "regenerate", "delete")
POSITIONS_PER_PART = 1_000

_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "position", "message_id")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class Template:
    """Control strings that delimit each role's messages. Unlisted roles fall back to ``named``.

    Message text is escaped by doubling backslashes and inserting a backslash after the first
    character of each control string. This is reversible and stops text from being parsed as a turn.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        reserved_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(c) < 2 or c[0] == "\\" or reserved_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "no control string may hold a backslash, or the start of another"
            )
        if len({self.named[0], *(opener for opener, _ in self.roles.values())}) <= len(
            self.roles
        ):
            raise ValueError("each role needs an opening string of its own")

    @property
    def controls(self) -> list[str]:
        return [
            self.start,
            *self.named,
            *(tag for pair in self.roles.values() for tag in pair),
        ]

    def escape(self, text: Column) -> Column:
        patterns = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def marks(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for ``role``."""
        opener = F.concat(F.lit(self.named[0]), self.escape(role), F.lit(self.named[1]))
        closer = F.lit(self.named[2])
        for name, (prefix, suffix) in self.roles.items():
            opener = F.when(role == name, prefix).otherwise(opener)
            closer = F.when(role == name, suffix).otherwise(closer)
        return opener, closer

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse a formatted example back into its turns."""
        role_by_opener = {opener: role for role, (opener, _) in self.roles.items()}
        segments = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        for before, tag, after in zip(segments[::2], segments[1::2], segments[2::2]):
            if tag in role_by_opener:
                yield Turn(role_by_opener[tag], self.unescape(after))
            elif tag == self.named[1]:
                yield Turn(self.unescape(before), self.unescape(after))


def format_chats(
    events: DataFrame,
    template: Template = Template(),
    part_positions: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Return ``n_turns``, ``formatted`` text and ``loss_spans`` for each ``conv_id`` and ``part``.

    Each span holds the ``start`` and ``end`` of one training target as 0-based code point offsets.
    ``parts`` counts the parts in the conversation's log; NULL positions form one extra part. Only
    the first example includes ``template.start``, so a conversation's examples concatenate to the
    same text for any part size.

    A NULL text or role is treated as empty. A NULL ``conv_id`` or ``message_id`` is a regular id, a
    NULL position or ``seq`` sorts last, and events of a NULL or unknown kind are ignored. Long
    texts are not truncated. Events are deduplicated. Deltas sort last among events with the same
    ``seq``; messages at the same position are ordered by role and text. Other columns are ignored,
    and a log with no remaining messages produces no rows.
    """
    valid_events = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .select("conv_id", "position", "message_id", "seq", "kind", "role", "text")
        .withColumn("part", F.expr(f"position div {part_positions}"))
    )
    multipart = valid_events.groupBy(F.col("conv_id").alias("split_id")).agg(
        F.count_distinct(F.struct("part")).alias("parts")
    )
    multipart = broadcast_if_small(materialize(multipart.filter("parts > 1")))
    join_condition = F.expr("conv_id <=> split_id")
    # A conversation's first part produces no example if all of its messages were deleted.
    first_parts = (
        resolve_final_messages(valid_events.join(multipart, join_condition, "semi"))
        .groupBy("conv_id")
        .agg(F.min("part").alias("first_part"))
    )
    multipart = broadcast_if_small(
        materialize(first_parts.join(multipart, join_condition).drop("conv_id"))
    )
    prefix = F.when(
        F.expr("parts IS NULL OR part <=> first_part"), template.start
    ).otherwise("")

    def shift_span(span: Column) -> Column:
        return F.struct(
            *((span[key] + F.length(prefix)).alias(key) for key in ("start", "end"))
        )

    return (
        render_messages(
            resolve_final_messages(valid_events.repartition(*_PART_KEY)), template
        )
        .join(multipart, join_condition, "left")
        .withColumn("formatted", F.concat(prefix, "formatted"))
        .withColumn("loss_spans", F.transform("loss_spans", shift_span))
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .drop("split_id", "first_part")
    )


def resolve_final_messages(events: DataFrame) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message.

    Superseded events are dropped before aggregation, so memory use scales with the final text.
    """
    is_delta = F.col("kind") == "delta"
    event_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        F.asc_nulls_last("seq"), "is_delta", "kind", "role", "text"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event = F.struct("seq", "kind", "role", "text")
    numbered_events = events.withColumn("is_delta", is_delta).withColumns(
        {
            "step": F.row_number().over(event_window),
            "is_repeat": event.eqNullSafe(F.lag(event).over(event_window)),
            "role": F.last("role", ignorenulls=True).over(full_window),
        }
    )
    last_reset_step = F.max(F.when(F.col("is_delta"), 0).otherwise(F.col("step"))).over(
        full_window
    )
    fragments = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    return (
        numbered_events.withColumn("restart", last_reset_step)
        .filter("step >= restart AND (step = restart OR NOT is_repeat)")
        .groupBy(*_MESSAGE_KEY)
        .agg(
            null_to_empty(F.first("role")).alias("role"),
            F.concat_ws("", fragments).alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("is_deleted"),
        )
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )


def render_messages(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """Render each part's messages as one example, without the ``template.start`` prefix."""
    opener, closer = template.marks(F.col("role"))
    delimited = messages.withColumns(
        {"opener": opener, "body": template.escape(F.col("text")), "closer": closer}
    )
    cumulative_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(F.asc_nulls_last("position"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn = F.concat("opener", "body", "closer")
    body_end = F.sum(F.length(turn)).over(cumulative_window) - F.length("closer")
    with_offsets = delimited.withColumn("end", body_end).select(
        *_PART_KEY,
        F.struct("end", turn.alias("text")).alias("turn"),
        F.when(
            F.col("role") == template.learned_role,
            F.struct((F.col("end") - F.length("body")).alias("start"), "end"),
        ).alias("span"),
    )
    turns = F.sort_array(F.collect_list("turn"))["text"]
    return with_offsets.groupBy(*_PART_KEY).agg(
        F.count("*").alias("n_turns"),
        F.concat_ws("", turns).alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
