"""All conversations here are made up for the tests."""

import hashlib
import random

import pytest

from tests.builders import table
from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns
from wickcast.llm.chat import Template, format_chats
from wickcast.llm.chat_audit import audit_chats

EVENTS_SCHEMA = (
    "conv_id bigint, position bigint, message_id bigint, seq bigint, kind string, role string,"
    " text string"
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def round_trip_chats(spark, events):
    examples = format_chats(
        with_conflicting_columns(table(spark, EVENTS_SCHEMA, events))
    ).collect()
    return {row.conv_id: list(Template().parse(row.formatted)) for row in examples}


def test_merges_out_of_order_events_and_revisions_into_one_example(spark):
    events = [
        (1, 0, 10, 0, "open", "system", "Be brief."),
        (1, 1, 11, 1, "open", "user", "Helo"),
        (1, 2, 12, 2, "open", "assistant", None),
        (1, 2, 12, 3, "delta", None, "What?"),
        (1, 1, 11, 4, "edit", None, "Hello 😀"),
        (1, 2, 12, 5, "regenerate", None, None),
        (1, 2, 12, 6, "delta", None, "Hi"),
        (1, 2, 12, 7, "delta", None, "!"),
        (1, 2, 12, 8, "delta", None, "!"),
        (1, 3, 13, 9, "open", "user", "Oops"),
        (1, 3, 13, 10, "delete", None, None),
        (1, 3, 13, 11, "delta", None, "late"),
    ]
    (example,) = format_chats(table(spark, EVENTS_SCHEMA, 2 * events[::-1])).collect()
    assert (
        example.formatted
        == "<s>[SYS]Be brief.[/SYS][INST]Hello 😀[/INST][REPLY]Hi!!</s>"
    )
    assert [example.formatted[slice(*span)] for span in example.loss_spans] == ["Hi!!"]
    assert example.n_turns == 3


def test_control_strings_round_trip_without_injecting_turns(spark):
    rng, template = random.Random(0), Template()
    fragments = [*template.controls, "\\", "[", "<", "INST]", "/s>", "$1", "\n", "😀"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (
                rng.choice([*template.roles, make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(conv_id)
        ]
        for conv_id in range(1, 25)
    }
    events = [
        (conv_id, position, 0, position, "open", *turn)
        for conv_id, turns in chats.items()
        for position, turn in enumerate(turns)
    ]
    examples = format_chats(table(spark, EVENTS_SCHEMA, events), part_positions=10)

    def make_audit_row(conv_id, turns):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    actual = audit_chats(examples).drop("formatted_chars").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        make_audit_row(*chat) for chat in chats.items()
    )
    longest_chat_parts = examples.filter("conv_id = 24").orderBy("part").collect()
    assert [(row.n_turns, row.parts) for row in longest_chat_parts] == [
        (10, 3),
        (10, 3),
        (4, 3),
    ]


@pytest.mark.parametrize("part_positions", [1, 1_000])
def test_concatenated_text_is_independent_of_part_size(spark, part_positions):
    events = [
        (1, 0, 0, 0, "delete", None, None),
        (1, 1, 1, 1, "open", "assistant", "a"),
        (1, 1_000, 2, 2, "open", "user", "b"),
        (1, None, 3, 3, "open", "assistant", "c"),
    ]
    examples = format_chats(
        table(spark, EVENTS_SCHEMA, events), part_positions=part_positions
    ).collect()
    examples.sort(key=lambda row: (row.part is None, row.part))
    full_text = "".join(row.formatted for row in examples)
    loss_texts = [
        row.formatted[slice(*span)] for row in examples for span in row.loss_spans
    ]
    assert (full_text, loss_texts) == (
        "<s>[REPLY]a</s>[INST]b[/INST][REPLY]c</s>",
        ["a", "c"],
    )


def test_edge_cases_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    events = [
        (None, None, None, None, "open", "user", "last"),
        (None, None, None, None, "delta", None, " of all"),
        (1, 0, 1, 0, "open", "user", "b"),
        (1, 0, 2, 0, "open", "user", "a"),
        (1, 0, 3, 0, "open", "user", "a"),
        (1, 1, 4, 1, "delta", None, None),
        (1, 2, 5, 2, "open", "assistant", long_text),
        (1, 2, 5, 3, None, None, "ignored"),
        (1, 2, 5, 4, "rated", None, "ignored"),
        (2, 0, 6, 0, "delete", None, None),
    ]
    assert round_trip_chats(spark, events) == {
        None: [("user", "last of all")],
        1: [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("assistant", long_text),
        ],
    }


def test_empty_input(spark):
    assert audit_chats(format_chats(table(spark, EVENTS_SCHEMA, []))).isEmpty()


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="start of another"):
        Template(start="<<s>")
