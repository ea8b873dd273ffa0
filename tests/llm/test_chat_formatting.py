"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct, to_json

from loanloom.llm.chat_formatting import (
    format_chats,
    collect_turns,
    compute_chat_digests,
)
from loanloom.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnRule,
    choose_layout,
    field_paths,
    fingerprint,
)
from loanloom.llm.chat_template import ChatTemplate
from loanloom.runtime import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>\n")]
TEXT_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### ",
    ": ",
    "</turn>",
    "<",
    "\n",
    "<|end|>",
    "<|start|>",
    "assistant",
    "%41",
    "🙂",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)

CONVERSATION = [("system", "S"), ("user", "Q\n\nC"), ("assistant", "A")]
RECORDS = {
    "messages": {
        "messages": [
            {"role": "system", "content": "S"},
            {
                "role": "user",
                "content": [
                    {"type": "text", "text": "Q"},
                    {"type": "text", "text": "C"},
                ],
            },
            {"role": "assistant", "content": "A"},
        ]
    },
    "speakers": {
        "system": "S",
        "conversations": [
            {"from": "human", "value": "Q\n\nC"},
            {"from": "gpt", "value": "A"},
        ],
    },
    "parts": {
        "system": "S",
        "contents": [
            {"role": "user", "parts": [{"text": "Q"}, {"text": "C"}]},
            {"role": "model", "parts": [{"text": "A"}]},
        ],
    },
    "instruction": {"system": "S", "instruction": "Q", "input": "C", "output": "A"},
    "instruction_response": {
        "system": "S",
        "instruction": "Q",
        "context": "C",
        "response": "A",
        "meta": {"id": 1},
    },
    "completion": {"system": "S", "prompt": "Q\n\nC", "completion": "A"},
    "prompt_response": {
        "system": None,
        "system_prompt": "S",
        "prompt": "Q\n\nC",
        "response": "A",
    },
    "question": {"system_prompt": "S", "context": "Q", "question": "C", "answer": "A"},
}


@pytest.mark.parametrize("template", TEMPLATES)
@settings(deadline=None, max_examples=300)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | EDGE_CASE_TEXT, EDGE_CASE_TEXT
        ),
        max_size=4,
    )
)
def test_render_round_trips_and_escapes_delimiters(template, turns):
    formatted, spans = template.render(turns)
    assert template.parse(formatted) == turns
    assert [formatted.count(delimiter) for delimiter in template.marks] == [
        len(turns)
    ] * 2
    loss_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize(
    "settings",
    [{"closing": "\n\n"}, {"closing": "-x-"}, {"opening": "\\n"}, {"separator": "-"}],
)
def test_rejects_templates_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_every_layout_gives_the_same_canonical_turns(layout):
    record = RECORDS[layout.name]
    assert choose_layout(field_paths(record), LAYOUTS) is layout
    assert layout.turns(record) == CONVERSATION


def test_fingerprint_depends_only_on_nested_field_paths():
    record = {"a": [{"b": 1}], "c": 2}
    same_paths_record = {"c": "x", "a": [{"b": None}, {"b": 3}]}
    different_paths_record = {"a": [{"c": 1}], "b": 2}
    assert field_paths(record) == {"a", "a[]", "a[].b", "c"}
    assert (
        fingerprint(field_paths(record))
        == fingerprint(field_paths(same_paths_record))
        != fingerprint(field_paths(different_paths_record))
    )


def test_handles_invalid_records_and_custom_layout_without_shuffle(spark):
    ticket_layout = Layout(
        "ticket",
        ("ticket.asked",),
        (TurnRule(("ticket.asked",), "user"), TurnRule(("fix",), "assistant")),
    )
    records = [{"ticket": {"asked": "Why \ud83d?"}, "fix": 42}, {"unknown": 1}]
    rows = [
        (raw_json,)
        for raw_json in [*map(json.dumps, records), None, "", "{broken", "[" * 100_000]
    ]
    chats_df = with_conflicting_columns(
        create_small_df(spark, rows, "record string"), ["computed", "text", "layout"]
    )
    formatted_df = format_chats(chats_df, "record", (*LAYOUTS, ticket_layout))
    assert "Exchange" not in physical_plan(formatted_df)
    known, unknown, *unparseable = formatted_df.collect()
    assert known.formatted == "### user: Why ??</turn>\n### assistant: 42</turn>\n"
    assert (known.layout, known.text, list(map(tuple, known.loss_spans))) == (
        "ticket",
        "text",
        [(39, 41)],
    )
    assert (unknown.schema_fingerprint, unknown.layout) == (
        fingerprint({"unknown"}),
        None,
    )
    assert [row[3:] for row in unparseable] == [(None,) * 4] * 4


@pytest.mark.parametrize("part_turns", [2, 1000])
def test_turn_rows_round_trip_exactly(salted, part_turns):
    delimiter_text, long_text = r"\### Assistant: </turn> ok", "🙂 " * 600_000
    rows = [
        (1, 2, "assistant", long_text),
        (1, 0, "user", delimiter_text),
        (1, 1, "assistant", delimiter_text),
        (None, 0, "user", None),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "x"),
    ]
    rows += [(3, turn, "assistant", str(turn)) for turn in range(60, -5, -1)]
    conversations = {
        1: [
            ("user", delimiter_text),
            ("assistant", delimiter_text),
            ("assistant", long_text),
        ],
        2: [("", "x"), ("user", "a"), ("user", "a"), ("user", "b")],
        3: [("assistant", str(turn)) for turn in range(-4, 61)],
        None: [("user", "")],
    }

    def compute_expected_digests(conv_id: int | None, turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return (
            conv_id,
            len(turns),
            hashes[0],
            len(loss_text),
            hashes[1],
            len(ChatTemplate().render(turns)[0]),
            "messages",
        )

    def compute_actual_digests(turn_rows: list[tuple]):
        turns_df = create_small_df(
            salted, turn_rows, "conv_id long, turn long, role string, text string"
        )
        conversations_df = collect_turns(
            with_conflicting_columns(turns_df, ["part", "key", "messages", "content"]),
            part_turns,
        )
        return compute_chat_digests(
            format_chats(
                conversations_df.withColumn("record", to_json(struct("messages"))),
                "record",
            )
        )

    assert_same_rows(
        compute_actual_digests(rows),
        [compute_expected_digests(*item) for item in conversations.items()],
    )
    assert compute_actual_digests([]).collect() == []
