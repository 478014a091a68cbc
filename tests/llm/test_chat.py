"""Test that formatted conversations round-trip exactly for any text content. All turns are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest

from fleetgrain.llm.chat import (
    INSTRUCT,
    Role,
    Template,
    audit_conversations,
    format_turns,
)
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.support import simulate_large_data

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TAGGED_TEMPLATE = Template(
    beginning="",
    first=("user",),
    roles={
        "user": Role("<|start|>user\n", "<|end|>\n", then=("assistant",)),
        "assistant": Role(
            "<|start|>assistant\n", "<|end|>\n", then=("user",), loss=True, final=True
        ),
    },
    other_role=("<|other|>", "<|start|>", "<|end|>\n"),
    controls=("<|start|>", "<|end|>", "<|other|>"),
)


def collect_conversations(formatted_df):
    """Return each conversation's ordered segments, keyed by conversation ID."""
    rows = formatted_df.orderBy("conv_id", "position").collect()
    return {
        conv_id: [segment for row in conv_rows for segment in row.segments]
        for conv_id, conv_rows in groupby(rows, lambda row: row.conv_id)
    }


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_markers_escaping_and_loss_mask(spark):
    turns = [
        (1, 2, "assistant", "a\\b </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST]?"),
    ]
    segments = collect_conversations(
        format_turns(create_small_dataframe(spark, turns, SCHEMA))
    )[1]
    expected = (
        "<s><<SYS>>\nBe brief.\n<</SYS>>\n[INST] [\\INST]? [/INST] a\\\\b <\\/s></s>"
    )
    assert "".join(segment.text for segment in segments) == expected
    assert [segment.text for segment in segments if segment.loss] == ["a\\\\b <\\/s>"]


@pytest.mark.parametrize("template", [INSTRUCT, TAGGED_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        *"<>[]|\\\n é$",
        "\\\\",
        "$0",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            i // 5,
            i,
            rng.choice([*template.roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(1500)
    ]
    for conv_id, segments in collect_conversations(
        format_turns(create_small_dataframe(spark, turns, SCHEMA), template)
    ).items():
        text = "".join(segment.text for segment in segments)
        expected = [turn[2:] for turn in turns[5 * conv_id : 5 * conv_id + 5]]
        assert list(template.parse([text])) == list(template.parse(text)) == expected
        assert not any(
            control in segment.text
            for segment in segments[1::3]
            for control in template.controls
        )


def test_state_machine_flags_out_of_order_turns(spark):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
    }
    expected = {
        "suatta": (True, True),
        "uau": (True, False),
        "a": (False, True),
        "uua": (False, True),
    }
    expected |= {"uasua": (False, True), "xua": (False, True), "ux": (False, False)}
    turns = [
        (roles, turn, role_names[role], "hi")
        for roles in expected
        for turn, role in enumerate(roles)
    ]
    audits = audit_conversations(
        format_turns(
            create_small_dataframe(spark, turns, SCHEMA.replace("bigint", "string", 1))
        )
    )
    assert {
        row.conv_id: (row.in_order, row.complete) for row in audits.collect()
    } == expected


@pytest.mark.parametrize("conv_id", [7, None])
def test_formats_long_conversation_in_chunks(spark, conv_id, capsys):
    turns = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"é{turn}")
        for turn in range(3000)
    ]
    with simulate_large_data(spark, 400):
        formatted_df = format_turns(
            create_small_dataframe(
                spark, random.Random(0).sample(turns, len(turns)), SCHEMA
            )
        )
    formatted_df.explain()
    assert "_piece" in capsys.readouterr().out
    (audit,), loss_text = audit_conversations(formatted_df).collect(), "".join(
        turn[3] for turn in turns[1::2]
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    assert (
        audit[:5]
        == (
            conv_id,
            3000,
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
        and audit.in_order
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 100_000)
    turns = [
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        *[(1, 1, "user", "a")] * 2,
        (1, None, "user", long_text),
    ]
    formatted_df = format_turns(
        with_conflicting_columns(
            create_small_dataframe(spark, turns[::-1], SCHEMA), "position", "prev_role"
        )
    )
    text = "".join(segment.text for segment in collect_conversations(formatted_df)[1])
    assert list(INSTRUCT.parse([text])) == [("", ""), *(turn[2:] for turn in turns[1:])]
    assert audit_conversations(formatted_df).first().formatted_chars == len(text)
    assert (
        audit_conversations(
            format_turns(create_small_dataframe(spark, [], SCHEMA))
        ).count()
        == 0
    )


def test_rejects_ambiguous_template_and_truncated_input():
    with pytest.raises(ValueError, match="closing"):
        replace(INSTRUCT, roles={"user": Role("User: ", "\n", then=())})
    with pytest.raises(ValueError, match="not a formatted turn"):
        list(INSTRUCT.parse(["<s>[INST] cut short"]))
