"""Tests for conversation formatting. All turns are synthetic."""

import re
from dataclasses import replace
from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from epistats.llm import chat
from epistats.llm.chat import INSTRUCT, Role
from tests.llm.support import CONFLICTING_COLUMNS, records
from tests.support import explain_plan


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def walk(roles: tuple) -> tuple[bool, int | None]:
    state = "start"
    for index, role in enumerate(roles):
        if role not in INSTRUCT.transitions[state]:
            return False, index
        state = INSTRUCT.transitions[state][role]
    return state in INSTRUCT.accepting, None


def test_loss_mask_follows_template(spark):
    turns_df = turns(spark, [(1, 1, "assistant", "No </s>"), (1, 0, "user", "Hi")])
    (formatted,) = records(chat.format_conversations(turns_df), "conv_id")
    assert formatted["text"] == "<s>[INST]Hi[/INST][ANSWER]No <␛/s></s>"
    assert [
        segment["text"] for segment in formatted["segments"] if segment["loss"]
    ] == ["No <␛/s>"]
    assistant_role = Role("<|bot|>", "<|end|>", learn_text=True, learn_closing=True)
    template = replace(
        INSTRUCT, roles={**INSTRUCT.roles, "assistant": assistant_role}, escape="\\"
    )
    (formatted,) = records(chat.format_conversations(turns_df, template), "conv_id")
    assert [
        segment["text"] for segment in formatted["segments"] if segment["loss"]
    ] == ["No </s>", "<|end|>"]


def test_text_and_roles_round_trip_without_python_udfs(spark):
    rng = Random(1)
    fragments = [
        *INSTRUCT.markers,
        INSTRUCT.escape,
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "\\",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", "tool", None, "", "[TEXT]odd</s>"]
    rows = [
        (n // 5, n % 5, rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(300)
    ]
    rows += [(60, 0, "assistant", None), (60, 1, "assistant", "</s>x" * 50_000)]
    parsed_df = chat.format_conversations(turns(spark, rows[::-1])).select(
        "conv_id",
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.extract_loss_text(F.col("segments")).alias("learned"),
    )
    actual = records(parsed_df, "conv_id")
    assert len(actual) == 61 and not re.search(
        "Python|Pandas|Arrow", explain_plan(parsed_df)
    )
    for row in actual:
        expected = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row["conv_id"]
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected
        assert row["learned"] == "".join(
            text for role, text in expected if role == "assistant"
        )


@pytest.mark.parametrize(
    "judge",
    [
        chat.check_order,
        partial(chat.check_order, turns_per_part=2),
        chat.format_conversations,
    ],
)
def test_role_order_validation_matches_reference_with_and_without_chunking(
    spark, judge
):
    roles = [*INSTRUCT.roles, None]
    sequences = [
        sequence for size in range(1, 5) for sequence in product(roles, repeat=size)
    ]
    sequences += [
        ("user", "assistant") * 1500,
        ("user", "assistant") * 900 + ("system", "user"),
    ]
    rows = [
        (conv_id, (index - 2) * (700 if len(sequence) < 5 else 1), role, "")
        for conv_id, sequence in enumerate(sequences)
        for index, role in enumerate(sequence)
    ]
    actual = records(judge(turns(spark, rows)), "conv_id")
    assert [(row["is_valid"], row["first_misplaced"]) for row in actual] == list(
        map(walk, sequences)
    )


def test_ties_duplicates_and_nulls_are_ordered_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 3, "user", "b"),
        (None, 3, "user", "a"),
    ]
    rows += [(None, 3, "assistant", "z")] * 2
    (formatted,) = records(chat.format_conversations(turns(spark, rows)), "conv_id")
    assert [segment["text"] for segment in formatted["segments"][2::3]] == [
        "z",
        "z",
        "a",
        "b",
        "last",
    ]
    assert (formatted["conv_id"], formatted["first_misplaced"]) == (None, 0)
    assert records(chat.format_conversations(turns(spark, [])), "conv_id") == []


def test_parts_respect_size_limit_and_concatenate_to_full_conversation(spark):
    rows = [
        (1, index, ("user", "assistant")[index % 2], f"</s>{index}")
        for index in range(34)
    ]
    rows += [(None, None, "user", "again")] * 25 + [
        (2, 7, "user", str(n)) for n in range(20)
    ]
    rows += [(3, 0, "user", None), (3, 1, "assistant", "")]
    parts = records(
        chat.format_in_parts(turns(spark, rows[::-1]), turns_per_part=10), "part"
    )
    expected_sizes = {1: [10, 10, 10, 4], 2: [10, 10], 3: [2], None: [10, 10, 5]}
    for conversation in records(
        chat.format_conversations(turns(spark, rows)), "conv_id"
    ):
        conv_parts = [
            part for part in parts if part["conv_id"] == conversation["conv_id"]
        ]
        assert [
            len(part["segments"]) // 3 for part in conv_parts
        ] == expected_sizes.pop(conversation["conv_id"])
        assert [
            segment for part in conv_parts for segment in part["segments"]
        ] == conversation["segments"]
        assert "".join(part["text"] for part in conv_parts) == conversation["text"]
        for name in ("is_valid", "first_misplaced"):
            assert {part[name] for part in conv_parts} == {conversation[name]}
    assert not expected_sizes
    assert records(chat.format_in_parts(turns(spark, [])), "part") == []


@pytest.mark.parametrize(
    "change",
    [
        {"beginning": "###"},
        {"beginning": "INST"},
        {"escape": "["},
        {"accepting": frozenset({"nowhere"})},
        {"roles": {}},
    ],
)
def test_rejects_ambiguous_or_incomplete_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
