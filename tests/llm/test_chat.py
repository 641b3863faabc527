"""Tests for chat formatting. All conversations are synthetic."""

import re

from peneira.llm.chat import ChatTemplate, format_chats
from peneira.llm.queries import chat_round_trip
from tests.brute_force.data_folder import group_by
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_df
from tests.llm.brute_force import sha256
from tests.llm.corpus import TextGenerator, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [*ChatTemplate()[:4], *ChatTemplate().reserved]


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "\U0001f600?"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", ""),
    ]
    [chat] = format_chats(create_df(spark, TURN_SCHEMA, turns)).collect()
    assert chat.formatted == (
        "<|im_start|>user<|im_sep|>\U0001f600?<|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>a<|im_next|>b<\\/s><|im_end|>\n"
        "<|im_start|>user<|im_sep|><|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "a",
        "b<\\/s>",
    ]


def test_round_trips_adversarial_and_edge_case_turns(spark):
    generator = TextGenerator(8)
    parts = [
        *CONTROL_TOKENS,
        "\\",
        "\\\\",
        "<",
        "<|",
        "|>",
        "<\\/s>",
        "$1",
        "\n",
        "é\U0001f600",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "<|im_sep|>assistant"]
    turns = [
        (
            generator.choice([*range(40), None]),
            generator.choice([*range(-1, 9), 700, None]),
            generator.choice(roles),
            text,
        )
        for text in [
            None,
            "x" * 1_000_000,
            *("".join(generator.choices(parts, k=n % 6)) for n in range(600)),
        ]
    ]
    turns += [*turns[2:20], *((99, n, roles[n % 3], str(n)) for n in range(3000))]
    expected = []
    for conv_id, conv_turns in group_by(turns, lambda turn: turn[0]).items():
        ordered = [
            turn[2:]
            for turn in sorted(
                (n is None, n or 0, role or "", text or "")
                for _, n, role, text in conv_turns
            )
        ]
        loss_text = "".join(text for role, text in ordered if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in ordered)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    turns_df = with_conflicting_columns(create_df(spark, TURN_SCHEMA, turns))
    assert_same_rows(chat_round_trip(turns_df).drop("formatted_chars"), expected)

    formatted = collect_rows(format_chats(turns_df).select("conv_id", "formatted"))
    assert not any(
        token in text for _, text in formatted for token in ChatTemplate().reserved
    )
    assert sum(conv_id == 99 for conv_id, _ in formatted) == 12


def test_handles_empty_input_and_formats_without_python_udfs(spark):
    turns_df = create_df(spark, TURN_SCHEMA, [])
    assert chat_round_trip(turns_df).collect() == []
    assert not re.search(
        "Python|Arrow|Pandas", format_chats(turns_df)._jdf.queryExecution().toString()
    )
