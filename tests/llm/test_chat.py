"""Test chat windowing against a turn-by-turn reference implementation. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    get_executed_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tripgauge.llm import chat, queries
from tripgauge.sources.tables import create_small_dataframe


def make_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_reference_windows(turns, budget, history):
    """Yield ``(text, n_tokens, n_repeated, targets)`` for each window of a conversation, at one token per character."""

    def count_tokens(indices):
        return sum(len(turns[i][0] + turns[i][1]) + 3 for i in indices)

    system_indices = [0] * (turns[0][0] == "system")
    windows = []
    for i in range(len(turns)):
        if (
            not windows
            or 1 + count_tokens([*windows[-1][0], *windows[-1][1], i]) > budget
        ):
            history_indices = list(range(len(system_indices), i))
            while history_indices and (
                count_tokens(history_indices) > history
                or 1 + count_tokens([*system_indices, *history_indices, i]) > budget
            ):
                history_indices.pop(0)
            windows.append((system_indices * (i > 0) + history_indices, []))
        windows[-1][1].append(i)
    for repeated_indices, new_indices in windows:
        text = "<s>" + "".join(
            "<|role|>{}<|text|>{}</s>".format(*turns[i])
            for i in repeated_indices + new_indices
        )
        targets = [turns[i][1] for i in new_indices if turns[i][0] == "assistant"]
        yield text, 1 + count_tokens(repeated_indices + new_indices), len(
            repeated_indices
        ), targets


@pytest.mark.parametrize("budget, history", [(120, 50), (60, 0), (90, 89)])
def test_windows_match_reference_implementation(spark, monkeypatch, budget, history):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 10)
    rng = random.Random(budget)
    rows = []
    expected = []
    for conv_id in range(40):
        roles = rng.choices(["user", "assistant", "tool"], k=conv_id // 2 + 1)
        roles = ["system"] * (conv_id % 2) + roles
        turns = [
            (role, rng.choice("é😀x") * rng.choice([0, 3, 10, 25, 130]))
            for role in roles
        ]
        rows += [(conv_id, 3 * i - 5, *turn) for i, turn in enumerate(turns)]
        expected += [
            (conv_id, *window)
            for window in compute_reference_windows(turns, budget, history)
        ]

    windows_df = chat.format_conversations(
        make_turns_df(spark, rows),
        budget=budget,
        history=history,
        count_tokens=F.length,
    )
    actual = [
        (
            row.conv_id,
            row.text,
            row.n_tokens,
            row.n_repeated,
            [row.text[start : start + length] for start, length in row.loss_spans],
        )
        for row in windows_df.orderBy("conv_id", "position").collect()
    ]
    assert actual == expected


def test_long_conversation_respects_budget_and_keeps_system_turn_and_history_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 100)
    turns = [
        ("system", "Be brief."),
        *[(("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)],
    ]
    turns_df = make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    windows = chat.format_conversations(
        turns_df, budget=150, history=45, count_tokens=F.length
    )
    windows = chat.parse_windows(windows).orderBy("position").collect()
    assert all(
        row.n_tokens <= 150
        and row.text.startswith("<s><|role|>system<|text|>Be brief.</s>")
        for row in windows
    )
    assert {row.n_repeated for row in windows[1:]} == {3}
    assert [tuple(turn) for row in windows for turn in row.turns] == turns
    assert [target for row in windows for target in row.targets] == [
        text for role, text in turns if role == "assistant"
    ]


def test_escape_covers_all_control_strings_and_round_trips(spark):
    rng = random.Random(5)
    fragments = [
        *chat.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "|text|>",
        "$1",
        "\n",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randrange(8))),) for _ in range(2000)
    ]
    escaped_df = create_small_dataframe(spark, texts, "text string").withColumn(
        "escaped", chat.escape(col("text"))
    )
    for row in escaped_df.withColumn(
        "restored", chat.unescape(col("escaped"))
    ).collect():
        assert row.restored == row.text
        assert not any(control in row.escaped for control in chat.CONTROL_STRINGS)


def test_edge_case_turns_round_trip_in_deterministic_order(spark):
    long_text = "very long " * 20_000
    rows = [
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a</s>"),
        (1, 2, "assistant", "b"),
        (1, 0, None, None),
        (1, None, "<|text|>", "first"),
        (2, 0, "system", long_text),
        (2, 1, "assistant", long_text),
        (3, 0, "system", ""),
        (None, 0, "user", "x"),
        (None, 1, "assistant", None),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows),
        "block",
        "tokens",
        "start",
        "system",
        "turns",
        "position",
        "stretch",
    )
    digests_df = queries.compute_conversation_digests(turns_df)
    assert collect_sorted_tuples(digests_df.drop("formatted_chars", "n_windows")) == [
        (
            1,
            5,
            sha256(
                "<|text|>\nfirst\n\n\nassistant\na</s>\nassistant\nb\nassistant\nb\n"
            ),
            7,
            sha256("a</s>bb"),
        ),
        (
            2,
            2,
            sha256(f"system\n{long_text}\nassistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
        ),
        (3, 1, sha256("system\n\n"), 0, sha256("")),
        (None, 2, sha256("user\nx\nassistant\n\n"), 0, sha256("")),
    ]
    assert not any(
        name in get_executed_plan(digests_df) for name in ("Python", "Pandas", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.compute_conversation_digests(make_turns_df(spark, [])).count() == 0
