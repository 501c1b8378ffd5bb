"""Tests for chat formatting and deduplication. The chat turns defined here are synthetic."""

import random

import pytest

from closecast.llm.chats import ChatFormatter
from closecast.llm.queries import formatted_chats
from tests.llm.support import sample, with_conflicting_columns
from tests.support import create_df, plan_of, recorded_writes, values

SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def reference_deduplicate(turns):
    chats = {}
    for conv_id, _, role, text in sorted(set(map(tuple, turns))):
        chats[conv_id] = (*chats.get(conv_id, ()), (role, text))
    prefixes = {chat[:length] for chat in chats.values() for length in range(len(chat))}
    ids_by_chat = {}
    for conv_id, chat in chats.items():
        ids_by_chat.setdefault(chat, []).append(conv_id)
    maximal_chats = (
        (chat, ids) for chat, ids in ids_by_chat.items() if chat not in prefixes
    )
    return sorted(
        (min(ids), len(chat), len(ids), render_chatml(chat))
        for chat, ids in maximal_chats
    )


def collect_chats(df):
    return values(df, "conv_id", "n_turns", "n_copies", "text")


def test_sample_chats_match_brute_force_without_python_udfs(spark, sample_dir):
    with recorded_writes() as written_dfs:
        result_df = formatted_chats(spark, sample_dir)
    assert collect_chats(result_df) == reference_deduplicate(
        sample(spark, sample_dir, "conversations").collect()
    )
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in map(plan_of, [*written_dfs, result_df])
    )


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_removes_prefix_and_exact_duplicates_regardless_of_turn_numbering(
    spark, part_turns
):
    rng, turns = random.Random(0), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(12), rng.randint(1, 7)))
        for index, number in enumerate(turn_numbers):
            turns.append(
                (conv_id, number, ["user", "assistant"][index % 2], rng.choice("aab"))
            )
    result_df = ChatFormatter(part_turns=part_turns).format(
        create_df(spark, SCHEMA, turns)
    )
    assert collect_chats(result_df) == reference_deduplicate(turns)


@pytest.mark.parametrize(
    "numbers", [(0, 1), (1000, 2000), range(3000), range(0, 10**12, 10**9)]
)
def test_returns_one_row_per_conversation_for_any_length_and_turn_numbering(
    spark, numbers
):
    messages = [
        (["user", "assistant"][n % 2], f"Line {n}") for n in range(len(numbers))
    ]
    turns = [(1, number, *message) for number, message in zip(numbers, messages)]
    prefix_turns = [
        (0, number, *message) for number, message in enumerate(messages[:-1])
    ]
    [row] = (
        ChatFormatter().format(create_df(spark, SCHEMA, turns + prefix_turns)).collect()
    )
    assert row[:4] == (1, len(messages), 1, render_chatml(messages))
    span_texts = [row.text[start:end] for start, end in row.trained_spans]
    assert span_texts == [f"{text}<|im_end|>\n" for _, text in messages[1::2]]


def test_formats_edge_case_turns_and_marks_training_spans(spark):
    long_text = "é🙂" * 100_000
    turns = [
        *[(1, 0, "user", "Hi")] * 2,
        *[(1, 1, "assistant", long_text)] * 2,
        (1, 2, None, None),
        (1, 3, "assistant", ""),
        (1, None, "system", "Be brief"),
        (2, 7, "system", "Be brief"),
        (3, 0, "user", "Be brief"),
        (4, 0, "user", "tie"),
        (4, 0, "user", "tied"),
        (None, 0, "user", "lost"),
    ]
    turns_df = with_conflicting_columns(create_df(spark, SCHEMA, turns))
    first_chat, other_role_chat, tied_chat = (
        ChatFormatter().format(turns_df).orderBy("conv_id").collect()
    )
    messages = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", long_text),
        ("unknown", ""),
    ]
    assert first_chat.text == render_chatml([*messages, ("assistant", "")])
    span_texts = [first_chat.text[start:end] for start, end in first_chat.trained_spans]
    assert span_texts == [f"{long_text}<|im_end|>\n", "<|im_end|>\n"]
    assert (other_role_chat.conv_id, other_role_chat.trained_spans) == (3, [])
    assert (tied_chat.conv_id, tied_chat.n_turns) == (4, 2)
    assert ChatFormatter().format(turns_df.limit(0)).collect() == []
