"""Tests for chat repair. All chat turns and their faults are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from closecast.llm.chat_repair import ChatRepairer, summarise
from closecast.llm.role_grammar import EditCosts, find_min_cost_path, passages
from closecast.runtime import materialize, settings
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, plan_of, values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES_BY_INITIAL = {"u": "user", "a": "assistant"}


def find_best_alignment(initials, conditions):
    """Return the minimum ``(cost, audit, roles)`` over alignments to all valid role sequences."""

    @cache
    def align(index, target):
        candidates = [(0, "")] if index == len(initials) and not target else []
        transitions = (
            [(2, "I", index, target[1:])] if target[:1] in ROLES_BY_INITIAL else []
        )
        if index < len(initials):
            transitions.append((3, "D", index + 1, target))
            penalty = conditions[index] == "t"
            if target and conditions[index] != "x":
                transitions += [(penalty, "K", index + 1, target[1:])] * (
                    target[0] == initials[index]
                )
                transitions += [(2 + penalty, "R", index + 1, target[1:])] * (
                    target[0] != "s"
                )
        for cost, edit, *next_state in transitions:
            candidates.append(
                (cost + align(*next_state)[0], edit + align(*next_state)[1])
            )
        return min(candidates, default=(10**9, ""))

    targets = [
        "",
        *(s + "ua" * n for s in ("", "s") for n in range(1, len(initials) + 1)),
    ]
    return min((*align(0, target), target) for target in targets)


def reference_summary(rows):
    """Return the expected ``summarise`` output for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row))
    faults = []
    for index, (_, role, text) in enumerate(rows):
        chars = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        faults.append(
            "b"
            if not chars
            else "d" if is_duplicate else "." if chars[-1] in ".!?" else "t"
        )
    initials = "".join(role[:1] or " " for _, role, _ in rows)
    cost, audit, target = find_best_alignment(
        initials, re.sub("[bd]", "x", "".join(faults))
    )
    source_rows = iter(rows)
    target_initials = iter(target)
    lines = []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(source_rows)
        if edit != "D":
            initial = next(target_initials)
            lines.append(f"{role if edit == 'K' else ROLES_BY_INITIAL[initial]}:{text}")
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_summaries(rows):
    conv_ids = sorted({row[0] for row in rows} - {None})
    return [
        (conv_id, *reference_summary([row[1:] for row in rows if row[0] == conv_id]))
        for conv_id in conv_ids
    ]


def test_parser_finds_optimal_repair_for_whole_and_chunked_short_chats():
    turn_types = [*product("sua ", ".t"), ("u", "x")]
    for turns in (
        turns for size in range(1, 5) for turns in product(turn_types, repeat=size)
    ):
        initials, conditions = map("".join, zip(*turns))
        [full_path] = passages(initials, conditions, True, True, EditCosts())
        actual = full_path.cost, full_path.audit, full_path.roles.replace("-", "")
        assert actual == find_best_alignment(initials, conditions)
        if len(turns) == 3:
            chunks = [
                passages(*turn, n == 0, n == 2, EditCosts())
                for n, turn in enumerate(turns)
            ]
            assert (
                "".join(step.audit for step in find_min_cost_path(chunks))
                == full_path.audit
            )


def test_each_edit_reports_turn_fault_and_cost(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("tool", "Hello"),
    ]
    turns += [("user", " \n"), ("assistant", "Bye! ")]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, 10 * n, *turn) for n, turn in enumerate(turns)]
    )
    assert values(ChatRepairer().edit(turns_df).drop("conv_id")) == [
        (0, "K", 0, "system", "system", "Be brief.", None, 0),
        (1, "K", 10, "user", "user", "Hi?", None, 0),
        (2, "D", 20, "user", None, "Hi?", "duplicate", 3),
        (3, "D", 30, "tool", None, "Hello", "truncated", 3),
        (4, "D", 40, "user", None, " \n", "blank", 3),
        (5, "K", 50, "assistant", "assistant", "Bye! ", None, 0),
    ]
    # With a higher deletion cost, KKDIRDK and KKDRDIK tie; the tie is broken lexicographically.
    repaired_df = (
        ChatRepairer(EditCosts(delete=9))
        .repair(turns_df)
        .orderBy("turn")
        .select("role", "text")
    )
    assert repaired_df.collect()[2:] == [
        ("assistant", ""),
        ("user", "Hello"),
        ("assistant", "Bye! "),
    ]


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_edge_case_conversations_match_brute_force_for_any_chunk_size(
    spark, part_turns
):
    rng = random.Random(11)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "",
        None,
        "User",
        "agent",
        "🙂",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes.",
        "No!\t",
        "Why?",
        "So.\xa0",
        *(f"Line {n}." for n in range(20)),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 30)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(80)]
        for _ in range(rng.randrange(1, 14) if conv_id else 90)
    ]
    rows += [
        *rows[::9],
        (500, None, None, None),
        (501, 1, "user", "long " * 300_000 + "."),
    ]
    turns_df = with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows)).withColumn(
        "seen", F.lit(1)
    )
    repairer = ChatRepairer(part_turns=part_turns)
    turns_df = turns_df.repartition(3)
    summary = values(repairer.summary(turns_df))
    assert (
        summary
        == values(summarise(repairer.edit(turns_df)))
        == reference_summaries(rows)
    )


def test_summary_shuffles_and_parses_short_conversations_once(spark):
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, 0, "user", "Hi."), (2, 0, "user", "Hello.")]
    )
    plan = plan_of(ChatRepairer().summary(turns_df))
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
    ) == (1, 1, 0)


def test_long_conversation_with_missing_turn_needs_one_insertion(spark):
    turns_df = spark.range(30_000).filter("id != 12345")
    role_expr = "if(id % 2 = 0, 'user', 'assistant')"
    turns_df = turns_df.selectExpr(
        "1 AS conv_id", "id AS turn", f"{role_expr} AS role", "id || '.' AS text"
    )
    [row] = summarise(ChatRepairer().edit(turns_df)).collect()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2)
    assert row.audit == "K" * 12_345 + "I" + "K" * 17_654


def test_empty_input_returns_no_rows(spark):
    assert summarise(ChatRepairer().edit(create_df(spark, TURN_SCHEMA, []))).isEmpty()


def test_summary_is_independent_of_arrow_batch_boundaries(spark):
    # These conversations are synthetic test data.
    rows = [
        (1, 0, "user", " "),
        (1, 3, "assistant", "Yes"),
        (1, 7, "assistant", "Néé."),
    ]
    rows += [(2, None, "user", "Hi."), (2, 2, "", "Well?"), (3, 0, "user", "")]
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    edits_df = materialize(ChatRepairer().edit(turns_df))
    baseline = values(summarise(edits_df))
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        assert values(summarise(edits_df)) == baseline
    assert [row[:2] for row in baseline] == [(1, 5), (2, 0), (3, 0)]
