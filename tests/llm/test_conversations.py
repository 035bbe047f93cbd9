"""Tests for conversation repair. All chat turns are synthetic."""

from itertools import accumulate
from random import Random

import pytest

from doorstep.llm import speculation
from doorstep.llm.conversations import (
    repair_conversations,
    repaired_turns,
    summarize_repairs,
)
from doorstep.llm.speculation import rerun, compute_state_paths
from doorstep.llm.trellis import EditCosts
from tests.llm.chats import brute_force_summaries
from tests.llm.corpus import collect_column_by_id, table, with_conflicting_columns
from tests.rows import values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# Transition table: symbol 0 toggles the state, and symbol 1 resets it to 1.
FLIP_OR_RESET = [[1, 1], [0, 1]]


def summaries(edits_df):
    return {
        conv_id: tuple(metrics)
        for conv_id, *metrics in summarize_repairs(edits_df).collect()
    }


def test_rerun_stops_when_it_converges_with_previous_path():
    assert rerun(FLIP_OR_RESET, [0, 1, 0, 0], 0) == [0, 1, 1, 0, 1]
    assert rerun(FLIP_OR_RESET, [0, 1, None, None], 1, earlier=[0, 1, 1, 0, 1]) == [
        1,
        0,
        1,
        0,
        1,
    ]


@pytest.mark.parametrize("symbols, passes", [([0, 1, 1], 1), ([0, 0, 0], 2)])
def test_state_paths_need_few_fix_up_passes_with_or_without_resets(
    spark, monkeypatch, symbols, passes
):
    original_fix_up, calls = speculation._fix_up, []
    monkeypatch.setattr(
        speculation, "_fix_up", lambda *args: calls.append(1) or original_fix_up(*args)
    )
    chunks_df = table(
        spark,
        "sequence long, chunk long, symbols array<int>",
        [(7, i, symbols) for i in range(20)],
    )
    paths = collect_column_by_id(
        compute_state_paths(chunks_df, FLIP_OR_RESET, start=0, patience=1),
        "path",
        key="chunk",
    )
    expected_path = list(
        accumulate(
            symbols * 20, lambda state, symbol: FLIP_OR_RESET[state][symbol], initial=0
        )
    )
    assert (
        paths == [expected_path[3 * i : 3 * i + 4] for i in range(20)]
        and len(calls) == passes
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (2, "assistant", "Hello!"),
        (3, "user", " \t"),
        (4, "user", "Why?"),
        (4, "user", "Why?"),
        (5, "user", "Because of"),
        (6, "user", "Thanks."),
    ]
    edits_df = repair_conversations(
        table(spark, TURN_SCHEMA, [(1, *row) for row in turns])
    )
    # For the last two turns, edit sequences DR and RKI both cost 5; DR wins the tie by sorting first.
    assert summaries(edits_df)[1][:-1] == (1, 1, 1, 1, 5, 13, "KIKDKDDR")
    assert values(repaired_turns(edits_df), "role", "text", by="step") == [
        ("system", "Be brief."),
        ("user", ""),
        ("assistant", "Hello!"),
        ("user", "Why?"),
        ("assistant", "Thanks."),
    ]


@pytest.mark.parametrize(
    "chunk_turns, prices",
    [(2, EditCosts()), (256, EditCosts()), (9, EditCosts(3, 2, 1, 2))],
)
def test_repair_matches_brute_force_for_any_chunk_size(spark, chunk_turns, prices):
    rng = Random(4)
    roles = ["user"] * 3 + ["assistant"] * 3 + ["system", "tool"]
    endings = [".", "?", "! \n", "", ","]
    turns = [
        (
            conv_id,
            rng.randrange(14),
            rng.choice(roles),
            rng.choice([*"abcdefgh", ""]) + rng.choice(endings),
        )
        for conv_id in range(400)
        for _ in range(rng.randrange(1, 12))
    ]
    edits_df = repair_conversations(
        table(spark, TURN_SCHEMA, turns), prices, chunk_turns
    )
    assert summaries(edits_df) == brute_force_summaries(turns, prices)


def test_repairs_same_role_and_duplicate_turns_across_chunks(spark):
    same_role_turns = [(1, turn, "user", f"Line {turn}.") for turn in range(61)]
    duplicate_turns = [(2, turn, "assistant", "Again.") for turn in range(1, 60)] + [
        (2, 0, "user", "So?"),
        (2, 99, "user", "Oh."),
    ]
    edits_df = repair_conversations(
        table(spark, TURN_SCHEMA, same_role_turns + duplicate_turns), chunk_turns=7
    )
    assert summaries(edits_df) == brute_force_summaries(
        same_role_turns + duplicate_turns
    )


def test_handles_edge_case_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_prefix = "The same opening, " * 50_000
    turns = [
        (1, None, None, None),
        (1, None, None, None),
        (2, 5, "user", f"{long_prefix}b."),
        (2, 5, "user", f"{long_prefix}a."),
        (2, None, "superuser", "Ends in a wide space. "),
        *[(3, -4, "user", "Hi.")] * 40,
        (3, 9, "", "No role."),
        (None, 0, "User", "é!"),
        (None, 1, "a", "\U0001f600?"),
    ]
    conflicting_df = with_conflicting_columns(
        table(spark, TURN_SCHEMA, turns),
        "key content fault edit cost position step chunk",
    )
    assert summaries(repair_conversations(conflicting_df)) == brute_force_summaries(
        turns
    )
    assert summaries(repair_conversations(table(spark, TURN_SCHEMA, []))) == {}
