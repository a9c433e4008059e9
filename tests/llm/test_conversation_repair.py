"""Tests for conversation repair against a brute-force reference. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baitwise.llm import derivations
from baitwise.llm.conversation_repair import (
    repair_conversations,
    compute_transcript_digests,
)
from baitwise.llm.turn_edits import EditCosts, shape_spans
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain_repair import find_min_cost_repair, reference_repair

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHEAP_INSERT_COSTS = EditCosts(rerole=2, delete=3, insert=1, truncated=2)


@settings(max_examples=300, deadline=None)
@given(
    st.text("suaoSUAx", max_size=7),
    st.sampled_from([EditCosts(), CHEAP_INSERT_COSTS, EditCosts(1, 1, 1, 0)]),
)
def test_search_finds_min_cost_edits_and_breaks_ties_by_audit(shape, costs):
    errors = [
        "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
        for symbol in shape
    ]
    cost, audit, _ = find_min_cost_repair(
        [(symbol.lower(), "") for symbol in shape], errors, costs
    )
    (goal,) = shape_spans(f"{shape}$", costs, True)
    assert (goal.cost, goal.audit) == (cost, f"{audit}$")


def test_search_never_pops_items_costlier_than_goal(monkeypatch):
    popped, original_pop = [], derivations.heappop

    def spy_pop(heap):
        popped.append(original_pop(heap))
        return popped[-1]

    monkeypatch.setattr(derivations, "heappop", spy_pop)
    (goal,) = shape_spans("ua" * 20 + "uu" + "ua" * 20 + "$", EditCosts(), True)
    priorities = [item[:3] for item in popped]
    assert priorities == sorted(priorities) and priorities[-1][0] == goal.cost == 1


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because! \n"),
        (1, 5, "user", " \t"),
        (1, 6, "assistant", "And then"),
    ]
    expected_ids = make_df(spark, [(1,), (2,)], "conv_id bigint")
    turns, reports = repair_conversations(
        make_df(spark, rows, TURNS_SCHEMA), expected=expected_ids
    )
    assert_same_rows(
        reports, [(1, 2, 1, 1, 1, 3, 7, "KKDRDD"), (2, 0, 0, 0, 0, 0, 0, "")]
    )
    assert sorted(collect_rows(turns)) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Why?", "K", 1),
        (1, 2, "assistant", "Because! \n", "R", 2),
    ]
    digest = hashlib.sha256(
        b"system:Be brief.\nuser:Why?\nassistant:Because! \n"
    ).hexdigest()
    assert collect_rows(compute_transcript_digests(turns)) == [(1, digest)]


@pytest.mark.parametrize(
    ("costs", "block_size"), [(EditCosts(), 512), (CHEAP_INSERT_COSTS, 2)]
)
def test_edge_case_repairs_match_reference_for_any_block_size(
    spark, as_at_scale, costs, block_size
):
    rng = random.Random(block_size)
    roles = [*["user", "assistant"] * 4, "system", "agent", "User", "", None]
    texts = [
        *(f"Line {number}." for number in range(30)),
        "So? ",
        "No!\n",
        *EDGE_CASE_TEXTS[:8],
    ]
    conversations = {
        conv_id: [
            (rng.choice([None, *range(-2, 7)]), rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randrange(1, 8))
        ]
        for conv_id in [None, *range(300)]
    }
    conversations[0] *= 3
    conversations[1] = [
        (1, "user", EDGE_CASE_TEXTS[-1] + suffix) for suffix in ("b.", "a.", "b.")
    ]
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    input_df = with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "conversation", "digest", "cost", "block"
    )
    turns, reports = repair_conversations(
        input_df.repartition(3), costs, block_size=block_size
    )

    expected = {
        conv_id: reference_repair(conv_rows, costs)
        for conv_id, conv_rows in conversations.items()
    }
    assert_same_rows(
        reports, [(conv_id, *metrics) for conv_id, (metrics, _) in expected.items()]
    )
    expected_turns = [
        (conv_id, n, *turn)
        for conv_id, (_, messages) in expected.items()
        for n, turn in enumerate(messages)
    ]
    assert_same_rows(turns.select("conv_id", "turn", "role", "text"), expected_turns)


def test_skewed_conversation_is_repaired_across_blocks(spark, capsys):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(6000) if n != 511
    ]
    rows += [(2, 0, "user", "Again.")] * 3000
    turns, reports = repair_conversations(make_df(spark, rows, TURNS_SCHEMA))
    long_conv_report = (1, 1, 0, 0, 0, 1, 2, "K" * 510 + "D" + "K" * 5488)
    assert_same_rows(
        reports, [long_conv_report, (2, 0, 0, 2999, 0, 2999, 6000, "D" * 3000)]
    )
    retained_turns = [n for n in range(6000) if n not in (510, 511)]
    assert sorted(collect_rows(turns.select("turn", "source_turn"))) == list(
        enumerate(retained_turns)
    )
    # A window function would shuffle all of a conversation's blocks and their rows into one task.
    turns.explain()
    assert "Window" not in capsys.readouterr().out


def test_empty_input(spark):
    turns, reports = repair_conversations(make_df(spark, [], TURNS_SCHEMA))
    assert compute_transcript_digests(turns).count() == reports.count() == 0
