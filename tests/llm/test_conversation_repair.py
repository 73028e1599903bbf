"""Tests for conversation repair against brute-force and sequential references. All chat turns are synthetic."""

import random
import re
from itertools import product
from operator import add

import pytest
from pyspark.sql.functions import lit

from tests.llm.conversations import expected_repair_report
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    strained,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wearwatch.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from wearwatch.llm.repair_grammar import MUST_DELETE, EditCosts, RepairParser
from wearwatch.operators.series import MAX_SERIES_ROWS
from wearwatch.sources.tables import create_small_dataframe

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_repair(terminals, costs):
    """Find the minimum-cost repair by exhaustive search, with up to two insertions per position."""
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    steps = [insertions]
    for terminal in terminals:
        penalty = costs.truncated * terminal.isupper()
        keep_options = [
            (penalty, "K", terminal.lower()),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        steps += [
            [
                (costs.delete, "D", ""),
                *(keep_options if terminal != MUST_DELETE else []),
            ],
            insertions,
        ]
    repairs = [(0, "", "")]
    for options in steps:
        candidates = (tuple(map(add, *pair)) for pair in product(repairs, options))
        repairs = [
            repair for repair in candidates if re.fullmatch("s?(ua)*u?", repair[2])
        ]
    return min(repair for repair in repairs if re.fullmatch("(s?(ua)+)?", repair[2]))


def generate_conversation(conv_id, n_turns):
    rng = random.Random(conv_id)
    for turn in range(n_turns):
        role = rng.choice(
            [["user", "assistant"][turn % 2]] * 8
            + ["user", "system", "tool", "admin", "", None]
        )
        text = rng.choice(
            [f"Turn {turn}."] * 8
            + [f"Cut {turn}", "Again!", "Really? \n", " \t", "", None]
        )
        yield conv_id, rng.choice([turn] * 20 + [turn + 1, 3 * turn, None]), role, text


@pytest.fixture(scope="module")
def rows():
    edge_cases = [
        (None, index % 5, "user", text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT] * 2)
    ]
    ties = [(-1, None, "user", text) for text in ("b.", "a.")] + [
        (-2, 0, "user", "Same.")
    ] * 70
    return (
        [
            row
            for key in range(150)
            for row in generate_conversation(key, 700 if key == 7 else key % 31)
        ]
        + edge_cases
        + ties
    )


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(3, 4, 1, 2), EditCosts(1, 1, 1, 0), EditCosts(9, 9, 2, 1)],
)
def test_parser_matches_brute_force(costs):
    rng = random.Random(0)
    parser = RepairParser(costs)
    short_inputs = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("suaxU-", repeat=size)
    ]
    for terminals in [
        *short_inputs,
        *("".join(rng.choices("suuaaxSUA-", k=4)) for _ in range(12)),
    ]:
        assert parser.repair(terminals) == brute_force_repair(
            terminals, costs
        ), terminals


def test_repair_is_independent_of_split_point():
    rng = random.Random(1)
    parser = RepairParser(EditCosts(3, 4, 2, 1))
    terminals = "".join(rng.choices("suuaaxSUA-", k=40))
    for split in range(1, len(terminals)):
        assert parser.finish(
            [parser.parse(terminals[:split]), parser.parse(terminals[split:])]
        ) == parser.repair(terminals)


def test_report_matches_sequential_reference(spark, rows):
    turns = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    )
    turns = turns.withColumns(
        dict.fromkeys(["cost", "part", "turns", "conversation", "row_no"], lit("mine"))
    )
    expected_keys = spark.range(3, 160).toDF("conv_id")
    assert to_sorted_tuples(
        repair_report(repair_conversations(turns), expected_keys)
    ) == expected_repair_report(rows, range(3, 160))


def test_long_conversations_match_reference_when_split(spark, rows):
    session = strained(spark)
    session.conf.set(MAX_SERIES_ROWS, 300)
    repairs = repair_conversations(
        create_small_dataframe(session, rows, SCHEMA), part_turns=9
    )
    assert to_sorted_tuples(repair_report(repairs)) == expected_repair_report(rows)
    assert repairs.filter("conv_id = 7").count() == 78


def test_splitting_preserves_insertions(spark, rows):
    turns = create_small_dataframe(spark, rows, SCHEMA)
    costs = EditCosts(rerole=3, delete=3, insert=1, truncated=1)
    unsplit_df, split_df = (
        repair_report(repair_conversations(turns, costs, part_turns=size))
        for size in (1000, 4)
    )
    assert (
        to_sorted_tuples(unsplit_df) == to_sorted_tuples(split_df)
        and unsplit_df.filter("audit LIKE '%I' AND length(audit) > 9").count()
    )


def test_repaired_turns_match_worked_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And?"),
    ]
    turns = create_small_dataframe(
        spark,
        [("c", 2 * n, *turn) for n, turn in enumerate(messages)],
        f"chat string, {SCHEMA[16:]}",
    )
    repairs = repair_conversations(turns, EditCosts(insert=1), key="chat")
    assert to_sorted_tuples(repairs.drop("turns")) == [
        ("c", 0, True, 4, 0, 1, 0, 3, 4, "KKDIKR")
    ]
    assert to_sorted_tuples(
        repaired_turns(repairs, "chat"), "place", "turn", "role", "text", "edit"
    ) == [
        (0, 0, "system", "Be brief.", "K"),
        (1, 2, "user", "Hi!", "K"),
        (2, None, "assistant", "", "I"),
        (3, 6, "user", "Hello.", "K"),
        (4, 8, "assistant", "And?", "R"),
    ]


def test_accepts_empty_input_and_rejects_invalid_costs(spark):
    assert (
        repair_report(
            repair_conversations(create_small_dataframe(spark, [], SCHEMA))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
