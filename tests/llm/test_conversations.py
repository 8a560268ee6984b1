"""All conversations in these tests are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import conversations
from statloom.llm.auction import compute_prices
from statloom.llm.conversations import (
    COUNT_COLUMNS,
    repair_conversations,
    explode_repaired_turns,
)
from statloom.llm.turn_lattice import (
    EMPTY,
    END_MARKER,
    FAULTS,
    ROLES,
    STATES,
    EditCosts,
    TurnLattice,
)

SPEAKERS = ("user", "assistant")
EDGE_CASE_TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Why? \n"),
    (1, 2, "assistant", "Because!"),
    (2, 0, "assistant", "Hello."),
    (2, 0, "assistant", "Hello."),
    (2, 5, "user", "And then I"),
    (2, None, "user", " \t\r\n\v\f"),
    (3, None, None, None),
    (3, None, None, "Who said this?"),
    (4, 7, "user", "Second by its text."),
    (4, 7, "user", "First by its text."),
    (4, -3, "Tool", "Ends in a wide mark。"),
    (4, 9, "agent", "x" * 2_000_000 + "."),
    (5, 0, "system", "Alone."),
    (None, 0, "user", "No id."),
    (None, 1, "", ""),
]


def find_min_cost_edits(turn_kinds, costs=EditCosts()):
    """Return (cost, audit, repaired turns) from a best-first search over all edits of (role, fault) pairs.

    Candidate role sequences are validated with a regex.
    """
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, roles, turns = heapq.heappop(queue)
        if pos == len(turn_kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, turns
        if (pos, roles[-1:]) in visited:
            continue
        visited.add((pos, roles[-1:]))
        edits = [("I", role, costs.insert) for role in SPEAKERS]
        if pos < len(turn_kinds):
            role, fault = turn_kinds[pos]
            edits.append(("D", "", costs.delete))
            if fault not in "bd":
                penalty = costs.truncated * (fault == "t")
                edits += [
                    ("K", role or "?", penalty),
                    *(("R", speaker, costs.rerole + penalty) for speaker in SPEAKERS),
                ]
        for edit, role, edit_cost in edits:
            if re.fullmatch("s?(ua)*u?", roles + role[:1]):
                emitted = (
                    () if edit == "D" else ((edit, None if edit == "I" else pos, role),)
                )
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        audit + edit,
                        pos + (edit != "I"),
                        roles + role[:1],
                        turns + emitted,
                    ),
                )


def reference_report(turns):
    """Return the expected counts, audit string and repaired turns for one conversation's (turn, role, text) rows."""
    turns, turn_kinds = (
        sorted(turns, key=lambda row: [(value is not None, value) for value in row]),
        [],
    )
    for pos, (_, role, text) in enumerate(turns):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        previous = [row[1:] for row in turns[:pos]]
        fault = (
            "b"
            if not stripped
            else (
                "d"
                if (role, text) in previous
                else "-" if stripped[-1] in ".!?" else "t"
            )
        )
        turn_kinds.append((role, fault))
    turn_numbers = {number for number, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise((role or "?")[0] for role, _ in turn_kinds)
    )
    cost, audit, edited = find_min_cost_edits(turn_kinds)
    turns_by_pos = {None: (None, None, ""), **dict(enumerate(turns))}
    repaired = [
        (turns_by_pos[pos][0], role, turns_by_pos[pos][2], edit)
        for edit, pos, role in edited
    ]
    return (
        [
            gaps,
            *(sum(fault == code for _, fault in turn_kinds) for code in "bdt"),
            n_illegal,
            cost,
        ],
        audit,
        repaired,
    )


def random_turns(n_conversations, max_turns):
    rng = random.Random(4)
    texts = [
        None,
        " ",
        *(f"Line {n}{end}" for n in range(12) for end in ("", ".", "? ")),
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(60)]),
            rng.choice([*SPEAKERS * 4, "system"]),
            rng.choice(texts),
        )
        for conv_id in range(100, 100 + n_conversations)
        for _ in range(rng.randint(1, max_turns))
    ]


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(3)
    return turns_df.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in ("key", "part", "turns", "seen", "position")
        ),
    )


def assert_matches_reference(repaired_df, rows):
    input_turns = defaultdict(list)
    parts = defaultdict(list)
    for conv_id, *turn in rows:
        input_turns[conv_id].append(tuple(turn))
    for part in repaired_df.orderBy("part").collect():
        parts[part.conv_id].append(part)
    assert parts.keys() == input_turns.keys()
    for conv_id, group in parts.items():
        assert [(part.part, part.n_parts) for part in group] == [
            (i, len(group)) for i in range(len(group))
        ]
        counts = [sum(part[name] for part in group) for name in COUNT_COLUMNS]
        turns = [t for part in group for t in part.turns]
        assert (
            counts,
            "".join(part.audit for part in group),
            turns,
        ) == reference_report(input_turns[conv_id])
    return parts


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.tuples(st.sampled_from(ROLES), st.sampled_from(FAULTS)), max_size=40),
    st.data(),
)
def test_auction_matches_best_first_search(turn_kinds, data):
    costs = data.draw(
        st.just(EditCosts()) | st.builds(EditCosts, *[st.integers(1, 12)] * 4)
    )
    actual = TurnLattice(costs).repair(
        "".join(role + fault for role, fault in turn_kinds) + END_MARKER
    )
    assert actual[:2] == find_min_cost_edits(turn_kinds, costs)[:2]


def test_converged_prices_certify_optimal_repair():
    lattice = TurnLattice(EditCosts())
    pattern = "a-u-utabs-u-u-ad?-" * 5 + END_MARKER
    layers = lattice._layers_of(pattern)
    prices = compute_prices(layers, STATES, EMPTY)
    for layer, (entry_prices, exit_prices) in zip(layers, pairwise(prices)):
        assert all(
            entry_prices[arc.entry] <= arc.cost + exit_prices[arc.exit]
            for arcs in layer
            for arc in arcs
        )
    assert prices[0][EMPTY] == lattice.repair(pattern).cost and prices[-1][EMPTY] == 0


def test_edge_case_and_random_conversations_match_reference(spark):
    rows = EDGE_CASE_TURNS + random_turns(150, 12)
    parts = assert_matches_reference(
        repair_conversations(make_turns_df(spark, rows)), rows
    )
    expected = {1: ("KKK", 0), 2: ("DIKDD", 15), 5: ("D", 4), None: ("KDI", 7)}
    assert {
        conv_id: (parts[conv_id][0].audit, parts[conv_id][0].cost)
        for conv_id in expected
    } == expected


@pytest.mark.usefixtures("as_if_large")
def test_long_conversations_repaired_in_parts_match_reference(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 3)
    monkeypatch.setattr(conversations, "JOINED_PARTS", 6)
    rows = EDGE_CASE_TURNS + random_turns(25, 100) + [(None, 1, "user", "Again.")] * 40
    parts = assert_matches_reference(
        repair_conversations(make_turns_df(spark, rows)), rows
    )
    assert max(map(len, parts.values())) > 6


def test_explode_repaired_turns_returns_one_row_per_turn(spark):
    rows = [
        (1, 2**63 - 1, "user", "Late."),
        (1, -(2**63), "user", "Early."),
        (2, 0, "user", "Anyone?"),
    ]
    repaired_df = repair_conversations(make_turns_df(spark, rows))
    assert sorted(explode_repaired_turns(repaired_df).collect()) == [
        (1, 0, 0, -(2**63), "user", "Early.", "K"),
        (1, 0, 1, 2**63 - 1, "assistant", "Late.", "R"),
        (2, 0, 0, 0, "user", "Anyone?", "K"),
        (2, 0, 1, None, "assistant", "", "I"),
    ]
    assert dict(repaired_df.select("conv_id", "gaps").collect()) == {1: None, 2: 0}


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert repair_conversations(make_turns_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        EditCosts(insert=0)
