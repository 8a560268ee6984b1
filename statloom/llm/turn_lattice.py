"""An edit lattice for repairing malformed conversations, with one layer per turn.

A well-formed conversation is empty, or has an optional system turn followed by one or more pairs of user and
assistant turns. Each turn is encoded as two characters, a role code and a fault code, and a *pattern* concatenates
the codes of consecutive turns. The edits are Keep, Rerole, Delete and Insert, abbreviated to K, R, D and I.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, product
from typing import NamedTuple

from statloom.llm.auction import Arc, Layer, find_shortest_paths, crossings, build_layer

SYSTEM, USER, ASSISTANT, OTHER = ROLES = "sua?"
SOUND, BLANK, DUPLICATE, TRUNCATED = FAULTS = "-bdt"
# Marks the end of a conversation. Its layer connects every accepting state back to EMPTY.
END_MARKER = "$$"

EMPTY, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
_TRANSITIONS = {
    (EMPTY, SYSTEM): INSTRUCTED,
    (EMPTY, USER): ASKED,
    (INSTRUCTED, USER): ASKED,
    (ASKED, ASSISTANT): ANSWERED,
    (ANSWERED, USER): ASKED,
}
# A third consecutive insertion would only return to the state reached by the first.
_MOST_INSERTIONS = 2
FIRST_CHOICE = ord("A")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a ``truncated`` turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self))
            or not self.insert
        ):
            raise ValueError(
                f"costs must be whole numbers from 0 up, and that of inserting at least 1: {self}"
            )


class Repair(NamedTuple):
    """A minimum-cost edit sequence, with the edit, index in the pattern and new role of each output turn."""

    cost: int
    audit: str
    turns: list[tuple[str, int | None, str | None]]


class TurnLattice:
    """Precomputed lattice layers for every combination of role and fault, given a set of edit costs."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._layers = {
            kind: self._layer(*kind)
            for kind in (*product(ROLES, FAULTS), tuple(END_MARKER))
        }

    def repair(
        self, pattern: str, entry_state: int = EMPTY, exit_state: int = EMPTY
    ) -> Repair:
        """Find the minimum-cost edit sequence between two states, breaking ties alphabetically."""
        (path,) = find_shortest_paths(
            self._layers_of(pattern), [entry_state], exit_state
        )
        turns, turn_index, state = [], 0, entry_state
        for edit in path.label:
            if edit != "D":
                role = None if edit == "K" else _expected_role(state)
                turns.append((edit, None if edit == "I" else turn_index, role))
                state = _TRANSITIONS[
                    state, role[0] if role else pattern[2 * turn_index]
                ]
            turn_index += edit != "I"
        return Repair(path.cost, path.label, turns)

    def crossings(self, pattern: str) -> list[Arc]:
        """Find the minimum-cost edits between all pairs of states, for a segment whose neighbours are unknown."""
        return crossings(self._layers_of(pattern))

    def _layers_of(self, pattern: str) -> list[Layer]:
        return [self._layers[kind] for kind in batched(pattern, 2)]

    def _layer(self, role: str, fault: str) -> Layer:
        """Build the layer for a turn. Each arc is one edit of the turn plus any insertions before it."""
        best: dict[tuple[int, int], tuple[int, str]] = {}
        for source in STATES:
            state = source
            for n_inserted in range(_MOST_INSERTIONS + 1):
                for edit, target, cost in self._edits(state, role, fault):
                    candidate = (
                        n_inserted * self.costs.insert + cost,
                        "I" * n_inserted + edit,
                    )
                    best[source, target] = min(
                        candidate, best.get((source, target), candidate)
                    )
                state = _TRANSITIONS[state, _expected_role(state)[0]]
        return build_layer(
            (
                Arc(source, label, target, cost)
                for (source, target), (cost, label) in best.items()
            ),
            len(STATES),
        )

    def _edits(
        self, state: int, role: str, fault: str
    ) -> Iterator[tuple[str, int, int]]:
        if role + fault == END_MARKER:
            if state in (EMPTY, ANSWERED):
                yield "", EMPTY, 0
            return
        yield "D", state, self.costs.delete
        if fault in (SOUND, TRUNCATED):
            penalty = self.costs.truncated if fault == TRUNCATED else 0
            yield "R", _TRANSITIONS[
                state, _expected_role(state)[0]
            ], self.costs.rerole + penalty
            if (state, role) in _TRANSITIONS:
                yield "K", _TRANSITIONS[state, role], penalty


def join_crossings(segments: Sequence[Sequence[Arc]]) -> list[Arc]:
    """Merge the crossings (minimum-cost paths between all pairs of states) of consecutive segments.

    Each label has one letter per segment, whose offset from ``FIRST_CHOICE`` is the index of the arc taken. The arcs
    are sorted, so these labels sort in the same order as the edit sequences they represent.
    """
    relabelled = (
        [arc._replace(label=chr(code)) for code, arc in enumerate(arcs, FIRST_CHOICE)]
        for arcs in segments
    )
    return crossings([build_layer(arcs, len(STATES)) for arcs in relabelled])


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"
