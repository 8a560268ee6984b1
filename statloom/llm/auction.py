"""Shortest paths through a lattice with integer costs, using the auction algorithm (Bertsekas 1991).

Each node has a price that never exceeds the cost of an outgoing arc plus the price of that arc's target. An arc is
*tight* when the two are equal. The path from the origin is extended along a tight arc if one exists; otherwise the
price of its last node is raised and the path is contracted. Once it reaches the destination, the prices along it equal
the cost-to-go, and every shortest path consists of tight arcs.

The path is always extended along the first tight arc. Prices only increase, so a skipped arc does not become tight
later, and following the first tight arcs yields the lexicographically smallest labels among all shortest paths.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Auction runtime is quadratic in the number of layers, so long lattices are priced in segments of this size.
AUCTION_LAYERS = 12


class Arc(NamedTuple):
    """A transition across one layer, from state ``entry`` to state ``exit``."""

    entry: int
    label: str
    exit: int
    cost: int


# Outgoing arcs for each state, sorted by label. Each state's labels must be prefix-free.
Layer = Sequence[Sequence[Arc]]


def build_layer(arcs: Iterable[Arc], n_states: int) -> Layer:
    """Build a layer by sorting the arcs and grouping them by entry state."""
    sorted_arcs = sorted(arcs)
    return [
        [arc for arc in sorted_arcs if arc.entry == state] for state in range(n_states)
    ]


def find_shortest_paths(
    layers: Sequence[Layer], entry_states: Sequence[int], exit_state: int
) -> list[Arc]:
    """Return the shortest path from each entry state that can reach ``exit_state``, collapsed into a single arc.

    The arc's label concatenates the labels along the path. Ties go to the lexicographically smallest label.
    """
    prices = compute_prices(layers, entry_states, exit_state)
    feasible_entries = (entry for entry in entry_states if prices[0][entry] < math.inf)
    return [
        Arc(entry, _trace_path(layers, prices, entry), exit_state, prices[0][entry])
        for entry in feasible_entries
    ]


def crossings(layers: Sequence[Layer]) -> list[Arc]:
    """Return the sorted arcs of a single layer that can replace ``layers`` in a longer lattice."""
    states = range(len(layers[0]))
    return sorted(
        arc
        for exit_state in states
        for arc in find_shortest_paths(layers, states, exit_state)
    )


def compute_prices(
    layers: Sequence[Layer], entry_states: Sequence[int], exit_state: int
) -> list[list[float]]:
    """Compute each state's price at every layer boundary. An infinite price means the exit is unreachable.

    Segments are processed in reverse, each running auctions from all its states against the next segment's prices.
    """
    states = range(len(layers[0]))
    prices = [[] for _ in layers] + [
        [0 if state == exit_state else math.inf for state in states]
    ]
    for start in reversed(range(0, len(layers), AUCTION_LAYERS)):
        stop = min(start + AUCTION_LAYERS, len(layers))
        for layer_index in reversed(range(start, stop)):
            min_cost = min(arc.cost for arcs in layers[layer_index] for arc in arcs)
            prices[layer_index] = [min(prices[layer_index + 1]) + min_cost] * len(
                states
            )
        for origin in states if start else entry_states:
            _run_auction(layers, prices, start, stop, origin)
    return prices


def _run_auction(
    layers: Sequence[Layer],
    prices: list[list[float]],
    start: int,
    stop: int,
    origin: int,
) -> None:
    path = [origin]
    while (layer_index := start + len(path) - 1) < stop and prices[start][
        origin
    ] < math.inf:
        best_price = math.inf
        successor = None
        next_prices = prices[layer_index + 1]
        for _, _, state, cost in layers[layer_index][path[-1]]:
            if cost + next_prices[state] < best_price:
                best_price = cost + next_prices[state]
                successor = state
        if prices[layer_index][path[-1]] == best_price:
            path.append(successor)
        else:
            prices[layer_index][path[-1]] = best_price
            if len(path) > 1:
                path.pop()


def _trace_path(layers: Sequence[Layer], prices: list[list[float]], state: int) -> str:
    labels = []
    for layer, curr_prices, next_prices in zip(layers, prices, prices[1:]):
        _, label, state, _ = next(
            arc
            for arc in layer[state]
            if curr_prices[state] == arc.cost + next_prices[arc.exit]
        )
        labels.append(label)
    return "".join(labels)
