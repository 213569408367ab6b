"""Deterministic weighted finite-state transducers, and their composition.

Each arc reads one symbol, writes one symbol and carries a weight; weights multiply.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer where ``arcs[state][symbol]`` is (next state, output, weight). Starts in state 0."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def build(
        cls,
        start: Hashable,
        num_symbols: int,
        transition: Callable[[Hashable, int], Arc],
    ) -> Transducer:
        """Build the arc table from ``transition(state, symbol)`` for states reachable from ``start``."""
        states, state_ids, table = [start], {start: 0}, []
        while len(table) < len(states):
            row = []
            for symbol in range(num_symbols):
                next_state, output, weight = transition(states[len(table)], symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                row.append((state_ids[next_state], int(output), weight))
            table.append(tuple(row))
        return cls(tuple(table))

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer equivalent to applying ``other`` to this transducer's output."""

        def transition(state_pair: tuple[int, int], symbol: int) -> Arc:
            next_state, intermediate, weight = self.arcs[state_pair[0]][symbol]
            other_next_state, output, other_weight = other.arcs[state_pair[1]][
                intermediate
            ]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.build((0, 0), len(self.arcs[0]), transition)

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
