"""Deterministic weighted finite-state transducers and their composition (Mohri, Pereira and Riley, 2002)."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# The next state, the output symbol, and the names of the weights to add. Weights are referenced by name so that
# their values can be fitted after the transducers have been composed.
Arc = tuple[Hashable, str, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """A transition table mapping each state id and input symbol to an arc. State 0 is initial; all states are final."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def build(
        cls,
        alphabet: Sequence[str],
        initial_state: Hashable,
        transition: Callable[[Hashable, str], Arc],
    ) -> Transducer:
        """Build the transition table for all states reachable from ``initial_state`` via ``transition``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weights = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, weights
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into ``other`` and adds the weights of both."""

        def transition(state: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate_symbol, first_weights = self.arcs[state[0]][
                symbol
            ]
            second_state, output, second_weights = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weights + second_weights

        return Transducer.build(list(self.arcs[0]), (0, 0), transition)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, tuple[str, ...]]]:
        """Yield the output symbol and weight names of each arc traversed while reading ``symbols``."""
        state = 0
        for symbol in symbols:
            state, output, weights = self.arcs[state][symbol]
            yield output, weights
