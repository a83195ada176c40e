"""Weighted finite-state transducers that rewrite one symbol at a time (Mohri, 1997).

A transducer is defined by a transition function that maps a state and a symbol to an arc.
Composition feeds each transducer's output into the next and multiplies their weights. The result
is compiled into transition tables, so running a whole cascade costs one lookup per symbol.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Arc(NamedTuple):
    """A transition's next state, output symbol and weight."""

    state: Hashable
    output: int
    weight: float = 1.0


# The initial state is always 0.
TransitionFunction = Callable[[Hashable, int], Arc]


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as transition tables indexed by state and input symbol."""

    next_state: list[list[int]]
    output: np.ndarray
    weight: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight of the arc taken for each input symbol."""
        transitions = self.next_state
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        states = np.fromiter(path, np.intp, len(symbols))
        return self.output[states, symbols], self.weight[states, symbols]


def compose(
    transition_fns: Sequence[TransitionFunction], alphabet_size: int
) -> Transducer:
    """Compose transition functions into one transducer over their reachable product states."""
    product_states = [(0,) * len(transition_fns)]
    state_ids = {product_states[0]: 0}
    table = []
    while len(table) < len(product_states):
        row = []
        for symbol in range(alphabet_size):
            arc = _step_cascade(transition_fns, product_states[len(table)], symbol)
            if arc.state not in state_ids:
                state_ids[arc.state] = len(product_states)
                product_states.append(arc.state)
            row.append(arc._replace(state=state_ids[arc.state]))
        table.append(row)
    next_state, output, weight = np.moveaxis(np.array(table), -1, 0)
    return Transducer(next_state.astype(int).tolist(), output.astype(int), weight)


def _step_cascade(
    transition_fns: Sequence[TransitionFunction], states: tuple, symbol: int
) -> Arc:
    next_states, weight = [], 1.0
    for transition_fn, state in zip(transition_fns, states, strict=True):
        arc = transition_fn(state, symbol)
        next_states.append(arc.state)
        symbol, weight = arc.output, weight * arc.weight
    return Arc(tuple(next_states), symbol, weight)
