"""Batched forward-backward computations for a hidden Markov model (Rabiner, 1989).

Sequences are stored in time-major order, longest first, so that one matrix product advances all
of them. Forward probabilities are rescaled at every time step to prevent underflow.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stallbook.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Parameters `initial[state]`, `transition[state, next_state]` and `emission[symbol, state]`."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def perturbed(
        cls, frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model with high self-transition probabilities and perturbed emissions."""
        rng = np.random.default_rng(seed)
        emission = frequencies[:, None] * rng.gamma(
            1.0, size=(len(frequencies), states)
        )
        transition = 0.8 * np.eye(states) + 0.2 * rng.dirichlet(np.ones(states), states)
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, smoothing: float) -> HiddenMarkovModel:
        """Estimate a model from `expected_counts` with additive smoothing (the M-step)."""
        num_states = counts.shape[1]
        initial, transition, emission = np.split(
            counts + smoothing, [1, 1 + num_states]
        )
        return cls(
            initial[0] / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        indices, steps = _time_major_order(offsets)
        _, scales = self._forward(symbols[indices], steps)
        log_scales = np.empty(len(symbols))
        log_scales[indices] = np.log10(scales)
        return np.add.reduceat(log_scales, offsets[:-1])

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the expected initial, transition and emission counts (the E-step).

        The counts are stacked vertically, with one column per state.
        """
        indices, steps = _time_major_order(offsets)
        symbols = symbols[indices].astype(np.intp)
        state_probs, scales = self._forward(symbols, steps)
        num_states = len(self.initial)
        transition_sums = np.zeros((num_states, num_states))
        weighted_beta = np.empty((0, num_states))
        for step in reversed(steps):
            continuing_probs = state_probs[step][: len(weighted_beta)]
            transition_sums += continuing_probs.T @ weighted_beta
            beta = weighted_beta @ self.transition.T
            continuing_probs *= beta
            weighted_beta = (
                self.emission.take(symbols[step], axis=0) / scales[step, None]
            )
            weighted_beta[: len(beta)] *= beta
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emission))
            for posterior in state_probs.T
        ]
        initial_counts = state_probs[steps[0]].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_sums * self.transition,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass.

        Returns P(state | symbols so far) and P(symbol | previous symbols) for each position.
        """
        alpha = self.emission.take(symbols, axis=0)
        scales = np.empty(len(symbols))
        prior = self.initial[None, :]
        ones = np.ones(len(self.initial))
        for step in steps:
            alpha_t = alpha[step]
            alpha_t *= prior[: len(alpha_t)]
            alpha_t /= np.dot(alpha_t, ones, out=scales[step])[:, None]
            prior = alpha_t @ self.transition
        return alpha, scales


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the indices that put non-empty sequences in time-major order, and a slice per step."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    indices = (
        starts[np.arange(step_offsets[-1]) - step_offsets[time_steps]] + time_steps
    )
    return indices, [
        slice(start, end) for start, end in pairwise(step_offsets.tolist())
    ]
