"""A hidden Markov model over integer symbols: scaled forward recursion and Baum-Welch counts (Rabiner, 1989).

Sequences are passed as one flat array of symbols plus their lengths. Sequences of similar length
are processed as a batch, with one matrix product per time step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from labourlake.llm.batches import split_ranges_by_size, lengths_to_offsets

# Number of symbols whose forward probabilities are held in memory at once during training.
TRAINING_BATCH_SIZE = 1 << 18
# Pseudo-counts that prevent zero probabilities: per start and transition, and per emission on average.
TRANSITION_PRIOR = 0.1
EMISSION_PRIOR = 0.5


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[i]`, `transitions[i, j]` from state i to j, and `emissions[symbol, i]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, unigram_probs: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialise a model biased towards self-transitions, with randomly perturbed `unigram_probs` as emissions."""
        rng = np.random.default_rng(seed)
        transitions = rng.dirichlet(np.ones(n_states), n_states) + np.eye(n_states)
        emissions = unigram_probs[:, None] * rng.gamma(
            2.0, size=(len(unigram_probs), n_states)
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions / 2,
            emissions / emissions.sum(0),
        )

    @property
    def n_parameters(self) -> int:
        """The length of the flat count vector: starts, transitions and emissions, in that order."""
        return self.start.size + self.transitions.size + self.emissions.size

    def _parts(self, counts: np.ndarray) -> list[np.ndarray]:
        return np.split(counts.reshape(-1, len(self.start)), [1, 1 + len(self.start)])

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each time step's symbols, emission probabilities, scaled forward probabilities and scaling factors.

        Sequences must be sorted by descending length. A scaling factor is the probability of a symbol
        given the preceding ones. Dividing by it prevents underflow.
        """
        predicted = self.start[None, :]
        ones = np.ones_like(self.start)
        for step, n_active in enumerate(
            (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
        ):
            observations = symbols[offsets[:n_active] + step]
            emission_probs = self.emissions.take(observations, axis=0)
            state_probs = predicted[:n_active] * emission_probs
            scales = state_probs @ ones
            state_probs /= scales[:, None]
            yield observations, emission_probs, state_probs, scales
            predicted = state_probs @ self.transitions

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalised over all state paths."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for *_, scales in self._forward(
            symbols, lengths_to_offsets(lengths)[order], lengths[order]
        ):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def add_expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add the expected start, transition and emission counts to `counts` in place (the E-step)."""
        start_counts, transition_counts, emission_counts = self._parts(counts)
        model = HiddenMarkovModel(
            *(
                probs.astype(np.float32)
                for probs in (self.start, self.transitions, self.emissions)
            )
        )
        order = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        for first, stop in split_ranges_by_size(lengths, TRAINING_BATCH_SIZE):
            steps = list(
                model._forward(symbols, offsets[first:stop], lengths[first:stop])
            )
            weighted_backward = np.zeros((0, len(self.start)), np.float32)
            transition_weights = np.zeros_like(self.transitions)
            for _, emission_probs, state_probs, scales in reversed(steps):
                transition_weights += (
                    state_probs[: len(weighted_backward)].T @ weighted_backward
                )
                backward = weighted_backward @ model.transitions.T
                state_probs[: len(weighted_backward)] *= backward
                emission_probs[: len(weighted_backward)] *= backward
                weighted_backward = emission_probs / scales[:, None]
            start_counts += steps[0][2].sum(0)
            transition_counts += transition_weights * self.transitions
            observations = np.concatenate([step[0] for step in steps]).astype(np.intp)
            for state, posteriors in enumerate(
                np.hstack([np.ascontiguousarray(step[2].T) for step in steps])
            ):
                emission_counts[:, state] += np.bincount(
                    observations, posteriors, len(self.emissions)
                )

    def reestimated(self, counts: np.ndarray, unigram_probs: np.ndarray) -> Self:
        """Return a new model from the expected `counts` (the M-step), smoothing emissions towards `unigram_probs`."""
        start, transitions, emissions = self._parts(counts)
        start = start[0] + TRANSITION_PRIOR
        transitions = transitions + TRANSITION_PRIOR
        emissions = (
            emissions + EMISSION_PRIOR * len(unigram_probs) * unigram_probs[:, None]
        )
        transitions /= transitions.sum(1, keepdims=True)
        return type(self)(
            start / start.sum(), transitions, emissions / emissions.sum(0)
        )
