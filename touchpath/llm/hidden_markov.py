"""Hidden Markov model forward-backward algorithm, vectorised over the sequences within a task.

Scaling follows Rabiner, "A Tutorial on Hidden Markov Models" (1989): the forward vector is
normalised at every time step, and the logs of the scaling factors sum to the exact log likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from touchpath.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


@dataclass(frozen=True)
class PackedSequences:
    """Symbol sequences in time-major order, longest first, so each time step is a contiguous slice."""

    symbols: np.ndarray
    owner: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> PackedSequences:
        """Pack concatenated sequences. Every sequence must be non-empty."""
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = np.argsort(-lengths, kind="stable")[
            concat_ranges(0, batch_sizes)
        ]
        offsets = lengths_to_offsets(batch_sizes).tolist()
        return cls(
            symbols[
                lengths_to_offsets(lengths)[sequence_ids] + segment_ids(batch_sizes)
            ],
            sequence_ids,
            list(map(slice, offsets, offsets[1:])),
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial, transition and emission probabilities.

    ``start[i]`` is P(first state i), ``moves[i, j]`` is P(next state j | state i), and
    ``emits[s, i]`` is P(symbol s | state i).
    """

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        scales = np.empty((len(sequences.symbols), 1))
        for step, (_, scale) in zip(sequences.steps, self._forward(sequences)):
            scales[step] = scale
        return np.bincount(sequences.owner, np.log10(scales[:, 0]))

    def expected_counts(self, sequences: PackedSequences) -> np.ndarray:
        """Run the Baum-Welch E-step and return the stacked initial, transition and emission counts."""
        n_states = len(self.start)
        posterior = np.empty((len(sequences.symbols), n_states))
        scales = np.empty((len(sequences.symbols), 1))
        for step, (forward, scale) in zip(sequences.steps, self._forward(sequences)):
            posterior[step], scales[step] = forward, scale

        transition_sums = np.zeros((n_states, n_states))
        weighted_backward = np.empty((0, n_states))
        for step in reversed(sequences.steps):
            continuing = posterior[step][: len(weighted_backward)]
            transition_sums += continuing.T @ weighted_backward
            backward = weighted_backward @ self.moves.T
            continuing *= backward
            weighted_backward = (
                self.emits.take(sequences.symbols[step], axis=0) / scales[step]
            )
            weighted_backward[: len(backward)] *= backward
        emission_counts = [
            np.bincount(sequences.symbols, state_posterior, len(self.emits))
            for state_posterior in posterior.T
        ]
        return np.vstack(
            [
                posterior[sequences.steps[0]].sum(axis=0),
                transition_sums * self.moves,
                np.column_stack(emission_counts),
            ]
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, pseudocounts: np.ndarray, shrinkage: float
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step, adding per-symbol ``pseudocounts`` to avoid zero probabilities.

        Each symbol's distribution over states is shrunk towards the overall distribution, with a prior
        weight of ``shrinkage`` observations. This prevents a rare symbol from ruling out a state.
        """
        n_states = counts.shape[1]
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + n_states]
        )
        state_prior = _normalise(emission_counts.sum(axis=0) + 1)
        emissions = (
            _normalise(emission_counts + shrinkage * state_prior)
            * (emission_counts.sum(axis=1) + pseudocounts)[:, None]
        )
        return cls(
            _normalise(initial_counts[0] + state_prior),
            _normalise(transition_counts + state_prior),
            emissions / emissions.sum(axis=0),
        )

    def _forward(
        self, sequences: PackedSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield P(state | symbols so far) and the scaling factor P(symbol | previous symbols) per time step."""
        prior = self.start[None, :]
        ones = np.ones((len(self.start), 1))
        for step in sequences.steps:
            forward = self.emits.take(sequences.symbols[step], axis=0)
            forward *= prior[: len(forward)]
            scale = forward @ ones
            forward /= scale
            yield forward, scale
            prior = forward @ self.moves


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
