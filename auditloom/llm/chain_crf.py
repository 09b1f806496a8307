"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from auditloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)


class ChainPosterior:
    """The posterior distribution over labels for a batch of sequences.

    Tokens are packed in time-major order, longest sequence first, so each time step is a single matrix product over
    all sequences that are still active.

    Args:
        potentials: the exponentiated score for each token and label. Each token's row may be scaled arbitrarily.
        offsets: the token offset at which each sequence starts.
        transitions: the matrix of label-to-label transition scores.
    """

    def __init__(
        self, potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        self._widths = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        self._starts = lengths_to_offsets(self._widths)
        self._tokens = offsets[longest_first][
            concat_ranges(0, self._widths)
        ] + offsets_to_row_indices(self._starts)
        self._links = np.exp(transitions - transitions.max()).astype(potentials.dtype)
        self._ones = np.ones_like(self._links)
        self._potentials = potentials.take(self._tokens, axis=0)
        self._forward, self._backward = self._potentials.copy(), np.ones_like(
            self._potentials
        )

        steps = list(
            zip(
                self._starts.tolist(),
                self._starts[1:].tolist(),
                self._widths[1:].tolist(),
            )
        )
        for prev_start, start, batch_size in steps:
            message = self._forward[prev_start : prev_start + batch_size].dot(
                self._links
            )
            self._forward[start : start + batch_size] *= self._normalized(message)
        for prev_start, start, batch_size in reversed(steps):
            evidence = (
                self._potentials[start : start + batch_size]
                * self._backward[start : start + batch_size]
            )
            self._backward[prev_start : prev_start + batch_size] = self._normalized(
                evidence.dot(self._links.T)
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        inverse_order = np.empty_like(self._tokens)
        inverse_order[self._tokens] = np.arange(len(inverse_order))
        return self._normalized(self._forward * self._backward).take(
            inverse_order, axis=0
        )

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition, summed over all sequences."""
        prev_forward = self._forward[concat_ranges(self._starts[:-2], self._widths[1:])]
        evidence = (self._potentials * self._backward)[
            len(self._tokens) - len(prev_forward) :
        ]
        normalizers = (prev_forward.dot(self._links) * evidence).sum(
            axis=1, keepdims=True
        )
        return self._links * (prev_forward / normalizers).T.dot(evidence)

    def _normalized(self, rows: np.ndarray) -> np.ndarray:
        return rows / rows.dot(self._ones)
