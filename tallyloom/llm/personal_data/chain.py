"""Batched inference for a linear-chain conditional random field (CRF).

Score matrices have shape (labels, tokens). Tokens are *packed* in time-major order: the first token
of every sequence, longest sequence first, then all second tokens, and so on. Each time step is
therefore a contiguous slice, and variable-length sequences need no padding.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyloom.llm.common import arrays

_SEQUENCES_PER_MATMUL = 512


class Packing(NamedTuple):
    """Packed layout: the token index at each position, sequence count and time step offsets."""

    order: np.ndarray
    sequences: int
    edges: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> "Packing":
        """Pack the sequences delimited by the given token offsets. Sequences must be non-empty."""
        lengths = np.diff(offsets)
        widths = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        starts = offsets[np.argsort(-lengths, kind="stable")]
        order = starts[arrays.concat_ranges(0, widths)] + np.repeat(
            np.arange(len(widths)), widths
        )
        return cls(order, len(lengths), arrays.lengths_to_offsets(widths))

    def steps(self, reverse: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for consecutive time steps."""
        for step in range(len(self.edges) - 2)[:: -1 if reverse else 1]:
            prev_start, start, end = self.edges[step : step + 3].tolist()
            for low in range(0, end - start, _SEQUENCES_PER_MATMUL):
                high = min(low + _SEQUENCES_PER_MATMUL, end - start)
                yield slice(prev_start + low, prev_start + high), slice(
                    start + low, start + high
                )


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, packing: Packing
) -> np.ndarray:
    """Return the labels of each sequence's highest-scoring path. Modifies ``scores`` in place.

    Each sequence starts with a transition from label 0.
    """
    scores[:, : packing.sequences] += transitions[0, :, None]
    transition_scores = transitions[:, :, None]
    is_last = np.ones(scores.shape[1], dtype=bool)
    for prev, curr in packing.steps():
        scores[:, curr] += (scores[:, None, prev] + transition_scores).max(axis=0)
        is_last[prev] = False
    labels = np.empty(scores.shape[1], dtype=np.intp)
    labels[is_last] = scores[:, is_last].argmax(axis=0)
    for prev, curr in packing.steps(reverse=True):
        labels[prev] = (
            scores[:, prev] + transitions.take(labels[curr], axis=1)
        ).argmax(axis=0)
    return labels


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, packing: Packing
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and expected transition counts using forward-backward."""
    emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions)
    alpha = emissions.copy()
    beta = np.ones_like(emissions)
    counts = np.zeros_like(exp_transitions)
    alpha[:, : packing.sequences] *= exp_transitions[0, :, None]
    for prev, curr in packing.steps():
        alpha[:, curr] *= exp_transitions.T @ alpha[:, prev]
        alpha[:, curr] /= alpha[:, curr].sum(axis=0)
    for prev, curr in packing.steps(reverse=True):
        weighted_beta = emissions[:, curr] * beta[:, curr]
        prev_beta = exp_transitions @ weighted_beta
        counts += (
            alpha[:, prev] / (alpha[:, prev] * prev_beta).sum(axis=0) @ weighted_beta.T
        )
        beta[:, prev] = prev_beta / prev_beta.sum(axis=0)
    alpha *= beta
    alpha /= alpha.sum(axis=0)
    counts *= exp_transitions
    counts[0] += alpha[:, : packing.sequences].sum(axis=1)
    return alpha, counts
