"""Batched inference for a linear-chain conditional random field (CRF).

Sequences are concatenated, and `is_start` marks the first position of each. `scores` has one row per position
and one column per label; `transitions[a, b]` is the score of label b immediately following label a.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

# Clamp scores so that every label has nonzero probability and no message underflows to zero.
_MIN_SCORE = -30.0


class Marginals(NamedTuple):
    """Label probabilities at each position, and the total expected count of each transition."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Marginals:
    """Compute the exact marginals. Requires at least one position."""
    emissions = np.ascontiguousarray(scores.T, np.float32)
    emissions = np.exp(np.maximum(emissions - emissions.max(axis=0), _MIN_SCORE))
    transition_matrix = np.exp(
        np.maximum(transitions - transitions.max(), _MIN_SCORE)
    ).astype(np.float32)
    forward = _propagate_messages(emissions, transition_matrix.T, is_start) * emissions
    backward = _propagate_messages(
        emissions[:, ::-1], transition_matrix, np.append(is_start[1:], True)[::-1]
    )[:, ::-1]

    beliefs = forward * backward
    prev_forward = forward[:, :-1]
    next_backward = (emissions * backward)[:, 1:]
    weights = ~is_start[1:] / (
        (transition_matrix.T @ prev_forward) * next_backward
    ).sum(axis=0)
    return Marginals(
        (beliefs / beliefs.sum(axis=0)).T,
        transition_matrix * ((prev_forward * weights) @ next_backward.T),
    )


def _propagate_messages(
    emissions: np.ndarray, transition_matrix: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message from earlier positions in its sequence, up to a scale factor.

    Looping over positions would be slow, so the computation is vectorized across equal-sized chunks. The first pass
    computes each chunk's transfer matrix, which determines the chunks' initial states for the second pass.
    """
    num_labels, num_positions = emissions.shape
    chunk_size = isqrt(num_positions) // 2 + 1
    num_chunks = -(-num_positions // chunk_size)
    padding = (0, num_chunks * chunk_size - num_positions)
    emissions = np.pad(emissions, [(0, 0), padding], constant_values=1).reshape(
        num_labels, num_chunks, chunk_size
    )
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    resets_by_step = [
        np.flatnonzero(flags)
        for flags in np.pad(is_start, padding).reshape(num_chunks, chunk_size).T
    ]

    transfer_matrices = np.repeat(
        np.eye(num_labels, dtype=np.float32)[:, :, None], num_chunks, axis=2
    )
    for emission, reset_indices in zip(emissions, resets_by_step):
        propagated = transition_matrix @ transfer_matrices
        propagated[:, :, reset_indices] = transfer_matrices[:, :, reset_indices].sum(
            axis=1, keepdims=True
        )
        transfer_matrices = propagated * emission
        transfer_matrices /= transfer_matrices.sum(axis=(0, 1))

    state = np.ones((num_labels, num_chunks), np.float32)
    for chunk in range(1, num_chunks):
        outgoing_state = state[:, chunk - 1] @ transfer_matrices[:, :, chunk - 1]
        state[:, chunk] = outgoing_state / outgoing_state.sum()

    messages = np.empty_like(emissions)
    for message, emission, reset_indices in zip(messages, emissions, resets_by_step):
        np.matmul(transition_matrix, state, out=message)
        message[:, reset_indices] = 1
        state = message * emission
        state /= state.sum(axis=0)
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]
