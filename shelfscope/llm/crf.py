"""Forward-backward inference for linear-chain CRFs, vectorised both within and across texts."""

from math import isqrt

import numpy as np

_MIN_LANE_LENGTH = 64
_CONVERGENCE_TOLERANCE = 1e-12


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts.

    `emissions[label, position]` and `transitions[from, to]` are log potentials. A new, independent
    chain starts wherever `is_first` is set.
    """
    potentials = np.exp(emissions - emissions.max(axis=0))
    transition_matrix = np.exp(transitions - transitions.max())
    forward = _compute_messages(potentials, transition_matrix.T, is_first)
    backward = _compute_messages(
        potentials[:, ::-1], transition_matrix, np.roll(is_first, -1)[::-1]
    )[:, ::-1]

    alpha = forward * potentials
    normalisers = (alpha * backward).sum(axis=0)
    source_factors = alpha[:, :-1] / (transition_matrix.sum(axis=1) @ alpha[:, :-1])
    target_factors = (potentials * backward * (~is_first / normalisers))[:, 1:]
    return alpha * backward / normalisers, transition_matrix * (
        source_factors @ target_factors.T
    )


def _compute_messages(
    potentials: np.ndarray, transition_matrix: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the normalised incoming message at each position from the preceding positions.

    Positions are split into contiguous lanes that are processed in parallel. Each lane starts from
    a uniform message and is recomputed from the previous lane's final message until convergence,
    so the result matches a sequential pass. Chains mix quickly, so two sweeps usually suffice.
    """
    n_labels, n_positions = potentials.shape
    lane_length = max(_MIN_LANE_LENGTH, isqrt(n_positions) // 2)
    padding = -n_positions % lane_length
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    lanes = lanes.reshape(n_labels, -1, lane_length).transpose(2, 0, 1).copy()
    is_first = np.pad(is_first, (0, padding)).reshape(-1, lane_length).T.copy()

    messages = np.empty_like(lanes)
    initial_messages = np.full(lanes.shape[1:], 1 / n_labels)
    while True:
        message = initial_messages
        for i in range(lane_length):
            messages[i] = np.where(is_first[i], 1 / n_labels, message)
            message = transition_matrix @ (messages[i] * lanes[i])
            message /= message.sum(axis=0)
        if np.allclose(
            message[:, :-1],
            initial_messages[:, 1:],
            rtol=_CONVERGENCE_TOLERANCE,
            atol=0,
        ):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
        initial_messages[:, 1:] = message[:, :-1]
