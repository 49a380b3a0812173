"""Forward-backward algorithm for one long linear chain, vectorised by splitting the chain into chunks."""

import math

import numpy as np


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal state probabilities at each position and the expected transition counts.

    ``emissions[state, position]`` and ``transitions[from_state, to_state]`` are potentials, not log potentials.
    The chain must have at least two positions.
    """
    forward = _forward_pass(emissions, transitions)
    backward = _forward_pass(emissions[:, ::-1], transitions.T)[:, ::-1]
    incoming = transitions.T @ forward[:, :-1]
    scaled_backward = backward[:, 1:] / (incoming * backward[:, 1:]).sum(axis=0)
    initial_marginals = forward[:, :1] * (transitions @ scaled_backward[:, :1])
    return np.hstack([initial_marginals, incoming * scaled_backward]), transitions * (
        forward[:, :-1] @ scaled_backward.T
    )


def _forward_pass(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the normalised forward messages in about 3 sqrt(n) vectorised steps instead of n.

    The first pass computes, for all chunks at once, the transfer matrix from incoming to outgoing message.
    Chaining these matrices gives each chunk's true incoming message, which a final pass propagates through
    all chunks at once.
    """
    num_states, length = emissions.shape
    chunk_size = math.isqrt(length - 1) + 1
    padded = np.ones((num_states, chunk_size * chunk_size), emissions.dtype)
    padded[:, :length] = emissions
    # The first position has no incoming transition, so cancel out the one applied by the loops below.
    padded[:, 0] /= transitions.sum(axis=0)
    steps = np.ascontiguousarray(
        padded.reshape(num_states, chunk_size, chunk_size).transpose(2, 0, 1)
    )
    transitions_t = np.ascontiguousarray(transitions.T)

    transfer = np.repeat(
        np.eye(num_states, dtype=emissions.dtype)[:, :, None], chunk_size, axis=2
    )
    for step in steps:
        transfer = (transitions_t @ transfer.reshape(num_states, -1)).reshape(
            transfer.shape
        ) * step[:, None, :]
        transfer /= transfer.sum(axis=(0, 1))

    messages = np.ones((num_states, chunk_size), emissions.dtype)
    for chunk in range(1, chunk_size):
        outgoing = transfer[:, :, chunk - 1] @ messages[:, chunk - 1]
        messages[:, chunk] = outgoing / outgoing.sum()

    for step in steps:
        step *= transitions_t @ messages
        step /= step.sum(axis=0)
        messages = step
    return steps.transpose(1, 2, 0).reshape(num_states, -1)[:, :length]
