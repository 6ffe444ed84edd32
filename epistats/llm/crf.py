"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated, with their sizes in ``lengths``. Each token has one feature index per
column of ``features``. Label 0 means "outside" and implicitly precedes and follows every sequence.
Computation is vectorized across sequences, one token per timestep.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from epistats.llm.arrays import sizes_to_offsets, concat_ranges

OUTSIDE_LABEL = 0
FORBIDDEN_SCORE = -1e4

# Long sequences are decoded in parallel chunks of this many tokens. The result is unaffected.
PART = 160

# Trained weights are quantized to multiples of this, so path scores sum without rounding error.
QUANTIZATION_STEP = 2.0**-10

EPOCHS = 50
FIRST_STEP, LONGEST_STEP = 0.05, 0.5
PENALTY = 0.05


class CRFModel(NamedTuple):
    """Emission weights by (feature, label) and transition weights by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return token indices per timestep, longest sequence first so active ones form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = sizes_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def compute_emissions(model: CRFModel, features: np.ndarray) -> np.ndarray:
    """Compute per-label emission scores by summing each token's feature weights."""
    scores = np.zeros((len(features), len(model.transitions)), model.weights.dtype)
    for column in features.T:
        scores += model.weights.take(column, axis=0)
    return scores


def _scan_sequences(
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Scan each sequence with ``step_fn`` from ``initial``, returning a state vector per token.

    To avoid stragglers, long sequences are split into chunks that each start from ``initial``.
    Each scan continues into the next chunk and overwrites its states until they converge (Maleki,
    Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence", 2014).
    """
    offsets = sizes_to_offsets(lengths)
    chunk_counts = -(-lengths // PART)
    indices = np.repeat(offsets[:-1], chunk_counts) + PART * concat_ranges(
        0, chunk_counts
    )
    last_indices = np.repeat(offsets[1:] - 1, chunk_counts)
    output = np.empty((offsets[-1], len(initial)), initial.dtype)
    states = np.repeat(initial[:, None], len(indices), axis=1)
    num_steps = 0
    while len(indices):
        states = step_fn(states, indices)
        active = indices < last_indices
        if num_steps >= PART:
            active &= (output[indices] != states.T).any(axis=1)
        output[indices], num_steps = states.T, num_steps + 1
        states = states.compress(active, axis=1)
        indices = indices[active] + 1
        last_indices = last_indices[active]
    return output


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the most likely label path for each sequence of emission scores."""

    def step_forward(prev_scores: np.ndarray, indices: np.ndarray) -> np.ndarray:
        path_scores = (prev_scores[:, None, :] + transitions[:, :, None]).max(axis=0)
        path_scores += scores.take(indices, axis=0).T
        return path_scores - path_scores[OUTSIDE_LABEL]

    def backtrack(next_labels: np.ndarray, reverse_indices: np.ndarray) -> np.ndarray:
        path_scores = best_scores.take(
            -1 - reverse_indices, axis=0
        ) + transitions.T.take(next_labels[0], axis=0)
        return path_scores.argmax(axis=1)[None]

    initial_scores = np.where(
        np.arange(len(transitions)) == OUTSIDE_LABEL, 0, -np.inf
    ).astype(scores.dtype)
    best_scores = _scan_sequences(step_forward, initial_scores, lengths)
    return _scan_sequences(backtrack, np.array([OUTSIDE_LABEL]), lengths[::-1])[::-1, 0]


def decode(model: CRFModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Predict token labels by Viterbi decoding each full sequence."""
    return viterbi(compute_emissions(model, features), lengths, model.transitions)


def compute_marginals(
    model: CRFModel, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with forward-backward."""
    scores = compute_emissions(model, features)
    timesteps = _indices_by_timestep(lengths)
    transitions = np.exp(model.transitions)
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    boundary = np.tile(np.eye(len(transitions))[OUTSIDE_LABEL], (len(lengths), 1))
    forward = [boundary]
    for indices in timesteps:
        alpha = forward[-1][: len(indices)] @ transitions * potentials[indices]
        forward.append(alpha / alpha.sum(axis=1, keepdims=True))
    marginals = np.empty_like(scores)
    expected_counts = np.zeros_like(transitions)
    backward = boundary @ transitions.T
    for indices, prev_alpha in zip(reversed(timesteps), reversed(forward[:-1])):
        prev_alpha = prev_alpha[: len(indices)]
        weighted_beta = potentials[indices] * backward[: len(indices)]
        weighted_beta /= (prev_alpha @ transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        marginals[indices] = prev_alpha @ transitions * weighted_beta
        expected_counts += prev_alpha.T @ weighted_beta * transitions
        backward[: len(indices)] = weighted_beta @ transitions.T
    expected_counts[:, OUTSIDE_LABEL] += marginals[
        np.cumsum(lengths[lengths > 0]) - 1
    ].sum(axis=0)
    return marginals, expected_counts


def fit(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    allowed: np.ndarray,
) -> CRFModel:
    """Maximise the L2-regularized log-likelihood; ``allowed`` is the mask of valid transitions.

    Each weight has its own step size, which grows while its gradient keeps the same sign and
    shrinks when the sign flips (Riedmiller and Braun, "The RPROP algorithm", 1993).
    """
    one_hot = np.eye(len(allowed))[labels]
    padded_labels = np.insert(
        labels, sizes_to_offsets(lengths[lengths > 0]), OUTSIDE_LABEL
    )
    observed_counts = np.zeros(allowed.shape)
    np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)
    weight_indices = [
        (column[:, None] * len(allowed) + range(len(allowed))).ravel()
        for column in features.T
    ]
    weights = np.vstack(
        [np.zeros((feature_count, len(allowed))), np.where(allowed, 0, FORBIDDEN_SCORE)]
    )
    model = CRFModel(weights[:feature_count], weights[feature_count:])
    step_sizes = np.full_like(weights, FIRST_STEP)
    prev_grad = np.zeros_like(weights)
    for _ in range(EPOCHS):
        marginals, expected_counts = compute_marginals(model, features, lengths)
        errors = (one_hot - marginals).ravel()
        feature_grad = sum(
            np.bincount(idx, errors, model.weights.size) for idx in weight_indices
        )
        grad = np.vstack(
            [
                feature_grad.reshape(model.weights.shape),
                observed_counts - expected_counts,
            ]
        )
        grad -= PENALTY * weights * (weights > FORBIDDEN_SCORE)
        sign_product = np.sign(grad * prev_grad)
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            LONGEST_STEP,
        )
        prev_grad = grad * (sign_product >= 0)
        weights += step_sizes * np.sign(prev_grad)
    return CRFModel(
        *(
            (np.rint(matrix / QUANTIZATION_STEP) * QUANTIZATION_STEP).astype(np.float32)
            for matrix in model
        )
    )
