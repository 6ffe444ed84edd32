"""A support vector machine on short strings, with a subsequence kernel and Nyström landmarks.

The kernel measures similarity by shared subsequences of ``SUBSEQUENCE_LENGTH`` symbols, with a
decay for each skipped symbol (Lodhi et al., "Text classification using string kernels", 2002).
The model is trained in the span of a set of landmark strings (Williams and Seeger, "Using the
Nyström method to speed up kernel machines", 2001).

A *window* is ``WINDOW_SIZE`` symbols, each less than ``ALPHABET_SIZE``. ``BLANK`` never matches.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from epistats.llm.arrays import sizes_to_offsets, batch_by_size, concat_ranges

ALPHABET_SIZE = 40
BLANK = 0
WINDOW_SIZE = 9
SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 2
DECAY = 0.7

# The window positions and the weight of every subsequence that the kernel uses.
SUBSEQUENCE_INDICES = np.array(
    [
        p
        for p in combinations(range(WINDOW_SIZE), SUBSEQUENCE_LENGTH)
        if p[-1] - p[0] < SUBSEQUENCE_LENGTH + MAX_SKIPPED
    ]
)
WEIGHTS = DECAY ** (
    SUBSEQUENCE_INDICES[:, -1] - SUBSEQUENCE_INDICES[:, 0] + 1 - SUBSEQUENCE_LENGTH
)
WEIGHTS /= np.linalg.norm(WEIGHTS)

# Margins are summed as integer multiples of this, so rounding doesn't depend on surrounding text.
QUANTIZATION_STEP = 2.0**-12

MATCH_BATCH_SIZE = 2**18
MAX_NEWTON_STEPS = 30


class KernelSVM(NamedTuple):
    """The decision function: ``bias`` plus the kernel with each landmark times its coefficient."""

    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float


def _encode_subsequences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer code and the weight of every subsequence in each window."""
    codes = np.zeros((len(windows), len(SUBSEQUENCE_INDICES)), np.int32)
    has_no_blanks = np.ones(codes.shape, dtype=bool)
    for positions in SUBSEQUENCE_INDICES.T:
        codes = codes * ALPHABET_SIZE + windows[:, positions]
        has_no_blanks &= windows[:, positions] != BLANK
    return codes, WEIGHTS * has_no_blanks


def compute_kernel_matrix(windows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel of every window with every landmark."""
    landmark_codes, landmark_weights = (
        arr.ravel() for arr in _encode_subsequences(landmarks)
    )
    order = np.argsort(landmark_codes)
    unique_codes, occurrences = np.unique(landmark_codes, return_counts=True)
    code_to_idx = np.zeros(ALPHABET_SIZE**SUBSEQUENCE_LENGTH, np.int32)
    code_to_idx[unique_codes] = np.arange(len(unique_codes)) + 1
    occurrences = np.append(0, occurrences)
    codes, weights = _encode_subsequences(windows)
    starts = sizes_to_offsets(occurrences)[code_to_idx[codes]]
    counts = occurrences[code_to_idx[codes]]
    landmark_idx = order // len(SUBSEQUENCE_INDICES)
    landmark_weights = landmark_weights[order]
    kernel = np.empty((len(windows), len(landmarks)), np.float32)
    for rows in batch_by_size(counts.sum(axis=1) + len(landmarks), MATCH_BATCH_SIZE):
        match_idx = concat_ranges(starts[rows].ravel(), counts[rows].ravel())
        row = np.repeat(np.arange(rows.stop - rows.start), counts[rows].sum(axis=1))
        products = (
            np.repeat(weights[rows].ravel(), counts[rows].ravel())
            * landmark_weights[match_idx]
        )
        batch_kernel = np.bincount(
            row * len(landmarks) + landmark_idx[match_idx], products, kernel[rows].size
        )
        kernel[rows] = batch_kernel.reshape(-1, len(landmarks))
    return kernel


def _minimise_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005)."""
    weights = np.zeros(features.shape[1], np.float32)
    margins = np.zeros(len(labels), np.float32)
    for _ in range(MAX_NEWTON_STEPS):
        is_support = margins < 1
        sqrt_weights = np.sqrt(sample_weights[is_support])
        scaled_features = features[is_support] * sqrt_weights[:, None]
        hessian = scaled_features.T @ scaled_features + np.eye(len(weights))
        newton_weights = np.linalg.solve(
            hessian, scaled_features.T @ (sqrt_weights * labels[is_support])
        )
        direction = newton_weights.astype(np.float32) - weights
        margin_deltas = labels * (features @ direction)
        steps = 0.5 ** np.arange(8, dtype=np.float32)[:, None]
        losses = (
            np.maximum(1 - margins - steps * margin_deltas, 0) ** 2 @ sample_weights
        )
        step = steps[
            np.argmin(losses + ((weights + steps * direction) ** 2).sum(axis=1))
        ]
        weights = weights + step * direction
        margins = margins + step * margin_deltas
        if np.abs(margin_deltas).max() < 0.1:
            break
    return weights


def fit(
    windows: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: np.ndarray,
) -> KernelSVM:
    """Fit an SVM to windows labelled 1 or -1; ``sample_weights`` scale each window's loss."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks)
    )
    above_cutoff = eigenvalues > 1e-3
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = np.ones((len(windows), whitening.shape[1] + 1), np.float32)
    features[:, :-1] = compute_kernel_matrix(windows, landmarks) @ whitening
    weights = _minimise_hinge(
        features, labels.astype(np.float32), sample_weights.astype(np.float32)
    )
    return KernelSVM(landmarks, whitening @ weights[:-1], float(weights[-1]))


def build_score_table(model: KernelSVM) -> np.ndarray:
    """Precompute the quantized score of each contiguous subsequence, summed over the landmarks."""
    codes, weights = _encode_subsequences(model.landmarks)
    unique_codes, inverse_idx = np.unique(codes.ravel(), return_inverse=True)
    scores = np.bincount(inverse_idx, (weights * model.coefficients[:, None]).ravel())
    score_table = np.zeros(ALPHABET_SIZE**SUBSEQUENCE_LENGTH, np.int16)
    score_table[unique_codes] = np.rint(scores * WEIGHTS[0] / QUANTIZATION_STEP).clip(
        -(2**15), 2**15 - 1
    )
    return score_table


def sliding_margins(
    symbols: np.ndarray, score_table: np.ndarray, bias: float
) -> np.ndarray:
    """Return the margin of the window at each position, in time independent of landmark count."""
    size = len(symbols)
    max_span = SUBSEQUENCE_LENGTH + MAX_SKIPPED
    padded = np.concatenate([symbols, np.full(max_span, BLANK, np.intp)])
    digits = [
        padded * ALPHABET_SIZE ** (SUBSEQUENCE_LENGTH - 1 - pos)
        for pos in range(SUBSEQUENCE_LENGTH)
    ]
    # Difference array: each subsequence contributes to every window that fully contains it.
    deltas = np.zeros(size + WINDOW_SIZE + 1, np.int32)
    for last_pos in range(SUBSEQUENCE_LENGTH - 1, max_span):
        endpoint_codes = digits[0][:size] + digits[-1][last_pos : last_pos + size]
        scores = np.zeros(size, np.int32)
        for inner_positions in combinations(range(1, last_pos), SUBSEQUENCE_LENGTH - 2):
            inner_digits = (
                digit[pos : pos + size]
                for digit, pos in zip(digits[1:], inner_positions)
            )
            scores += score_table.take(sum(inner_digits, endpoint_codes))
        decayed_scores = (scores * DECAY ** (last_pos + 1 - SUBSEQUENCE_LENGTH)).astype(
            np.int32
        )
        deltas[last_pos + 1 : last_pos + 1 + size] += decayed_scores
        deltas[WINDOW_SIZE + 1 :] -= decayed_scores
    return np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE:-1] * QUANTIZATION_STEP + bias
