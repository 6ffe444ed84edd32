"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

Each sentence is scored by its highest-scoring character window. Matching subsequences rather than
words detects insults that are obfuscated with extra letters, spaces or punctuation.

A label may apply to a single sentence or a whole document, and does not locate the toxic span.
Training therefore alternates between selecting the highest-scoring sentences of each text and
fitting the SVM to their highest-scoring windows (Andrews et al., "Support vector machines for
multiple-instance learning", 2002).
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epistats.llm import string_kernel
from epistats.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    to_code_points,
    find_parent_indices,
    concat_ranges,
    translate,
)
from epistats.llm.frames import annotate, sample_per_label, sanitize_text
from epistats.llm.hashing import hash_ngrams
from epistats.llm.string_kernel import BLANK, ALPHABET_SIZE, WINDOW_SIZE, KernelSVM

SAMPLE_ROWS = 1000
SAMPLE_CHARS = 2_000_000
NUM_LANDMARKS = 640
THRESHOLD = 0.5

# Letter symbols start at FIRST_LETTER. IGNORED, FULL_STOP and LINE_BREAK never reach the kernel.
SPACE, FIRST_LETTER = 1, 2
IGNORED = ALPHABET_SIZE
FULL_STOP = ALPHABET_SIZE + 1
LINE_BREAK = ALPHABET_SIZE + 2

# A text is scored on its top two sentences, plus one more per this many symbols.
SYMBOLS_PER_WITNESS = 800

# In training, a sentence in a toxic text is positive if it reaches this quantile of clean scores.
# The threshold is lowered until at most a DOUBTED fraction of toxic texts has no positive sentence.
CLEAN_SHARE = 0.998
DOUBTED = 0.1

TRAINING_PASSES = 3
WINDOWS_PER_PASS = 2000
COST = 8.0
OBFUSCATION_COST = 2.0
SEED_LENGTH, SEED_BITS = 6, 21
SCAN_SYMBOLS = 2**14


class ToxicityModel(NamedTuple):
    """The letter encoding, the SVM, and the logistic weights that calibrate margins into scores."""

    alphabet: Mapping[str, int]
    machine: KernelSVM
    calibration: np.ndarray


class EncodedSentences(NamedTuple):
    """Encoded texts separated by blanks, with each sentence's first window and text index."""

    symbols: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    text_sizes: np.ndarray


def _encode_character(alphabet: Mapping[str, int], character: str) -> int:
    if character.isalpha():
        letter = character.lower()[0]
        return FIRST_LETTER + alphabet.get(letter, ord(letter)) % (
            ALPHABET_SIZE - FIRST_LETTER
        )
    if character.isspace():
        return LINE_BREAK if character == "\n" else SPACE
    return FULL_STOP if character in ".!?" else IGNORED


def _encode_sentences(
    texts: Sequence[str], alphabet: Mapping[str, int]
) -> EncodedSentences:
    """Encode texts as lowercase letters and single spaces, collapsing s p a c e d out words."""
    code_points, offsets = to_code_points(
        [" " * (WINDOW_SIZE + 1) + text for text in texts]
    )
    symbols = translate(code_points, partial(_encode_character, alphabet))
    after_stop = (symbols == SPACE) & (np.roll(symbols, 1) == FULL_STOP)
    is_boundary = after_stop | (symbols == LINE_BREAK)
    symbols[is_boundary] = SPACE
    is_boundary[offsets[1:] - 1] = False
    symbols[concat_ranges(offsets[:-1], np.full(len(texts), WINDOW_SIZE))] = BLANK
    symbols, is_boundary = symbols[symbols < IGNORED], is_boundary[symbols < IGNORED]
    is_space = symbols == SPACE
    between_singles = np.roll(is_space, 2) & np.roll(is_space, -2) & is_space
    between_singles &= (np.roll(symbols, 1) > SPACE) & (np.roll(symbols, -1) > SPACE)
    spaced_out = between_singles & (
        np.roll(between_singles, 2) | np.roll(between_singles, -2)
    )
    keep_mask = ~(spaced_out | is_space & np.roll(is_space, 1))
    symbols = symbols[keep_mask]
    is_boundary = is_boundary[keep_mask]
    text_starts = np.flatnonzero(symbols == BLANK)[::WINDOW_SIZE]
    starts = np.sort(
        np.append(np.flatnonzero(is_boundary) - WINDOW_SIZE // 2, text_starts)
    )
    sizes = np.diff(text_starts, append=len(symbols))
    return EncodedSentences(
        symbols, starts, find_parent_indices(text_starts, starts), sizes
    )


def _compute_margins(symbols: np.ndarray, svm: KernelSVM) -> np.ndarray:
    table = string_kernel.build_score_table(svm)
    margins = np.empty(len(symbols), np.float32)
    for start in range(0, len(symbols), SCAN_SYMBOLS):
        chunk = symbols[start : start + SCAN_SYMBOLS + WINDOW_SIZE]
        chunk_margins = string_kernel.sliding_margins(chunk, table, svm.bias)
        margins[start : start + SCAN_SYMBOLS] = chunk_margins[:SCAN_SYMBOLS]
    return margins


def _build_text_features(
    sentences: EncodedSentences, margins: np.ndarray
) -> np.ndarray:
    """Build per-text features: intercept, max margin, top-k mean and positive-window density."""
    max_margins = np.maximum.reduceat(margins, sentences.starts)
    text_ids = sentences.text
    max_margins = max_margins[np.lexsort((-max_margins, text_ids))]
    rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    is_top_k = rank <= 1 + sentences.text_sizes[text_ids] // SYMBOLS_PER_WITNESS
    mean = np.bincount(text_ids[is_top_k], max_margins[is_top_k]) / np.bincount(
        text_ids[is_top_k]
    )
    num_positive = np.diff(
        np.searchsorted(
            np.flatnonzero(margins > 0), sizes_to_offsets(sentences.text_sizes)
        )
    )
    density = np.log1p(100 * num_positive / sentences.text_sizes)
    return np.column_stack([np.ones(len(mean)), max_margins[rank == 0], mean, density])


def _predict_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(string_kernel.MAX_NEWTON_STEPS):
        scores = _predict_probability(features, weights)
        gradient = features.T @ (scores - is_toxic) + weights
        hessian = features.T * (scores * (1 - scores)) @ features
        weights -= np.linalg.solve(hessian + np.eye(len(weights)), gradient)
    return weights


def _initial_window_scores(
    sentences: EncodedSentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each window by its central n-gram's log ratio of toxic to clean document frequency."""
    offset = (WINDOW_SIZE - SEED_LENGTH) // 2
    shifted = np.append(
        sentences.symbols[offset:], np.zeros(offset + SEED_LENGTH - 1, np.uint8)
    )
    buckets = np.empty_like(sentences.symbols, np.int32)
    doc_freq = np.ones((2, 2**SEED_BITS))
    for label, (start, end) in zip(
        is_toxic, pairwise(sizes_to_offsets(sentences.text_sizes))
    ):
        hashes = hash_ngrams(
            shifted[start : end + SEED_LENGTH - 1].astype(np.uint64), SEED_LENGTH
        )
        buckets[start:end] = hashes >> np.uint64(64 - SEED_BITS)
        doc_freq[int(label), buckets[start:end]] += 1
    clean_freq, toxic_freq = doc_freq
    return np.log(toxic_freq / clean_freq, dtype=np.float32)[buckets]


def _max_margin_windows(
    sentences: EncodedSentences, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's maximum margin and the corresponding window."""
    max_margins = np.maximum.reduceat(margins, sentences.starts)
    sizes = np.diff(sentences.starts, append=len(margins))
    max_indices = np.flatnonzero(margins == np.repeat(max_margins, sizes))
    window_starts = max_indices[np.searchsorted(max_indices, sentences.starts)]
    return max_margins, sentences.symbols.take(
        window_starts[:, None] + np.arange(WINDOW_SIZE), mode="wrap"
    )


def _perturb_windows(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Insert a random letter or space into each window, dropping its first or last symbol."""
    position = rng.integers(2, WINDOW_SIZE - 1, (len(windows), 1))
    column = np.arange(WINDOW_SIZE) + rng.integers(2, size=position.shape)
    shifted = np.take_along_axis(windows, column - (column > position), axis=1)
    inserted = np.maximum(
        rng.integers(-ALPHABET_SIZE // 4, ALPHABET_SIZE, position.shape), SPACE
    )
    return np.where(column == position, inserted, shifted).astype(np.uint8)


def _fit_classifier(
    toxic: np.ndarray, clean: np.ndarray, landmarks: int, rng: np.random.Generator
) -> KernelSVM:
    """Fit the SVM on toxic windows, their perturbed copies, and clean windows (hardest first)."""
    toxic = rng.permutation(toxic)[:WINDOWS_PER_PASS]
    perturbed = _perturb_windows(np.resize(toxic, (WINDOWS_PER_PASS, WINDOW_SIZE)), rng)
    windows = np.concatenate([toxic, perturbed, clean])
    sizes = [len(toxic), len(perturbed), len(clean)]
    landmark_windows = np.concatenate([toxic[: landmarks * 2 // 3], clean])[:landmarks]
    labels = np.repeat([1, 1, -1], sizes)
    costs = np.repeat([COST, OBFUSCATION_COST, COST], sizes)
    return string_kernel.fit(
        windows, labels, costs, np.unique(landmark_windows, axis=0)
    )


def fit(
    toxic: Sequence[str], clean: Sequence[str], landmarks: int = NUM_LANDMARKS
) -> ToxicityModel:
    """Fit a model on toxic and clean texts. If either class has no letters, it always scores 0."""
    if not all(
        any(map(str.isalpha, chain.from_iterable(corpus))) for corpus in (toxic, clean)
    ):
        empty_svm = KernelSVM(np.zeros((0, WINDOW_SIZE), np.uint8), np.zeros(0), 0.0)
        return ToxicityModel({}, empty_svm, np.array([-np.inf, 0, 0, 0]))
    texts = [*toxic, *clean]
    rng = np.random.default_rng(0)
    is_toxic = np.arange(len(texts)) < len(toxic)
    letters = [
        c for c, _ in Counter("".join(toxic).lower()).most_common() if c.isalpha()
    ]
    alphabet = {letter: rank for rank, letter in enumerate(letters)}
    sentences = _encode_sentences(texts, alphabet)
    clean_ids = np.flatnonzero(~is_toxic[sentences.text])
    first_sentences = np.flatnonzero(mark_run_starts(sentences.text))
    margins = _initial_window_scores(sentences, is_toxic)
    hard_negatives = np.zeros((0, WINDOW_SIZE), np.uint8)
    for _ in range(TRAINING_PASSES):
        max_margins, windows = _max_margin_windows(sentences, margins)
        toxic_text_margins = np.maximum.reduceat(max_margins, first_sentences)[is_toxic]
        threshold = min(
            np.quantile(max_margins[clean_ids], CLEAN_SHARE),
            np.quantile(toxic_text_margins, DOUBTED),
        )
        is_positive = is_toxic[sentences.text] & (max_margins >= threshold)
        hard_negative_ids = clean_ids[
            np.argsort(-max_margins[clean_ids], kind="stable")[:WINDOWS_PER_PASS]
        ]
        hard_negatives = np.concatenate([windows[hard_negative_ids], hard_negatives])
        svm = _fit_classifier(windows[is_positive], hard_negatives, landmarks, rng)
        margins = _compute_margins(sentences.symbols, svm)
    return ToxicityModel(
        alphabet,
        svm,
        _fit_calibration(_build_text_features(sentences, margins), is_toxic),
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
    landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a model on the sentences or documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Samples at most ``sample_rows`` texts and ``sample_chars`` total characters per class.
    Null labels and empty texts are skipped, and duplicate rows are counted once.
    """
    sample = sample_per_label(docs, labels, "toxic", sample_rows, sample_chars)
    return fit(sample.get(1, []), sample.get(0, []), landmarks)


def score_texts(texts: Sequence[str], model: ToxicityModel) -> np.ndarray:
    """Return a toxicity score from 0 to 1 for each text. Texts without letters score 0."""
    sentences = _encode_sentences(texts, model.alphabet)
    features = _build_text_features(
        sentences, _compute_margins(sentences.symbols, model.machine)
    )
    max_symbol = np.maximum.reduceat(
        sentences.symbols, sizes_to_offsets(sentences.text_sizes)[:-1]
    )
    return np.where(
        max_symbol >= FIRST_LETTER,
        _predict_probability(features, model.calibration),
        0.0,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column (0 to 1) by scanning every window of each text, without a shuffle.

    Null texts and texts without letters score 0. Scores depend only on the text, so duplicate rows
    get the same score. An existing ``toxicity`` column is replaced; other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"toxicity": score_texts(texts.to_pylist(), model)}

    return annotate(
        docs, score_batch, "toxicity double", sanitize_text(), chunk_bytes=2**21
    )
