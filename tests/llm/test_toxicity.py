"""Test the string kernel and the toxicity scores built on it, using synthetic insults."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from epistats.llm import string_kernel, toxicity
from epistats.llm.string_kernel import (
    BLANK,
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_SKIPPED,
    WINDOW_SIZE,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    random_text,
    records,
)

INSULTS = ("numbskull", "dimwit", "buffoon")


def subsequences(window: np.ndarray) -> Counter:
    weights = Counter()
    for positions in combinations(range(WINDOW_SIZE), SUBSEQUENCE_LENGTH):
        symbols = tuple(window[list(positions)])
        skipped = positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH
        if skipped <= MAX_SKIPPED and BLANK not in symbols:
            weights[symbols] += DECAY**skipped * string_kernel.WEIGHTS[0]
    return weights


def make_sentence(rng: Random, word: str = "") -> str:
    return f"{random_text(rng, 4)} {word} {random_text(rng, 4)}."


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = Random(1)
    texts = [
        make_sentence(rng, INSULTS[n % 3] if n % 2 else "") for n in range(600)
    ] + [None, ""]
    label_rows = [(n, n % 2) for n in range(602)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    return toxicity.train(corpus(spark, texts), labels_df, landmarks=150)


def test_kernel_sums_over_shared_subsequences():
    windows = np.random.default_rng(1).integers(
        4, size=(12, WINDOW_SIZE), dtype=np.uint8
    )
    features = [subsequences(window) for window in windows]
    expected = [
        [sum(a[key] * b[key] for key in a) for b in features[:5]] for a in features
    ]
    assert string_kernel.compute_kernel_matrix(windows, windows[:5]) == pytest.approx(
        np.array(expected), rel=1e-5
    )


def test_score_table_margins_match_direct_kernel_evaluation():
    rng = np.random.default_rng(2)
    symbols = rng.integers(5, size=400, dtype=np.uint8)
    windows = sliding_window_view(
        np.append(symbols, [BLANK] * (WINDOW_SIZE - 1)), WINDOW_SIZE
    )
    svm = string_kernel.KernelSVM(windows[:300:10], rng.normal(size=30), 0.5)
    expected = (
        string_kernel.compute_kernel_matrix(windows, svm.landmarks) @ svm.coefficients
        + 0.5
    )
    actual = string_kernel.sliding_margins(
        symbols, string_kernel.build_score_table(svm), svm.bias
    )
    assert actual == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        ".".join,
        " ".join,
        lambda w: f"{w[:3]}x{w[3:]}",
        lambda w: f"{w[:4]} {w[4:]}",
    ],
)
def test_detects_obfuscated_insults_in_unseen_sentences(model, disguise):
    rng = Random(2)
    toxic = [make_sentence(rng, disguise(word)) for word in INSULTS * 20]
    clean = [make_sentence(rng) for _ in range(200)]
    assert np.mean(toxicity.score_texts(toxic, model) >= toxicity.THRESHOLD) >= 0.95
    assert np.mean(toxicity.score_texts(clean, model) >= toxicity.THRESHOLD) <= 0.01


def test_scores_full_text_independently_of_other_rows(spark, model):
    long_text = "all is calm. " * 20_000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} you dimwit",
        "you dimwit",
        "you dimwit",
    ]
    actual = records(toxicity.with_toxicity(corpus(spark, texts), model))
    scores = [row["toxicity"] for row in actual]
    assert scores == pytest.approx(
        [toxicity.score_texts([text or ""], model)[0] for text in texts]
    )
    assert scores[:3] == [0, 0, 0] and max(scores[:-3]) < toxicity.THRESHOLD
    assert scores[-4] < scores[-3] and scores[-2] == scores[-1] > toxicity.THRESHOLD
    assert preserves_input_columns(actual)
    assert records(toxicity.with_toxicity(corpus(spark, []), model)) == []


@pytest.mark.parametrize("toxic, clean", [([], []), (["dimwit"], []), ([], ["fine"])])
def test_scores_are_zero_when_training_class_is_missing(toxic, clean):
    assert toxicity.score_texts(
        ["dimwit", ""], toxicity.fit(toxic, clean)
    ).tolist() == [0, 0]


def test_scores_stay_below_threshold_when_training_texts_have_no_letters():
    scores = toxicity.score_texts(["dimwit", "fine"], toxicity.fit(["!!", "1"], ["?"]))
    assert scores.max() < toxicity.THRESHOLD
