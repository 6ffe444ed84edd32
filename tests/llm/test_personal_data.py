"""Test PII detection. All names, numbers and passwords here are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epistats.llm import crf, personal_data, personal_examples, personal_patterns
from epistats.llm.personal_patterns import Span
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    random_text,
    records,
)

FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "é",
    "b.c",
    "4111",
    "1111" * 3,
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, ".1", "1.2.3"]), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert personal_patterns.find_pii_spans(text) == brute_force.pattern_spans(text)


def test_long_character_runs_do_not_hang_or_hide_matches():
    text = "a" * 200_000 + " " + "7" * 200_000 + " " + "0" * 5000 + "1.2.3.4 x@y.z"
    assert [span.kind for span in personal_patterns.find_pii_spans(text)] == [
        "email",
        "ip",
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 4])
    model = crf.CRFModel(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(6, size=(lengths.sum(), 2))
    emissions = crf.compute_emissions(model, features)
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for seq_emissions in filter(len, np.split(emissions, np.cumsum(lengths))):
        paths = list(product(range(3), repeat=len(seq_emissions)))
        path_edges = [list(pairwise([0, *path, 0])) for path in paths]
        path_scores = np.array(
            [seq_emissions[range(len(seq_emissions)), path].sum() for path in paths]
        )
        path_scores += [
            sum(model.transitions[edge] for edge in edges) for edges in path_edges
        ]
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        best_labels += paths[path_scores.argmax()]
        marginals.append(np.tensordot(path_probs, np.eye(3)[np.array(paths)], 1))
        for prob, edges in zip(path_probs, path_edges):
            np.add.at(transition_counts, tuple(zip(*edges)), prob)
    assert crf.viterbi(emissions, lengths, model.transitions).tolist() == best_labels
    actual = crf.compute_marginals(model, features, lengths)
    assert actual[0] == pytest.approx(np.concatenate(marginals))
    assert actual[1] == pytest.approx(transition_counts)


@pytest.mark.parametrize("stickiness", [0, 30, 300])
def test_chunked_decoding_matches_full_sequence_decoding(monkeypatch, stickiness):
    rng = np.random.default_rng(2)
    lengths = np.array([3000, 0, 7, crf.PART, crf.PART + 1])
    transitions = rng.normal(size=(4, 4)) + stickiness * np.eye(4)
    model = crf.CRFModel(rng.normal(size=(5000, 4)), transitions)
    features = rng.integers(5000, size=(lengths.sum(), 3))
    chunked_labels = crf.decode(model, features, lengths)
    monkeypatch.setattr(crf, "PART", lengths.max())
    assert chunked_labels.tolist() == crf.decode(model, features, lengths).tolist()


def test_single_token_can_determine_labels_across_chunks():
    emissions = np.zeros((5 * crf.PART, 3))
    transitions = np.where(np.eye(3), 0.0, -50.0)
    emissions[:, crf.OUTSIDE_LABEL] = -100
    for position, label in product([0, 2 * crf.PART, -1], [1, 2]):
        biased_emissions = emissions.copy()
        biased_emissions[position, label] = 1
        assert set(
            crf.viterbi(biased_emissions, np.array([len(emissions)]), transitions)
        ) == {label}


def test_tagger_is_accurate_on_unseen_sentences_and_ignores_clean_text():
    examples = personal_examples.generate_sentences(600, seed=1)
    tagger = personal_data.builtin_tagger()
    predictions = personal_data.tag([row["text"] for row in examples], tagger)
    exact_matches = [
        spans == [Span(**span) for span in row["spans"]]
        for spans, row in zip(predictions, examples)
    ]
    assert np.mean(exact_matches) >= 0.98
    clean_texts = [random_text(Random(seed), 300).capitalize() for seed in range(20)]
    clean_texts += [
        'the "Software" (see [1])',
        'df.where(f("key") > 2).show()  # and/or: `x[0]`',
    ]
    assert not any(
        personal_data.tag([*clean_texts, "Word " * 500, "NO!! " * 500], tagger)
    )


def test_chunked_tagging_matches_full_text_tagging(monkeypatch):
    text = "\n".join(
        row["text"] for row in personal_examples.generate_sentences(200, seed=2)
    )
    text += "\n" + "x" * 5000 + " y" * 5000
    expected = personal_data.tag(["", text], personal_data.builtin_tagger())
    monkeypatch.setattr(personal_data, "PASSAGE_CHARS", 1000)
    assert personal_data.tag(["", text], personal_data.builtin_tagger()) == expected


def test_detects_and_masks_pii_across_entire_document(spark):
    filler = random_text(Random(1), 30_000)
    expected = {
        "😀 a@b.org, 10.0.0.256 and 10.0.0.1": "😀 <EMAIL>, 10.0.0.256 and <IP>",
        "pay 4111 1111 1111 1111 or 4111111111111112": "pay <CARD> or 4111111111111112",
        "ring +1.20.30.199 now": "ring <PHONE> now",
        "ask Dr. Zoë Quill for password=x81kq2z7hh0a": "ask Dr. <NAME> for password=<SECRET>",
        f"{filler} call 555-010-4477": f"{filler} call <TELEPHONE>",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs = corpus(spark, [*expected, *expected])
    tagger = personal_data.builtin_tagger()
    actual = records(personal_data.with_personal_data(docs, tagger))
    assert [row["masked_text"] for row in actual] == [*expected.values()] * 2
    assert [tuple(span.values()) for span in actual[0]["matched"]] == [
        ("email", 2, 9),
        ("ip", 26, 34),
    ]
    assert [span["kind"] for span in actual[2]["matched"]] == ["ip", "phone"]
    assert preserves_input_columns(actual)
    assert records(personal_data.with_personal_data(corpus(spark, []), tagger)) == []


def test_train_learns_new_entity_type_from_dataframe(spark):
    rows = [(f"badge B{n:03d} opens door {n}", [("badge", 6, 10)]) for n in range(40)]
    rows += [(None, None), ("", []), ("nothing", [None, ("badge", None, 3)])]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    train_df = spark.createDataFrame(rows, schema)
    tagger = personal_data.train(train_df)
    assert personal_data.tag(["my badge K777 opens it"], tagger) == [[("badge", 9, 13)]]
    assert personal_data.tag(
        ["badge B001"], personal_data.train(train_df.limit(0))
    ) == [[]]


def test_detects_spans_as_long_as_training_spans():
    rng = Random(3)
    codes = [
        " ".join(str(rng.randrange(1000, 9999)) for _ in range(24)) for _ in range(31)
    ]
    texts = [f"recovery code {code} keep it safe" for code in codes]
    span = Span("code", 14, 14 + len(codes[0]))
    tagger = personal_data.fit(texts[1:], [[span]] * 30)
    assert personal_data.tag(texts[:1], tagger) == [[span]]
