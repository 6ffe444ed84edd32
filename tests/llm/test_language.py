"""Test language detection by cross-parsing with suffix automata, using synthetic languages."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epistats.llm import language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    random_text,
    records,
)

VOCABULARIES = {
    "north": random_text(Random(1), 300).split(),
    "south": random_text(Random(2), 300).split(),
    "east": random_text(Random(3), 300, "абвгдежзиклмноп").split(),
}


def random_text_in_language(lang: str, rng: Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARIES[lang], k=n_words))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_count_matches_greedy_longest_match_parsing(sample, text):
    expected, start = 0, 0
    while start < len(text):
        match_ends = (
            end for end in range(start + 1, len(text) + 1) if text[start:end] in sample
        )
        expected, start = expected + 1, max(match_ends, default=start + 1)
    automaton = language.build_suffix_automaton(sample.encode())
    column = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert language.count_phrases(column, automaton).tolist() == [expected]
    assert automaton.targets.max() < 2 * len(sample)


def test_detects_language_of_unseen_texts_with_imbalanced_training_data(spark):
    rng = Random(4)
    class_sizes = {"north": 200, "south": 8, "east": 2}
    rows = [
        (random_text_in_language(lang, rng, 80), lang)
        for lang, size in class_sizes.items()
        for _ in range(size)
    ]
    rows += [(None, "mute"), ("123", "digits"), ("no label", None)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    train_df = spark.createDataFrame(
        rows_with_ids * 2, "doc_id long, text string, lang string"
    )
    model = language.train(train_df, sample_rows=100, sample_bytes=20_000)
    assert model.keys() == class_sizes.keys() and model["north"].sample_size == 20_000

    expected = {
        random_text_in_language(lang, rng, 25).upper(): lang
        for lang in [*class_sizes] * 20
    }
    expected[
        f"{random_text_in_language('north', rng, 2000)} {random_text_in_language('east', rng, 30_000)}"
    ] = "east"
    expected |= dict.fromkeys([None, "", " \n", "12 + 3", "😀"], "und")
    actual = records(
        language.with_language(corpus(spark, [*expected, *EDGE_CASE_TEXTS]), model)
    )
    assert [row["language"] for row in actual[: len(expected)]] == list(
        expected.values()
    )
    assert all(0 <= row["confidence"] <= (row["language"] != "und") for row in actual)
    assert actual[-1]["language"] in class_sizes and preserves_input_columns(actual)
    assert records(language.with_language(corpus(spark, []), model)) == []


def test_handles_ties_single_language_and_empty_model(spark):
    docs = corpus(spark, ["abc"])
    automaton = language.build_suffix_automaton(b" abc ")
    empty_model = language.train(
        docs.selectExpr("doc_id", "text", "string(NULL) AS lang")
    )
    models = [{"b": automaton, "a": automaton}, {"b": automaton}, empty_model]
    actual = [records(language.with_language(docs, model))[0] for model in models]
    assert [(row["language"], row["confidence"]) for row in actual] == [
        ("a", 0),
        ("b", 1),
        ("und", 0),
    ]
