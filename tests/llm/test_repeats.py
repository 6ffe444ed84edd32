"""Test BWT merging against sorted suffixes, and substring deduplication against brute force."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epistats.llm import bwt, repeats
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    random_text,
    records,
    table,
)
from tests.support import explain_plan

STRINGS = st.lists(st.text("ab\0", max_size=25).map(str.encode), min_size=1, max_size=6)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 12))
def test_bwt_merge_sorts_suffixes_and_returns_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        text = [
            symbol for string in strings for symbol in (*(b + 1 for b in string), 0)
        ]
        suffix_array = bwt.build_suffix_array(np.array(text))
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        transforms.append(np.array(text, np.uint16)[suffix_array - 1])
        suffixes += [
            text[start : text.index(0, start)][:depth] for start in suffix_array
        ]
    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes) and sorted(interleave) == list(
        range(len(suffixes))
    )
    assert lcp.tolist() == [0, *(len(commonprefix(pair)) for pair in pairwise(merged))]


@settings(max_examples=200, deadline=None, database=None)
@given(STRINGS, st.integers(1, 8), st.integers(1, 60))
def test_repeat_detection_is_independent_of_shard_count(strings, length, shard_symbols):
    seen, expected = set(), []
    for string in strings:
        for window in (
            string[start : start + length] for start in range(len(string) + 1)
        ):
            expected.append(len(window) == length and window in seen)
            seen.add(window)
    assert bwt.mark_repeat_starts(strings, length, shard_symbols).tolist() == expected


@pytest.mark.parametrize("length, max_occurrences", [(100, 10**6), (100, 3), (12, 20)])
def test_removes_all_but_first_occurrence(spark, length, max_occurrences):
    rng = Random(1)
    source = random_text(rng, 200)
    long_text = random_text(rng, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"<{long_text[64_000:66_500]}>",
        "abc" * 34,
        "abcd" * 26,
    ]
    for i in range(120):
        start = rng.choice([0, 0, rng.randrange(900)])
        passage = source[start : start + rng.choice([60, 98, 99, 100, 101, 300])]
        texts.append(f"{random_text(rng, i % 9)}{i}{passage}{random_text(rng, i % 7)}")
    edge_case = random_text(rng, 40, "xyz")
    texts += [
        edge_case[:99],
        edge_case[:99],
        edge_case[99:199],
        edge_case[99:199],
        edge_case[50:150],
        *texts[20:40],
    ]
    actual = records(
        repeats.remove_repeats(corpus(spark, texts), length, max_occurrences)
    )
    expected = brute_force.remove_repeats(texts, length)
    assert [
        {name: row[name] for name in ("removed", "kept")} for row in actual
    ] == expected
    assert preserves_input_columns(actual)


def test_deduplicates_in_id_order_and_leaves_null_id_rows_unchanged(spark):
    text = random_text(Random(2), 50)
    rows = [
        (2**62, text),
        (-(2**62), text),
        (-(2**62), text),
        (-(2**62), ""),
        (None, text),
    ]
    actual = records(repeats.remove_repeats(table(spark, rows)))
    assert [row["kept"].decode() for row in actual] == [text, "", text]
    assert records(repeats.remove_repeats(corpus(spark, []))) == []


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 8), st.booleans()), min_size=1
    )
)
def test_withdrawn_span_cancels_only_one_identical_span(span_specs):
    spans = [(start, start + size, False) for start, size, _ in span_specs]
    spans += [
        (start, start + size, True)
        for start, size, withdrawn in span_specs
        if withdrawn
    ]
    covered = np.zeros(40, dtype=bool)
    for start, size, withdrawn in span_specs:
        covered[start : start + size] |= not withdrawn
    span_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "withdrawn": pa.bool_()}
    )
    boundaries = np.column_stack(
        repeats._resolve_spans(pa.array(spans, span_type))
    ).ravel()
    assert (
        boundaries.tolist() == np.flatnonzero(np.diff(covered, prepend=False)).tolist()
    )


def test_deduplicates_excerpts_without_join(spark):
    excerpts_df = spark.range(500).selectExpr(
        "id AS doc_id", "3 AS offset", "X'6162' AS content"
    )
    first_occurrences_df, spans_df = repeats._deduplicate_excerpts(excerpts_df)
    assert "Join" not in explain_plan(spans_df)
    assert records(first_occurrences_df) == [
        {"doc_id": 0, "offset": 3, "content": b"ab"}
    ]
    emitted_df, withdrawn_df = (
        spans_df.filter(x).drop("withdrawn") for x in ("NOT withdrawn", "withdrawn")
    )
    expected = [{"doc_id": doc_id, "start": 3, "end": 5} for doc_id in range(1, 500)]
    assert records(emitted_df.exceptAll(withdrawn_df)) == expected
