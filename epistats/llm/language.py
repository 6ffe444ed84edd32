"""Language identification by cross-parsing.

A text is greedily parsed, left to right, into the longest phrases that occur in a language sample.
The phrase count times the bits needed to encode a phrase estimates the text's cross-entropy with
that language (Ziv and Merhav, "A measure of relative entropy between individual sequences", 1993).
A suffix automaton of the sample finds the longest matches in one transition per byte.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epistats.llm.arrays import sizes_to_offsets, to_utf8_bytes
from epistats.llm.frames import annotate, sample_per_label, sanitize_text

UNDETERMINED = "und"
SAMPLE_ROWS = 1000
SAMPLE_BYTES = 2**16

# Texts are split into segments of this size for vectorized parsing. Phrases never span segments.
SEGMENT_BYTES = 512

# All non-letter ASCII bytes map to a space. The padding byte never occurs in valid UTF-8.
NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
PAD_BYTE = b"\xff"


class SuffixAutomaton(NamedTuple):
    """The edges of a suffix automaton, whose root is state 0, and the size of its sample."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    sample_size: int


def build_suffix_automaton(sample: bytes) -> SuffixAutomaton:
    """Build the minimal automaton whose paths from the root match all substrings of a sample."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][symbol]
        if depths[target] > depths[state] + 1:
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone = len(edges) - 1
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return SuffixAutomaton(
        np.repeat(
            np.arange(len(edges), dtype=np.int32), [len(outgoing) for outgoing in edges]
        ),
        np.fromiter(chain.from_iterable(edges), np.uint8),
        np.fromiter(
            chain.from_iterable(outgoing.values() for outgoing in edges), np.int32
        ),
        len(sample),
    )


def count_phrases(segments: np.ndarray, automaton: SuffixAutomaton) -> np.ndarray:
    """Count the phrases in each column of bytes. A byte absent from the sample is its own phrase.

    The automaton is expanded into a dense transition table in which a missing edge starts the next
    phrase: it leads to one of the first rows, which represent the states after reading one byte.
    The phrase count is the number of visits to those rows.
    """
    from_root = automaton.sources == 0
    width = np.count_nonzero(from_root) + 1
    symbol_to_column = np.zeros(256, np.int32)
    symbol_to_column[automaton.symbols[from_root]] = np.arange(1, width)
    transitions = np.empty(
        (width + automaton.targets.max(initial=0) + 1, width), np.int32
    )
    transitions[:] = np.arange(width) * width
    sources = width + automaton.sources
    targets = width + automaton.targets
    transitions[sources, symbol_to_column[automaton.symbols]] = targets * width
    transitions[1:width] = transitions[targets[from_root]]
    row_offsets, phrase_counts = np.zeros((2, segments.shape[1]), np.int32)
    for symbols in segments:
        row_offsets = transitions.take(row_offsets + symbol_to_column.take(symbols))
        phrase_counts += row_offsets < width * width
    return phrase_counts


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize texts to lowercase words delimited by single spaces."""
    joined = PAD_BYTE.join(
        b" %b " % text for text in to_utf8_bytes(pc.utf8_lower(texts))
    )
    data = np.frombuffer(joined.translate(NON_ALPHA_TO_SPACE), np.uint8)
    is_space = data == ord(" ")
    is_space[1:] &= is_space[:-1].copy()
    is_space[0] = False
    return data[~is_space].tobytes().split(PAD_BYTE)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _sample_segments(texts: Sequence[str], max_bytes: int) -> bytes:
    """Sample random segments round-robin across texts, so that no single text dominates."""
    text_array = pa.array(texts)
    rng = np.random.default_rng(0)
    shuffled_segments = [
        [
            text[start : start + SEGMENT_BYTES]
            for start in rng.permutation(range(0, len(text), SEGMENT_BYTES))
        ]
        for text, has_letter in zip(
            _normalize_texts(text_array), _has_letter(text_array)
        )
        if has_letter
    ]
    return b"".join(
        chain.from_iterable(zip_longest(*shuffled_segments, fillvalue=b""))
    )[:max_bytes]


def train(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES
) -> dict[str, SuffixAutomaton]:
    """Build an automaton per ``lang`` from ``sample_bytes`` bytes of up to ``sample_rows`` texts.

    Rows with no language, no id or no letters are skipped, and duplicate rows count once.
    """
    texts_by_language = sample_per_label(
        docs, docs, "lang", sample_rows, 8 * sample_bytes
    )
    samples = {
        language: _sample_segments(texts, sample_bytes)
        for language, texts in texts_by_language.items()
    }
    return {
        language: build_suffix_automaton(sample)
        for language, sample in samples.items()
        if sample
    }


def estimate_cross_entropies(
    texts: pa.Array, automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Estimate each text's cross-entropy in bits per byte, with one row per automaton."""
    normalized = _normalize_texts(texts)
    sizes = np.array([len(text) for text in normalized])
    pad_sizes = -sizes % SEGMENT_BYTES
    padded = b"".join(
        text + PAD_BYTE * count for text, count in zip(normalized, pad_sizes.tolist())
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    segment_offsets = sizes_to_offsets((sizes + pad_sizes) // SEGMENT_BYTES)[:-1]
    # A phrase is encoded as either a position in the sample or a literal byte.
    bits_per_phrase = np.log2([[automaton.sample_size + 256] for automaton in automata])
    phrase_counts = [
        np.add.reduceat(count_phrases(segments, automaton), segment_offsets)
        for automaton in automata
    ]
    return (np.array(phrase_counts) - pad_sizes) * bits_per_phrase / sizes


def with_language(docs: DataFrame, model: Mapping[str, SuffixAutomaton]) -> DataFrame:
    """Add the ``language`` with the lowest cross-entropy over each full text, without a shuffle.

    ``confidence``, from 0 to 1, is the fraction of bits saved relative to the second-best language.
    Ties are broken by language name. Texts that are null or have no letters get ``und`` with
    confidence 0, as do all texts if the model is empty. Duplicate rows get the same result.
    Existing columns with these two names are overwritten, and all others are preserved.
    """
    languages = sorted(model)
    automata = [model[language] for language in languages]

    def detect_languages(texts: pa.Array) -> dict[str, object]:
        if not languages:
            return {
                "language": [UNDETERMINED] * len(texts),
                "confidence": np.zeros(len(texts)),
            }
        entropies = estimate_cross_entropies(texts, automata)
        has_letter = _has_letter(texts)
        best, second_best, *_ = [*np.sort(entropies, axis=0), np.inf]
        return {
            "language": np.where(
                has_letter, np.take(languages, entropies.argmin(axis=0)), UNDETERMINED
            ),
            "confidence": np.where(has_letter, 1 - best / second_best, 0.0),
        }

    output_schema = "language string, confidence double"
    return annotate(
        docs, detect_languages, output_schema, sanitize_text(), chunk_bytes=2**22
    )
