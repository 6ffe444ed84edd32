"""Detection and masking of personal data (PII).

Patterns match PII with a fixed format. A conditional random field (CRF) over word shapes adds
entities that can only be recognized from context, such as names, street addresses and passwords.
It labels the tokens of each line with BIO tags: beginning, inside or outside of a span.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.llm import crf, personal_examples, personal_patterns
from epistats.llm.arrays import (
    mark_run_starts,
    to_code_points,
    find_parent_indices,
    batch_by_size,
    translate,
)
from epistats.llm.frames import annotate, sanitize_text
from epistats.llm.hashing import hash_spans
from epistats.llm.personal_patterns import Span

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_CHARS = 2_000
PASSAGE_CHARS = 2**18

# Character class flags. A word's shape combines its characters' flags with its capitalization,
# its size class and whether it is attached to the previous token.
LOWER, UPPER, DIGIT, MARK = 1, 2, 4, 8
UPPERCASE_FLAG = 8
SIZE_CLASSES = (2, 3, 4, 5, 7, 12, 17)
MARK_SHAPES, REPETITION, ATTACHED = 128, 255, 256
NUM_SHAPES = 512

# The context window has CONTEXT tokens on each side. Frequent words are used as cue features.
CONTEXT = 2
MIN_CUE_LINES = 8

# A span longer than this multiple of the longest labelled span is treated as a false positive
# caused by the CRF extending a label across repetitive text.
SPAN_SLACK = 2.0


class Tagger(NamedTuple):
    """A trained CRF with its entity ``kinds``, sorted cue word hashes and maximum span length."""

    kinds: Sequence[str]
    cues: np.ndarray
    field: crf.CRFModel
    max_span_tokens: float


class Tokens(NamedTuple):
    """Word and punctuation tokens of a batch of texts, with offsets into the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    hashes: np.ndarray
    line_lengths: np.ndarray
    text_bounds: np.ndarray


def _char_flags(character: str) -> int:
    if character.isalnum():
        return DIGIT if character.isdigit() else UPPER if character.isupper() else LOWER
    return 0 if character.isspace() else MARK


def _tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into alphanumeric runs and runs of one punctuation mark, and compute shapes."""
    code_points, text_bounds = to_code_points(texts)
    flags = translate(code_points, _char_flags)
    byte_codes = np.minimum(code_points, 255).astype(np.uint8)
    run_bounds = np.flatnonzero(
        mark_run_starts(np.where(flags == MARK, byte_codes | 128, flags > 0))
    )
    is_token = flags[run_bounds[:-1]] > 0
    starts = run_bounds[:-1].compress(is_token)
    ends = run_bounds[1:].compress(is_token)
    token_flags = np.bitwise_or.reduceat(flags, starts)
    sizes = ends - starts
    # Length is informative for numbers. For words it only serves to distinguish initials.
    effective_sizes = np.where(token_flags & DIGIT, sizes, np.minimum(sizes, 2))
    size_class = np.searchsorted(SIZE_CLASSES, effective_sizes, side="right")
    word_shapes = (
        token_flags
        + UPPERCASE_FLAG * (flags[starts] == UPPER)
        + 2 * UPPERCASE_FLAG * size_class
    )
    punct_shapes = np.where(
        sizes > 1, REPETITION, MARK_SHAPES + np.minimum(byte_codes[starts], 126)
    )
    shapes = np.where(token_flags == MARK, punct_shapes, word_shapes) + ATTACHED * (
        flags[starts - 1] > 0
    )
    hashes = hash_spans(byte_codes.tobytes().lower(), starts, ends)
    line_ends = np.searchsorted(starts, np.flatnonzero(byte_codes == ord("\n")))
    # A word that repeats the previous one adds no information, so mask its shape and cue hash.
    is_repeat = ~mark_run_starts(hashes) & (token_flags < DIGIT)
    is_repeat[line_ends[line_ends < len(starts)]] = False
    shapes[is_repeat], hashes[is_repeat] = REPETITION, 0
    return Tokens(
        starts, ends, shapes, hashes, np.diff(line_ends, prepend=0), text_bounds
    )


def _extract_features(tokens: Tokens, cues: np.ndarray) -> np.ndarray:
    """Return shape and cue feature indices for each token and its neighbours on the same line."""
    cue_ids = pc.index_in(tokens.hashes, pa.array(cues)).fill_null(-1).to_numpy() + 1
    line_ids = np.repeat(np.arange(len(tokens.line_lengths)), tokens.line_lengths)
    positions = np.arange(len(line_ids)) + CONTEXT * (line_ids + 1)
    padded = np.zeros(
        (2, len(line_ids) + CONTEXT * (len(tokens.line_lengths) + 1)), np.intp
    )
    padded[0, positions], padded[1, positions] = tokens.shapes, cue_ids
    padded[1] += NUM_SHAPES
    columns = [
        padded.take(positions + shift, axis=1)
        + window_index * (NUM_SHAPES + len(cues) + 1)
        for window_index, shift in enumerate(range(-CONTEXT, CONTEXT + 1))
    ]
    return np.concatenate(columns).T


def fit(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    span_slack: float = SPAN_SLACK,
) -> Tagger:
    """Train on texts and their spans. Kind ``k`` has labels ``2k + 1`` (B) and ``2k + 2`` (I)."""
    tokens = _tokenize(texts)
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    labels = np.full(len(tokens.starts), crf.OUTSIDE_LABEL)
    max_span_length = 1
    for offset, text_spans in zip(tokens.text_bounds, spans):
        for span in text_spans:
            start, end = np.searchsorted(
                tokens.starts, [offset + span.start, offset + span.end]
            )
            labels[start:end] = (
                2 * kinds.index(span.kind) + 1 + (np.arange(start, end) > start)
            )
            max_span_length = max(max_span_length, end - start)
    lines = np.split(tokens.hashes, np.cumsum(tokens.line_lengths))
    vocabulary, line_counts = np.unique(
        np.concatenate([*map(np.unique, lines)]), return_counts=True
    )
    is_word = tokens.shapes < MARK_SHAPES
    cues = np.intersect1d(
        vocabulary[line_counts >= MIN_CUE_LINES], tokens.hashes[is_word]
    )
    prev_label, next_label = np.indices([2 * len(kinds) + 1] * 2)
    allowed_transitions = (
        (next_label == crf.OUTSIDE_LABEL)
        | (next_label % 2 == 1)
        | ((prev_label + 1) // 2 == next_label // 2)
    )
    num_features = (2 * CONTEXT + 1) * (NUM_SHAPES + len(cues) + 1)
    model = crf.fit(
        _extract_features(tokens, cues),
        tokens.line_lengths,
        labels,
        num_features,
        allowed_transitions,
    )
    return Tagger(kinds, cues, model, span_slack * max_span_length)


@cache
def builtin_tagger() -> Tagger:
    """Train a tagger on the library's built-in labelled examples, cached per process."""
    rows = personal_examples.generate_sentences()
    return fit(
        [row["text"] for row in rows],
        [[Span(**s) for s in row["spans"]] for row in rows],
    )


def train(
    examples: DataFrame,
    max_rows: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
    span_slack: float = SPAN_SLACK,
) -> Tagger:
    """Train on a DataFrame of ``text`` and ``spans``, each with ``kind``, ``start`` and ``end``.

    Samples at most ``max_rows`` rows from those with up to ``max_chars`` characters. Null texts are
    skipped, and spans that are null or have a null field are ignored.

    The tagger accepts spans of up to ``span_slack`` times the token count of the longest labelled
    span. An infinite ``span_slack`` disables the limit.
    """
    eligible = examples.select("text", "spans").filter(F.length("text") <= max_chars)
    rows = eligible.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    spans = [
        [span for span in row.spans or () if span and None not in [*span]]
        for row in rows
    ]
    return fit([row.text for row in rows], spans, span_slack)


def _split_passages(text: str) -> Iterator[tuple[int, str]]:
    """Split a text into size-limited passages with offsets, preferring line or word boundaries."""
    start = 0
    while (limit := start + PASSAGE_CHARS) < len(text):
        end = (
            text.rfind("\n", start, limit) + 1
            or text.rfind(" ", start, limit) + 1
            or limit
        )
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def _decode_spans(
    texts: Sequence[str], tagger: Tagger
) -> Iterator[tuple[int, int, int, int]]:
    """Return the text index, kind index, start and end of each predicted span."""
    tokens = _tokenize(texts)
    labels = crf.decode(
        tagger.field, _extract_features(tokens, tagger.cues), tokens.line_lengths
    )
    span_tokens = np.flatnonzero(labels)
    is_span_start = (labels[span_tokens] % 2 == 1) | mark_run_starts(
        span_tokens - np.arange(len(span_tokens))
    )
    first_tokens = span_tokens[is_span_start]
    last_tokens = span_tokens[np.roll(is_span_start, -1)]
    first_tokens, last_tokens = np.compress(
        last_tokens - first_tokens < tagger.max_span_tokens,
        [first_tokens, last_tokens],
        axis=1,
    )
    text_indices = find_parent_indices(tokens.text_bounds, tokens.starts[first_tokens])
    span_bounds = (
        np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        - tokens.text_bounds[text_indices]
    )
    return zip(text_indices, (labels[first_tokens] - 1) // 2, *span_bounds.tolist())


def tag(texts: Sequence[str], tagger: Tagger) -> list[list[Span]]:
    """Return the spans that the CRF predicts for each text, decoding in size-limited batches."""
    passages = [
        (row, *passage)
        for row, text in enumerate(texts)
        for passage in _split_passages(text)
    ]
    spans: list[list[Span]] = [[] for _ in texts]
    for batch_slice in batch_by_size(
        [len(passage) for _, _, passage in passages], 2 * PASSAGE_CHARS
    ):
        rows, offsets, passage_texts = zip(*passages[batch_slice])
        for i, kind, start, end in _decode_spans(passage_texts, tagger):
            spans[rows[i]].append(
                Span(tagger.kinds[kind], offsets[i] + start, offsets[i] + end)
            )
    return spans


def _filter_uncovered_spans(
    tagged: list[Span], matched: list[Span], size: int
) -> list[Span]:
    """Return the tagged spans not fully covered by pattern matches, sorted by kind and start."""
    covered = np.zeros(size, dtype=bool)
    for span in matched:
        covered[span.start : span.end] = True
    return sorted(span for span in tagged if not covered[span.start : span.end].all())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect and mask PII in each full text, adding three columns without a shuffle.

    ``matched`` lists the spans found by patterns and ``tagged`` the additional spans found by the
    CRF. Both are sorted by kind and then start, with offsets in code points. In ``masked_text``,
    each span or run of overlapping spans is replaced by a placeholder such as ``<EMAIL>``.

    A null text has no spans and stays null. Results depend only on the text, so duplicate rows get
    the same result. Existing columns with these three names are overwritten, and all others are
    preserved.
    """

    def detect_and_mask(text_array: pa.Array) -> dict[str, list]:
        texts = text_array.to_pylist()
        may_match = pc.match_substring_regex(
            text_array, personal_patterns.PREFILTER_PATTERN
        ).to_pylist()
        matched = [
            personal_patterns.find_pii_spans(t) if is_candidate else []
            for t, is_candidate in zip(texts, may_match)
        ]
        tagged = tag(texts, tagger)
        masked = [None] * len(texts)
        for row, text in enumerate(texts):
            if matched[row] or tagged[row]:
                tagged[row] = _filter_uncovered_spans(
                    tagged[row], matched[row], len(text)
                )
                masked[row] = _mask_spans(text, matched[row] + tagged[row])
        return {"matched": matched, "tagged": tagged, "masked_text": masked}

    spans_type = "array<struct<kind string, start long, end long>>"
    output_schema = f"matched {spans_type}, tagged {spans_type}, masked_text string"
    annotated = annotate(
        docs, detect_and_mask, output_schema, sanitize_text(), chunk_bytes=2**22
    )
    return annotated.withColumn("masked_text", F.coalesce("masked_text", "text"))
