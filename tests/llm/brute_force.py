"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import combinations


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def _tokenize(text: str | None, pattern: bytes) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def _ngrams(words: Sequence, size: int) -> list[tuple]:
    size = min(size, len(words))
    return (
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        if words
        else []
    )


def marked_spans(mask: bytearray) -> list[dict]:
    return [
        {"start": run.start(), "end": run.end()} for run in re.finditer(b"\1+", mask)
    ]


def contamination(
    texts: Iterable, items: Iterable[tuple], window: int = 13
) -> list[dict]:
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in items:
        for words in _ngrams(_tokenize(text, pattern), window):
            ngram_index.setdefault(words, set()).add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for text in texts:
        words = _tokenize(text, pattern)
        hit_mask = bytearray(len(words))
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_mask[start : start + size] = b"\1" * size
                    matched_ids |= ids
        metrics = {
            "n_words": len(words),
            "n_hit": sum(hit_mask),
            "hit_spans": marked_spans(hit_mask),
        }
        is_contaminated = any(hit_mask) and 20 * sum(hit_mask) >= len(words)
        results.append(
            metrics | {"item_ids": sorted(matched_ids), "contaminated": is_contaminated}
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    return set(_ngrams(_tokenize(text, rb"[^\x20\x09-\x0D]+"), size))


def similar_pairs(
    texts: Mapping[int, str | None], shingle_size: int, threshold: float
) -> dict[tuple, float]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(str(threshold))
    similarities = {}
    for a, b in combinations(sorted(shingle_sets), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and overlap >= min_jaccard * len(shingle_sets[a] | shingle_sets[b]):
            similarities[a, b] = overlap / len(shingle_sets[a] | shingle_sets[b])
    return similarities


def connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    labels, edges = {node: node for node in node_ids}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_repeats(texts: Iterable[str | None], min_length: int) -> list[dict]:
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(content[start : start + min_length])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append({"removed": marked_spans(duplicate_mask), "kept": deduplicated})
    return results
