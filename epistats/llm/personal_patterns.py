"""Detection of fixed-format PII using regular expressions and validators."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span of a given ``kind``, covering code points ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


# A match that fails after its first run of characters would fail from any start inside that run.
# (*SKIP) avoids those retries, which take quadratic time on a long run.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool),
    "ip": (r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9]++)++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# Every pattern requires at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pii_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
