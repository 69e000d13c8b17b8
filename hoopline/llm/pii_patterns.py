"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable

import regex

Span = tuple[str, int, int]

# The email and IP patterns only match at the start of a run of their leading characters, or where
# the previous match ended. This finds the same leftmost matches as a naive search, in linear time.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(match: str) -> str:
    return re.sub("[^0-9]+", "", match)


def is_card_number(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _digits(match)
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


# Maps each PII kind to (prefilter characters, pattern, validator). Any match contains at least one
# of the prefilter characters.
_RULES: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": ("@", _EMAIL, bool),
    "ip": ("0123456789", _IP, _is_ip_address),
    "card": ("0123456789", _CARD, is_card_number),
    "phone": ("+", _PHONE, lambda match: 9 <= len(_digits(match)) <= 15),
}
PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for each leftmost match that passes validation, grouped by kind."""
    return [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _RULES.items()
        if any(map(text.__contains__, prefilter_chars))
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
