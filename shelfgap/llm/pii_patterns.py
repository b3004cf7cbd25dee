"""Regex detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


_AT, _DIGIT = re.compile("@"), re.compile("[0-9]")
# Maps each kind to (prefilter, pattern, validator). The email and IP patterns scan a long run of letters or
# digits only once, instead of rescanning it from every position.
_RULES = {
    "email": (
        _AT,
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (_DIGIT, re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (_DIGIT, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        _DIGIT,
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)
# Standard card (ungrouped or in groups of four) and phone formats, used to delimit a number next to other digits.
_STANDARD_CARD_PATTERN = re.compile(
    r"[0-9](?<![0-9]{2})(?:[0-9]{13,18}|[0-9]{3}([ -])[0-9]{4}(?:\1[0-9]{4}){2})(?![0-9])"
)
_STANDARD_PHONE_PATTERN = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?![0-9])")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start, then rule order."""
    matched_prefilters = {
        prefilter for prefilter in (_AT, _DIGIT) if prefilter.search(text)
    }
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _RULES.items()
        if prefilter in matched_prefilters
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)


def find_embedded_number_spans(text: str, matches: list[Span]) -> list[Span]:
    """Return ``number`` spans for card and phone numbers that ``matches`` missed because of adjacent digits.

    A card number followed by an expiry date, or a phone number followed by a postcode, otherwise forms a single
    overlong match that fails validation.
    """
    if not _DIGIT.search(text):
        return []
    covered = bytearray(len(text))
    for _, start, end in matches:
        covered[start:end] = b"\1" * (end - start)
    candidates = [
        *filter(_is_card, _STANDARD_CARD_PATTERN.finditer(text)),
        *_STANDARD_PHONE_PATTERN.finditer(text),
    ]
    return [
        Span("number", *match.span())
        for match in candidates
        if not all(covered[slice(*match.span())])
    ]
