"""Detect well-known PII formats and other candidate identifiers in a single text."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

PII_KINDS = ("email", "ip", "card", "phone")

# The email pattern consumes every possible local part, and the IP pattern only matches at the start of a number.
# This finds the same matches as retrying at every character, but in linear time.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate is an IBAN in blocks of four, a sequence of digit groups, or any other token with an optional "@" prefix.
_TOKEN_END_PATTERN = r"(?![._@+/:-]?[A-Za-z0-9])"
_IBAN_PATTERN = rf"[A-Z]{{2}}[0-9]{{2}}(?: [A-Z0-9]{{4}}{_TOKEN_END_PATTERN}){{2,}}+(?: [A-Z]{{0,2}}[0-9][A-Z0-9]{{0,2}}{_TOKEN_END_PATTERN})?"
_DIGIT_GROUP_PATTERN = (
    rf"(?:\([0-9]++\)(?=[ -]?[0-9])|[0-9]++(?:[.-][0-9]++)*+{_TOKEN_END_PATTERN})"
)
_TOKEN_PATTERN = r"@?[A-Za-z0-9_]++(?:[.@+/:-][A-Za-z0-9_]++)*+"
_CANDIDATE_PATTERN = re.compile(
    rf"{_IBAN_PATTERN}|\+?{_DIGIT_GROUP_PATTERN}(?:[ -]?{_DIGIT_GROUP_PATTERN})*+|{_TOKEN_PATTERN}"
)

_YEAR = r"(?:19|20)[0-9]{2}"
_DAY = r"(?:[0-2]?[0-9]|3[01])"
_DATE_PATTERN = rf"{_YEAR}[./-]{_DAY}[./-]{_DAY}|{_DAY}[./-]{_DAY}[./-]{_YEAR}"
_TIME_PATTERN = r"[0-2]?[0-9](?::[0-5][0-9]){1,2}(?:[ap]m|Z)?"
_DATE_OR_TIME_PATTERN = re.compile(
    rf"(?:{_DATE_PATTERN})(?:T{_TIME_PATTERN})?|{_TIME_PATTERN}"
)

_DIGIT_PATTERN = re.compile(r"[0-9]")
_IDENTIFIER_CHAR_PATTERN = re.compile(r"[0-9@_]")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

_CONTEXT_CHARACTERS = 64

Span = tuple[int, int, str | None]


def find_mentions(text: str, min_length: int = 1) -> list[Span]:
    """Return (start, end, kind) for each known PII match, followed by other candidate identifiers with kind None."""
    if not _IDENTIFIER_CHAR_PATTERN.search(text):
        return []
    pii_spans = sorted(_find_pii_matches(text))
    starts = [start for start, _, _ in pii_spans]
    running_max_end = [0, *accumulate((end for _, end, _ in pii_spans), max)]
    matches = _CANDIDATE_PATTERN.finditer(_mask_spans(text, pii_spans))
    candidates = (
        match.span()
        for match in matches
        if len(match[0]) >= min_length and _is_candidate_identifier(match[0])
    )
    return pii_spans + [
        (start, end, None)
        for start, end in candidates
        if running_max_end[bisect_left(starts, end)] <= start
    ]


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span: one or two lowercased context words, with `_` marking the span."""
    before = [
        "^",
        "^",
        *_WORD_PATTERN.findall(
            text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
        ),
    ]
    after = [
        *_WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARACTERS].lower()),
        "$",
        "$",
    ]
    patterns = (
        f"{before[-1]} _",
        f"{before[-2]} {before[-1]} _",
        f"{before[-1]} _ {after[0]}",
        f"_ {after[0]} {after[1]}",
    )
    return [pattern for pattern in patterns if _WORD_PATTERN.search(pattern)]


def _find_pii_matches(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from (
            (*match.span(), "email")
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        )
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(value: str) -> bool:
    return all(float(octet) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(value))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_DIGIT_PATTERN.findall(value)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask the sorted spans with letters, so that adjacent digits are not grouped with the digits inside a span."""
    parts, cursor = [], 0
    for start, end, _ in spans:
        parts += [text[cursor:start], "x" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _is_candidate_identifier(value: str) -> bool:
    return bool(
        _IDENTIFIER_CHAR_PATTERN.search(value.strip("_"))
    ) and not _DATE_OR_TIME_PATTERN.fullmatch(value)
