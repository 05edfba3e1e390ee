"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every IP, card or phone number lies within one match, so other text is scanned once.
_NUMERIC_SEQUENCE = re.compile(r"[+0-9][ ().0-9-]{6,}+")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, in linear time.

    An IP address needs octets of at most 255, a card number 13 to 19 digits and a valid Luhn check
    digit, and a phone number a plus sign and 9 to 15 digits. Substrings of a rejected match are not
    retried.
    """
    spans = list(_find_emails(text))
    for numeric_match in _NUMERIC_SEQUENCE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, is_ip_address),
            ("card", _CARD, is_card_number),
            ("phone", _PHONE, lambda number: 9 <= len(extract_digits(number)) <= 15),
        ):
            matches = pattern.finditer(text, *numeric_match.span())
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return spans


def extract_digits(text: str) -> str:
    return _NON_DIGIT.sub("", text)


def is_ip_address(text: str) -> bool:
    octets = text.split(".")
    return len(octets) == 4 and all(map(_OCTET.fullmatch, octets))


def is_card_number(text: str) -> bool:
    number = extract_digits(text)
    return 13 <= len(number) <= 19 and number[-1] == luhn_check_digit(number[:-1])


def luhn_check_digit(payload: str) -> str:
    """Return the Luhn check digit for ``payload``."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(sum(doubled) + sum(map(int, payload[-2::-2]))) % 10)


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain, then scan back for the local part; the reverse order is quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
