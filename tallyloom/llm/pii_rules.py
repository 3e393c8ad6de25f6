"""Rule-based detection of PII identifiable by format alone: email and IP addresses, card and phone numbers.

Each kind is matched left to right without overlaps. A match that fails validation is dropped
without retrying a shorter one. All matching runs in time linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A labelled text range in code point offsets, with ``end`` exclusive."""

    start: int
    end: int
    kind: str


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_DIGIT.sub("", text)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum of an alphanumeric account number, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def find_rule_based_spans(text: str) -> Iterator[Span]:
    """Yield the spans for each of ``RULE_BASED_KINDS`` in turn. Spans of different kinds may overlap."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield Span(*match.span(), "ip")
    for match in _CARD.finditer(text):
        if (
            14 <= len(digits := extract_digits(match[0])) <= 19
            and luhn_remainder(digits) == 0
        ):
            yield Span(*match.span(), "card")
    for match in _PHONE.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span(*match.span(), "phone")


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning left from each ``@``; matching the local part first would take quadratic time."""
    previous_end = 0
    for domain_match in _AT_DOMAIN.finditer(text):
        at_index = domain_match.start()
        min_start = max(previous_end, text.rfind("@", 0, at_index) + 1)
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART_CHARS))
        if start < at_index:
            previous_end = domain_match.end()
            yield Span(start, previous_end, "email")
