"""Pattern-based PII detection. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield `(kind, start, end)` spans, ordered by `BASE_KINDS` and then by position.

    Matches of one kind are leftmost and non-overlapping. A match that fails validation is
    discarded entirely.
    """
    for start, end in _find_email_spans(text):
        yield "email", start, end
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield kind, *match.span()


def extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outward from each @.

    Trying to match the local part at every position would be quadratic on long words.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    return 16 <= len(number := extract_digits(value)) <= 19 and passes_luhn(number)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)
