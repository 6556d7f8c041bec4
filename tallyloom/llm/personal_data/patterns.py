"""Detect the PII types that a regex and a validation check can identify reliably."""

import re
import string
from collections.abc import Iterator

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each match in code points, ordered by kind, then start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped without trying a shorter one.
    """
    spans = [("email", *span) for span in _find_emails(text)] if "@" in text else []
    if any(digit in text for digit in string.digits):
        rules = (
            ("ip", _IP, _is_ip_address),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, regex, is_valid in rules:
            spans += [
                (kind, *match.span())
                for match in regex.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each domain.

    Matching the local part first would take quadratic time on long words.
    """
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Validate the digit count and the Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
