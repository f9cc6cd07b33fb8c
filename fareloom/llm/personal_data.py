"""Detect PII in UTF-8 text: email addresses, IP addresses, card numbers and phone numbers.

Each detector finds the leftmost non-overlapping matches and discards those that fail validation,
without rescanning them. The patterns are written to run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[int, int]

_EMAIL_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_EMAIL_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9]++)+")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATORS = b" ().+-"
# Maps each digit to its contribution to the Luhn checksum at a doubled position.
_LUHN_DOUBLING_TABLE = bytes.maketrans(b"0123456789", b"0246813579")


def strip_separators(number: bytes) -> bytes:
    """Remove the separators from a card or phone number."""
    return number.translate(None, _SEPARATORS)


def find_emails(text: bytes) -> Iterator[Span]:
    """Yield spans of email addresses with a dotted domain, scanning backwards from each ``@``."""
    prev_end = pos = 0
    while domain := _EMAIL_DOMAIN_PATTERN.search(text, pos):
        min_start = max(prev_end, pos)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_BYTES)
        )
        if start < domain.start():
            yield start, domain.end()
            prev_end = domain.end()
        pos = domain.start() + 1


def find_ips(text: bytes) -> Iterator[Span]:
    """Yield spans of IPv4 addresses: four dot-separated octets, each at most 255."""
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip(b"0") for octet in match[0].split(b".")]
        if all((len(octet), octet) <= (3, b"255") for octet in octets):
            yield match.span()


def find_cards(text: bytes) -> Iterator[Span]:
    """Yield spans of card numbers that have 16 to 19 digits and pass the Luhn check."""
    for match in _CARD_PATTERN.finditer(text):
        digits = strip_separators(match[0])
        if 16 <= len(digits) <= 19:
            luhn_digits = digits[-1::-2] + digits[-2::-2].translate(
                _LUHN_DOUBLING_TABLE
            )
            if (sum(luhn_digits) - ord("0") * len(luhn_digits)) % 10 == 0:
                yield match.span()


def find_phones(text: bytes) -> Iterator[Span]:
    """Yield spans of international phone numbers with 8 to 15 digits."""
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(strip_separators(match[0])) <= 15:
            yield match.span()


PII_DETECTORS = {
    "email": find_emails,
    "ip": find_ips,
    "card": find_cards,
    "phone": find_phones,
}
