"""Regex detection of fixed-format PII: emails, IPv4 addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# _EMAIL and _IP also consume partial matches to avoid rescanning the same characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
_DIGIT = re.compile("[0-9]")


class Entity(NamedTuple):
    """A PII span with end-exclusive code point offsets. ``by_pattern`` marks a regex match."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def find_pattern_entities(text: str) -> list[Entity]:
    """Return each pattern's leftmost matches that pass validation, ordered by kind, then start."""
    by_kind = {
        "email": [m for m in _EMAIL.finditer(text) if m[1]] if "@" in text else []
    }
    if _DIGIT.search(text):
        by_kind["ip"] = [
            m for m in _IP.finditer(text) if m[1] and _is_ipv4_address(m[0])
        ]
        by_kind["card"] = [m for m in _CARD.finditer(text) if _is_card_number(m[0])]
        by_kind["phone"] = [
            m for m in _PHONE.finditer(text) if 9 <= _digits(m[0]) <= 15
        ]
    return [
        Entity(kind, *m.span(), True)
        for kind, matches in by_kind.items()
        for m in matches
    ]


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn checksum."""
    reversed_digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def _is_ipv4_address(address: str) -> bool:
    return all(map(_OCTET.fullmatch, address.split(".")))


def _is_card_number(number: str) -> bool:
    return 13 <= _digits(number) <= 19 and passes_luhn(number)


def _digits(number: str) -> int:
    return sum(map(str.isdigit, number))
