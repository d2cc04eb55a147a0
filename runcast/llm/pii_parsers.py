"""Detect PII in a single text by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL schemes and keywords that precede an
identifier. A kind-specific parser then expands each anchor to the boundaries of the match and validates it.
"""

from __future__ import annotations

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Container, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import ahocorasick

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_UPPERCASE_AND_DIGITS = _DIGITS | frozenset(string.ascii_uppercase)
_EMAIL_LOCAL_PART_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_URL_CHARS = _ALPHANUMERIC | frozenset("-._~:/?#[]@!$&*+,;=%")
_TOKEN_CHARS = _ALPHANUMERIC | frozenset("_-")
_PASSWORD_CHARS = _TOKEN_CHARS | frozenset("!#$%&*+./=?@^~")
_PADDING_CHARS = frozenset(" \t\"'")

# URL substrings that indicate a user identity or credentials.
_PERSONAL_URL_PARTS = (
    "@",
    "/~",
    "/user/",
    "/users/",
    "/profile/",
    "user=",
    "email=",
    "token=",
    "key=",
    "session=",
)
# Keywords that precede a secret, and prefixes of well-known access key formats.
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "api-key",
    "access_key",
)
_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "xoxb-", "xoxp-", "sk_live_")
# Keywords that precede an account number, and optional words between the keyword and the number.
_ACCOUNT_KEYWORDS = ("account", "acct", "ssn", "passport")
_NUMBER_KEYWORDS = ("number", "no.", "no", "id")


class Match(NamedTuple):
    """The span of a candidate match. No other match of the same kind can start inside it, even if it is not ``valid``."""

    start: int
    end: int
    valid: bool = True


class Anchor(NamedTuple):
    """The span of an anchor. Text before offset ``floor`` has already been consumed for this kind."""

    start: int
    end: int
    floor: int


Parser = Callable[[str, Anchor], Match | None]


def _skip(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _skip_back(text: str, pos: int, allowed: Container[str], min_pos: int) -> int:
    while pos > min_pos and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _iter_dotted_part_ends(
    text: str, pos: int, allowed: Container[str]
) -> Iterator[int]:
    """Yield the end offset of each part of the dotted name starting at ``pos``."""
    while (end := _skip(text, pos, allowed)) > pos:
        yield end
        if not text.startswith(".", end):
            return
        pos = end + 1


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _parse_email(text: str, anchor: Anchor) -> Match | None:
    start = _skip_back(text, anchor.start, _EMAIL_LOCAL_PART_CHARS, anchor.floor)
    label_ends = list(_iter_dotted_part_ends(text, anchor.end, _DOMAIN_LABEL_CHARS))
    return (
        Match(start, label_ends[-1])
        if start < anchor.start and len(label_ends) > 1
        else None
    )


def _parse_ipv4(text: str, anchor: Anchor) -> Match:
    octet_ends = list(islice(_iter_dotted_part_ends(text, anchor.start, _DIGITS), 4))
    if len(octet_ends) < 4:
        return Match(anchor.start, octet_ends[0], valid=False)
    octets = [
        octet.lstrip("0") for octet in text[anchor.start : octet_ends[3]].split(".")
    ]
    return Match(
        anchor.start,
        octet_ends[3],
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, anchor: Anchor) -> Match:
    end = _skip(text, anchor.start, _DIGITS)
    while (
        text.startswith((" ", "-"), end)
        and (group_end := _skip(text, end + 1, _DIGITS)) > end + 1
    ):
        end = group_end
    digits = _extract_digits(text[anchor.start : end])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return Match(anchor.start, end, 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, anchor: Anchor) -> Match:
    end = _skip_back(
        text, _skip(text, anchor.end, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, anchor.end
    )
    return Match(
        anchor.start, end, 8 <= len(_extract_digits(text[anchor.start : end])) <= 15
    )


def _parse_ipv6(text: str, anchor: Anchor) -> Match:
    start = _skip_back(text, anchor.start, _IPV6_CHARS, anchor.floor)
    end = _skip(text, anchor.end, _IPV6_CHARS)
    address = text[start:end]
    within_word = (
        text[start - 1 : start] in _TOKEN_CHARS or text[end : end + 1] in _TOKEN_CHARS
    )
    if within_word or sum(map(bool, address.split(":"))) < 3:
        return Match(start, end, valid=False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Match(start, end, valid=False)
    return Match(start, end)


def _parse_personal_url(text: str, anchor: Anchor) -> Match:
    end = _skip_back(text, _skip(text, anchor.end, _URL_CHARS), ".,;:!?]", anchor.end)
    address = text[anchor.end : end].lower()
    return Match(
        anchor.start, end, any(part in address for part in _PERSONAL_URL_PARTS)
    )


def _parse_iban(text: str, anchor: Anchor) -> Match:
    """Consume groups of uppercase letters and digits until they form an IBAN with a valid mod-97 checksum."""
    start = pos = _skip(text, anchor.end, " \t:=#")
    iban = ""
    while len(iban) < 34 and (end := _skip(text, pos, _UPPERCASE_AND_DIGITS)) > pos:
        iban += text[pos:end]
        has_valid_format = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            has_valid_format
            and int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            % 97
            == 1
        ):
            return Match(start, end)
        pos = end + text.startswith(" ", end)
    return Match(start, pos, valid=False)


def _parse_account_number(text: str, anchor: Anchor) -> Match | None:
    pos = _skip(text, anchor.end, " \t_.")
    pos += next(
        (
            len(word)
            for word in _NUMBER_KEYWORDS
            if text[pos : pos + len(word)].lower() == word
        ),
        0,
    )
    start = _skip(text, pos, " \t:=#")
    lookahead = text[start : start + 25]
    number = lookahead[: _skip(lookahead, 0, _DOMAIN_LABEL_CHARS)].rstrip("-")
    return (
        Match(start, start + len(number))
        if len(number) <= 24 and len(_extract_digits(number)) >= 6
        else None
    )


def _parse_secret_assignment(text: str, anchor: Anchor) -> Match | None:
    separator_pos = _skip(text, anchor.end, _PADDING_CHARS)
    if not text.startswith(("=", ":"), separator_pos):
        return None
    start = _skip(text, separator_pos + 1, _PADDING_CHARS)
    end = _skip_back(text, _skip(text, start, _PASSWORD_CHARS), ".", start)
    return Match(start, end, end - start >= 8 and not text[start:end].isalpha())


def _parse_access_key(text: str, anchor: Anchor) -> Match:
    end = _skip(text, anchor.end, _TOKEN_CHARS)
    at_word_boundary = text[anchor.start - 1 : anchor.start] not in _ALPHANUMERIC
    return Match(anchor.start, end, at_word_boundary and end - anchor.end >= 16)


def _case_variants(words: Sequence[str]) -> list[str]:
    return [
        variant for word in words for variant in (word, word.capitalize(), word.upper())
    ]


_RULES: tuple[tuple[str, Sequence[str], Parser], ...] = (
    ("email", ["@"], _parse_email),
    ("ip", string.digits, _parse_ipv4),
    ("card", string.digits, _parse_card),
    ("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
    ("ipv6", [":"], _parse_ipv6),
    (
        "url",
        _case_variants(["http://", "https://", "ftp://", "ssh://"]),
        _parse_personal_url,
    ),
    ("account", _case_variants(["iban"]), _parse_iban),
    ("account", _case_variants(_ACCOUNT_KEYWORDS), _parse_account_number),
    ("secret", _case_variants(_SECRET_KEYWORDS), _parse_secret_assignment),
    ("secret", _KEY_PREFIXES, _parse_access_key),
)
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _RULES))


class Scanner:
    """Finds the spans of all `KINDS` in one pass over a text."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind, anchors, parse in _RULES:
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` spans with code point offsets, sorted in `KINDS` order and then by start."""
        consumed_offsets = dict.fromkeys(KINDS, 0)
        findings = []
        for last_index, (length, parsers) in self._automaton.iter(text):
            start = last_index + 1 - length
            for kind, parse in parsers:
                if start >= consumed_offsets[kind] and (
                    match := parse(
                        text, Anchor(start, last_index + 1, consumed_offsets[kind])
                    )
                ):
                    consumed_offsets[kind] = match.end
                    if match.valid:
                        findings.append((kind, match.start, match.end))
        return sorted(findings, key=lambda span: KINDS.index(span[0]))
