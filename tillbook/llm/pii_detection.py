"""Detect PII and credentials in text using regular expressions and a list of known names."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from tillbook.llm.person_names import (
    ABBREVIATED_TITLES,
    GENDER_BY_NAME,
    GENDER_BY_TITLE,
    UNKNOWN,
    infer_family_name_gender,
)

# Kinds whose separators are only formatting: "4111 1111" and "4111-1111" are the same value.
SEPARATED_KINDS = ("card", "iban", "phone", "ssn")
NAME_KINDS = ("given_name", "family_name")


class Entity(NamedTuple):
    """A PII value, normalised so that all its spellings compare equal."""

    kind: str
    value: str
    gender: str = UNKNOWN


class Mention(NamedTuple):
    """An occurrence of an entity in a text, with offsets in code points."""

    start: int
    end: int
    entity: Entity


_SECRET_NAME = (
    r"(?:password|passwd|pwd|secret|token|(?:api|access|private|secret)[_ -]?key)"
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_END = r"(?!\w|[.-][0-9])"

# Each entry is a kind, a cheap prefilter that every match contains, and the full pattern. Only the first capture group
# is replaced, preserving key prefixes and country codes. If two matches have the same span, the earlier pattern wins.
_PATTERNS = [
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in (
        (
            "secret",
            "PRIVATE KEY",
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{16,}+)-----END",
        ),
        (
            "secret",
            "[=:]",
            rf"""(?i){_SECRET_NAME}["']?\s{{0,3}}[=:]\s{{0,3}}["']([^"'\s]{{6,}}+)["']""",
        ),
        (
            "secret",
            "[=:]",
            rf"(?i){_SECRET_NAME}\s{{0,3}}[=:]\s{{0,3}}(?=[\w+/-]{{0,40}}[0-9])([\w+/-]{{8,}})",
        ),
        ("secret", "Bearer ", r"Bearer ([\w.~+/-]{19,}\w)"),
        ("secret", "://", r"://[^\s/:@]{1,64}:([^\s/@]{3,128})@"),
        ("secret", "A[KS]IA", r"\bA[KS]IA([A-Z0-9]{16})\b"),
        (
            "secret",
            "[_-]",
            r"\b(?:gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_(?:live|test)_|sk-)([\w-]{20,})",
        ),
        ("secret", "eyJ", r"(?<![\w-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})"),
        (
            "email",
            "@",
            r"(?<![\w%+-])(\w[\w.%+-]{0,255}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24})",
        ),
        (
            "iban",
            "[A-Z]{2}[0-9]{2}",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        ),
        ("card", "[0-9]{13}", rf"(?<![\w+])(?<![0-9]\.)([0-9]{{13,19}}){_END}"),
        (
            "card",
            "[0-9]{4}[ -][0-9]",
            r"\b([0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b",
        ),
        ("ssn", "-[0-9]{2}-", rf"(?<![\w-])([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_END}"),
        (
            "ipv4",
            r"\.[0-9]+\.",
            rf"(?<!\w)(?<![0-9]\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.[0-9])",
        ),
        (
            "ipv6",
            ":[0-9A-Fa-f]{0,4}:",
            r"(?<![\w:])([0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7})(?!\w|:\w)",
        ),
        (
            "phone",
            r"\+1",
            r"\+1[ .-]?(\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4})(?![0-9])",
        ),
        (
            "phone",
            "[ .-][0-9]{4}",
            rf"(?<!\w)((?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}}){_END}",
        ),
        (
            "phone",
            r"\+[2-9]",
            r"(?<!\w)\+(?:[2-9][0-9]{0,2}[ .-]|7|[2-9][0-9])(?:\(0\) ?)?"
            rf"(\(?[0-9](?:\)?[ .-]?[0-9]){{6,11}}){_END}",
        ),
        ("phone", "0[1-9][ .]", rf"(?<![\w.-])0([1-9](?:[ .][0-9]{{2}}){{4}}){_END}"),
        (
            "phone",
            "0[1-9]",
            rf"(?<![\w.-])0([1-9][0-9]{{1,3}}[ /][0-9]{{3,4}} ?[0-9]{{4}}){_END}",
        ),
    )
]
_PREFILTER_PATTERN = re.compile("[0-9@=:_-]|A[KS]IA|Bearer |eyJ")

_CAPITALISED = "[A-ZÀ-ÖØ-ÞΆ-ΩЁА-Я][a-zß-öø-ÿά-ώа-яё]{1,30}+"
_NAME = rf"(?:O'|Ma?c)?{_CAPITALISED}(?:-{_CAPITALISED})?(?!\w)"
_NAME_WORD = re.compile(r"(?<!\w)((?:O')?[^\W\d_]++)(?:-[^\W\d_]++)?(?!\w)")
_NAME_AFTER_CUE = re.compile(
    rf"({_CAPITALISED})(?=(\.?) (?:[A-Z]\. )?({_NAME})(?: ({_NAME}))?)"
)


def find_mentions(text: str) -> list[Mention]:
    """Return all mentions in text order, resolving overlaps by earliest start and then by longest span."""
    mentions: list[Mention] = []
    candidates = [*_find_pattern_mentions(text), *_find_name_mentions(text)]
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, prefilter, pattern in (
        _PATTERNS if _PREFILTER_PATTERN.search(text) else ()
    ):
        for match in pattern.finditer(text) if prefilter.search(text) else ():
            value = match[1]
            if kind in SEPARATED_KINDS:
                value = "".join(filter(str.isalnum, value))
            elif kind != "secret":
                value = value.lower()
            if _is_plausible(kind, value):
                yield Mention(*match.span(1), Entity(kind, value))


def _is_plausible(kind: str, value: str) -> bool:
    """Validate a matched value. 16-digit cards skip the Luhn check, since a mistyped number is still sensitive."""
    if kind == "card":
        return len(value) == 16 or (value[0] in "3456" and luhn_remainder(value) == 0)
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return any(map(str.isalnum, value))


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every occurrence of each detected name part, including uppercase and hyphenated forms."""
    entities = _extract_name_entities(text)
    spellings = {name.upper(): entity for name, entity in entities.items()} | entities
    cursor = 0
    while spellings and (match := _NAME_WORD.search(text, cursor)):
        # A hyphenated name is one entity if it was detected as one; otherwise each half is looked up separately.
        token = match[0] if match[0] in spellings else match[1]
        cursor = match.start() + len(token)
        if token in spellings:
            yield Mention(match.start(), cursor, spellings[token])


def _extract_name_entities(text: str) -> dict[str, Entity]:
    """Extract an entity for each part of the names that follow a title or start with a known given name."""
    entities: dict[str, Entity] = {}
    for match in _NAME_AFTER_CUE.finditer(text):
        cue, period, second, third = match.groups()
        if cue in GENDER_BY_TITLE and (not period or cue in ABBREVIATED_TITLES):
            gender = GENDER_BY_TITLE[cue]
            names = [second, third]
        elif cue in GENDER_BY_NAME and not period and second != cue:
            gender = GENDER_BY_NAME[cue]
            names = [cue, second, third if second in GENDER_BY_NAME else None]
        else:
            continue
        if (
            second not in GENDER_BY_TITLE
            and not text[match.start() - 1 : match.start()].isalnum()
        ):
            *given_names, family_name = filter(None, names)
            entities.setdefault(
                family_name,
                Entity(
                    "family_name", family_name, infer_family_name_gender(family_name)
                ),
            )
            for name in given_names:
                entities.setdefault(
                    name, Entity("given_name", name, GENDER_BY_NAME.get(name, gender))
                )
    return entities
