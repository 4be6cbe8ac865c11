"""Format-preserving synthetic surrogates for PII, generated deterministically from a secret key."""

from __future__ import annotations

import hmac
from collections.abc import Callable, Sequence
from itertools import count, zip_longest
from string import ascii_lowercase, digits, hexdigits

from tillbook.llm.person_names import (
    FAMILY_NAME_SUFFIXES,
    FAMILY_NAME_STEMS,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    UNKNOWN,
    get_unicode_script,
)
from tillbook.llm.pii_detection import (
    NAME_KINDS,
    SEPARATED_KINDS,
    Entity,
    iban_remainder,
    luhn_remainder,
)

Chooser = Callable[[Sequence], object]

# After this many collisions, assume the value space of the entity's format is exhausted and try a longer format.
ATTEMPTS_PER_SHAPE = 8

# First and last letter of each script's basic code point range.
_ALPHABETS = {
    "LATIN": "az",
    "GREEK": "αρ",
    "CYRILLIC": "ая",
    "HEBREW": "את",
    "ARABIC": "اغ",
    "DEVANAGARI": "कह",
    "THAI": "กฮ",
    "HIRAGANA": "あん",
    "KATAKANA": "アン",
    "HANGUL": "가힣",
    "CJK": "一龥",
}
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


def generate_surrogate(key: bytes, entity: Entity, attempt: int = 0) -> str:
    """Generate a normalized surrogate for the entity. The result depends only on the three arguments.

    Letters are replaced with letters of the same script and case, and digits with digits. Name gender, email top-level
    domain, card network digit and IBAN country code are preserved. Valid check digits remain valid.
    """
    choose = _make_keyed_chooser(key, *entity, attempt)
    kind = entity.kind
    value = entity.value
    expansion = attempt // ATTEMPTS_PER_SHAPE
    if kind == "given_name":
        gender = choose((FEMALE, MALE)) if entity.gender == UNKNOWN else entity.gender
        return "-".join(
            choose(GIVEN_NAMES[get_unicode_script(value[0]), gender])
            for _ in range(1 + expansion)
        )
    if kind == "family_name":
        stems = "".join(
            choose(FAMILY_NAME_STEMS[get_unicode_script(value[0])])
            for _ in range(1 + expansion)
        )
        return stems.capitalize() + choose(
            FAMILY_NAME_SUFFIXES[get_unicode_script(value[0]), entity.gender]
        )
    suffix = "".join(choose(digits) for _ in range(expansion))
    if kind == "email":
        local_part, _, domain = value.partition("@")
        host, dot, tld = domain.rpartition(".")
        return f"{_scramble(local_part, choose)}{suffix}@{_scramble(host, _make_keyed_chooser(key, domain))}{dot}{tld}"
    if kind == "ipv4":
        ranges = (
            range(1, 255 * expansion) if expansion else _OCTETS_BY_LENGTH[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(choose(octet_range)) for octet_range in ranges)
    if kind == "card":
        payload = value[0] + _scramble(value[1:-1], choose) + suffix
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = _scramble(value[4:], choose) + suffix
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    is_hexadecimal = all(
        character in hexdigits for character in value if character.isalnum()
    )
    return (
        _scramble(value, choose, "abcdef" if is_hexadecimal else ascii_lowercase)
        + suffix
    )


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the separators and capitalization of the original mention to its surrogate."""
    if kind in SEPARATED_KINDS:
        characters = iter(surrogate)
        return "".join(
            [
                *(next(characters) if old.isalnum() else old for old in mention),
                *characters,
            ]
        )
    if kind in NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate
    if kind == "secret":
        return surrogate
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip_longest(mention, surrogate, fillvalue="")
    )


def _make_keyed_chooser(key: bytes, *seed_parts: object) -> Chooser:
    """Return an HMAC-based chooser that is deterministic for ``seed_parts`` but appears random without the key."""
    seed = hmac.digest(key, "\0".join(map(str, seed_parts)).encode(), "sha256")
    counter = count()
    return lambda options: options[
        int.from_bytes(hmac.digest(seed, b"%d" % next(counter), "sha256"))
        % len(options)
    ]


def _scramble(
    value: str, choose: Chooser, ascii_alphabet: str = ascii_lowercase
) -> str:
    def replace_character(old: str) -> str:
        if not old.isalpha():
            return choose(digits) if old.isalnum() else old
        first, last = _ALPHABETS.get(get_unicode_script(old), _ALPHABETS["LATIN"])
        new = (
            choose(ascii_alphabet)
            if old.isascii()
            else chr(choose(range(ord(first), ord(last) + 1)))
        )
        return new.upper() if old.isupper() else new

    return "".join(map(replace_character, value))
