"""Generate keyed surrogates that preserve an entity's type, script, gender and format."""

import hashlib
import hmac
import re
import unicodedata
from calendar import isleap
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import count
from string import digits

from staffgauge.llm.entities import (
    NUMERIC_KINDS,
    STREET_WORDS,
    infer_date_format,
    iban_remainder,
)
from staffgauge.llm.names import (
    CHINESE_FAMILY_NAMES,
    FAMILY,
    GIVEN,
    INITIAL,
    NameLists,
    fold,
)

# Characters are replaced within these groups: digits, then each script's vowels and consonants.
_CHAR_GROUPS = (
    digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïòóôöùúûü",
    "çğñş",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_CHAR_TO_GROUP = {char: group for group in _CHAR_GROUPS for char in group}

# After this many collisions, treat the format as exhausted and allow a longer surrogate.
ATTEMPTS_PER_LENGTH = 16

ChoiceFn = Callable[[Sequence], object]


class SurrogateGenerator:
    """Generates candidates deterministically from the key, the entity and the attempt number."""

    def __init__(self, key: bytes, given_names: NameLists):
        self._key, self._next_day = key, {}
        self._pools = {
            category: sorted(set(map(fold, names)))
            for category, names in given_names.items()
        }
        self._lists = {name: names for names in self._pools.values() for name in names}

    def candidate(
        self, kind: str, value: str, gender: str | None = None, attempt: int = 0
    ) -> str:
        """Return a candidate surrogate in the same format as ``value``.

        A known given name takes the gender of its name list; a name of unknown gender gets a
        neutral surrogate. Birth dates and initials use a keyed cyclic permutation, over the days of
        the same year and over similar letters respectively, so they never collide.
        """
        if kind == INITIAL:
            return self._ring(
                kind, {value, *(_CHAR_TO_GROUP.get(value) or _neighbours(value))}
            )[value]
        if kind == "birth_date":
            if value not in self._next_day:
                self._next_day |= self._ring(
                    kind, _dates_in_year(date.fromisoformat(value).year)
                )
            return self._next_day[value]
        choose = self._picker(kind, value, attempt)
        extra_length = attempt // ATTEMPTS_PER_LENGTH
        match kind:
            case "given_name":
                script = unicodedata.name(value[0]).split()[0].lower()
                name_pool = self._lists.get(value) or self._pools.get(
                    (script, gender or "neutral")
                )
                return _generate_name(
                    name_pool or [value],
                    choose,
                    extra_length if name_pool else extra_length + 1,
                )
            case "family_name" if value in set(CHINESE_FAMILY_NAMES):
                return _generate_name(CHINESE_FAMILY_NAMES, choose, extra_length)
            case "email":
                address, _, tld = value.rpartition(".")
                return f"{_randomize_chars('a' * extra_length + address, choose)}.{tld}"
            case "ipv4":
                ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
                octet_ranges = (
                    range(256) if extra_length else ranges_by_width[len(octet)]
                    for octet in value.split(".")
                )
                return ".".join(str(choose(choices)) for choices in octet_ranges)
            case "ipv6":
                widths = (
                    4 * bool(hextet) if extra_length else len(hextet)
                    for hextet in value.split(":")
                )
                return ":".join(
                    f"{choose(range(16**4)):04x}"[:width] for width in widths
                )
            case "card":
                payload = value[0] + _randomize_chars(
                    value[1:-1] + "0" * extra_length, choose
                )
                return next(
                    payload + digit
                    for digit in digits
                    if _luhn_checksum(payload + digit) == _luhn_checksum(value)
                )
            case "iban":
                account = _randomize_chars(value[4:] + "0" * extra_length, choose)
                return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
            case "phone" | "ssn":
                return choose("2345678") + _randomize_chars(
                    value[1:] + "0" * extra_length, choose
                )
            case "street":
                parts = STREET_WORDS.split(
                    re.sub(r"\d+", lambda m: m[0] + "0" * extra_length, value)
                )
                parts[::2] = [_randomize_chars(part, choose) for part in parts[::2]]
                return re.sub(r"\b0", lambda _: choose(digits[1:]), "".join(parts))
            case _:
                return _randomize_chars(value + value[-2:] * extra_length, choose)

    def _ring(self, kind: str, values: set[str]) -> dict[str, str]:
        cycle = sorted(values, key=lambda value: self._sign(kind, value))
        return dict(zip(cycle, cycle[1:] + cycle[:1]))

    def _sign(self, *parts: object) -> bytes:
        return hmac.digest(self._key, "\0".join(map(str, parts)).encode(), "sha256")

    def _picker(self, *parts: object) -> ChoiceFn:
        seed, counter = self._sign(*parts), count()

        def choose(choices: Sequence) -> object:
            digest = hashlib.blake2b(
                next(counter).to_bytes(4), key=seed, digest_size=8
            ).digest()
            return choices[int.from_bytes(digest) % len(choices)]

        return choose


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's capitalization and separators to the surrogate."""
    if kind in (GIVEN, FAMILY) and original.isupper():
        return surrogate.upper()
    if kind == GIVEN:
        return surrogate.title()
    if kind == "birth_date":
        date_format = infer_date_format(original).replace("%Y", surrogate[:4])
        return date.fromisoformat(surrogate).strftime(date_format)
    if kind in NUMERIC_KINDS:
        surrogate_chars = iter(surrogate.upper())
        formatted = "".join(
            [next(surrogate_chars) if old.isalnum() else old for old in original]
        )
        return formatted + "".join(surrogate_chars)
    char_pairs = zip(original.ljust(len(surrogate)), surrogate)
    return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)


def _generate_name(names: Sequence[str], choose: ChoiceFn, mutation_level: int) -> str:
    """Choose a name from the pool or, once it is exhausted, synthesize one with the same suffix."""
    name = choose(names)
    if not mutation_level:
        return name
    suffix_start = len(name) - min(2, len(name) // 2)
    return (
        _randomize_chars(name[:2] * (mutation_level - 1) + name[:suffix_start], choose)
        + name[suffix_start:]
    )


def _dates_in_year(year: int) -> set[str]:
    return {
        str(date(year, 1, 1) + timedelta(days)) for days in range(365 + isleap(year))
    }


def _randomize_chars(template: str, choose: ChoiceFn) -> str:
    return "".join(
        choose(_CHAR_TO_GROUP.get(char) or _neighbours(char)) for char in template
    )


def _neighbours(char: str) -> str:
    """Return similar, nearby Unicode letters for an ungrouped letter. Non-letters are unchanged."""
    if not char.isalpha():
        return char
    nearby_chars = map(chr, range(ord(char) & ~31, (ord(char) | 31) + 1))
    similar_letters = (
        c for c in nearby_chars if c.isalpha() and c.upper().lower() == c
    )
    return "".join(similar_letters) or char


def _luhn_checksum(number: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10
