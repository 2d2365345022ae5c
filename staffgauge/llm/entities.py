"""Detect PII in text: addresses, identifying numbers, birth dates and person names."""

import re
from collections.abc import Iterator, Mapping
from datetime import date, datetime
from itertools import chain, starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from staffgauge.llm.names import (
    UPPERCASE,
    NAME_PATTERN,
    LOWERCASE,
    NameFinder,
    NameLists,
    NamePart,
    fold,
)

# Latin, Greek and Cyrillic only. In scripts without spaces, an address would absorb adjacent text.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏΆ-ҁ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_START = r"(?<![0-9A-Za-z])(?<!\d[.-])"
_END = r"(?![0-9A-Za-z]|[.-]\d)"

# Street types that follow, are compounded with, or precede the street name.
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane"
_STREET_COMPOUND_SUFFIXES = r"straße|strasse|str\.|gasse|allee"
_STREET_PREFIXES = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida"
_ARTICLES = "(?: (?:de|del|des|du|la|las|los)){0,2}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Za-z]?"
_STREET_NAME = rf"(?: {NAME_PATTERN}){{1,3}}"

# The non-identifying part of a street address, which surrogates preserve.
STREET_WORDS = re.compile(
    rf"(?i)(\b(?:{_STREET_PREFIXES}){_ARTICLES} |\b(?:{_STREET_SUFFIXES})$|(?:{_STREET_COMPOUND_SUFFIXES}) )"
)

# Phrases that precede a birth date in English, German, French and Spanish.
_BIRTH_DATE_CUES = (
    "(?i:born(?: on)?|dob|date of birth|birth ?date|geboren am|geburtsdatum|née? le"
    "|date de naissance|nacid[oa] el|fecha de nacimiento):? {1,3}"
)

# Maps each entity kind, in order of precedence, to a cheap prefilter and the full pattern.
# Only the capture group is replaced, so country codes and leading zeros are preserved.
PATTERNS = {
    "email": (
        "@",
        rf"(?<![{_LETTER}\d_.+-])([{_LETTER}\d_.+-]++@(?:[{_LETTER}\d-]++\.)+[{_LETTER}]{{2,}})",
    ),
    "iban": (
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
        rf"(?a){_START}([A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?\d{{1,3}})?){_END}",
    ),
    "card": (
        r"\d{4}[ -]?\d{4}[ -]?\d\d",
        rf"(?a){_START}(\d{{4}}(?:[ -]?\d{{4}}){{3}}"
        rf"|[2-6]\d{{13,18}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{5}}){_END}",
    ),
    "ssn": (r"\d-\d\d-\d{4}", rf"(?a){_START}(\d{{3}}-\d\d-\d{{4}}){_END}"),
    "ipv4": (
        r"\d\.\d+\.\d+\.\d",
        rf"(?a)(?<![0-9A-Za-z])(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?![0-9A-Za-z]|\.\d)",
    ),
    "ipv6": (
        r"[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
        rf"(?a)(?<![\w:])(?=[0-9A-Fa-f]{{4}}:)"
        rf"({_HEXTETS}{{7}}|{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}})(?!:?\w)",
    ),
    "phone": (
        r"\+\d|\d{3}[ .-]\d{4}|0\d+\)?[ /-]\d{3}|0\d \d\d \d\d",
        rf"(?a){_START}(?:(?:\+?1[ .-]?)?((?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})"
        rf"|\+(?:[17]|\d\d)[ .-]?(\(?\d(?:\)?[ .-]?\d){{6,11}})"
        rf"|\(?0([1-9]\d{{1,3}}\)?[ /-]\d{{3,4}} ?\d{{3,5}}|[1-9](?: \d\d){{4}})){_END}",
    ),
    "street": (
        rf"\d[A-Za-z]?,? (?:\S+ ){{0,3}}(?:{_STREET_SUFFIXES}|{_STREET_PREFIXES})"
        rf"|(?:{_STREET_COMPOUND_SUFFIXES}) \d|(?:{_STREET_PREFIXES}) (?:\S+ ){{1,5}}\d",
        rf"{_START}\b({_HOUSE_NUMBER}{_STREET_NAME} (?:{_STREET_SUFFIXES})"
        rf"|{_HOUSE_NUMBER},? (?:{_STREET_PREFIXES}){_ARTICLES}{_STREET_NAME}"
        rf"|(?:{_STREET_PREFIXES}){_ARTICLES}{_STREET_NAME},? {_HOUSE_NUMBER}"
        rf"|{UPPERCASE}{LOWERCASE}{{2,30}}(?:{_STREET_COMPOUND_SUFFIXES}) {_HOUSE_NUMBER})\b{_END}",
    ),
    "birth_date": (
        rf"{_BIRTH_DATE_CUES}\d",
        rf"\b{_BIRTH_DATE_CUES}(?a:(\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}})){_END}",
    ),
}

# Kinds where spaces and dashes are only formatting and are ignored when comparing entities.
NUMERIC_KINDS = ("iban", "card", "ssn", "phone")

# Low-cardinality kinds. A large corpus contains every possible value, so the values are permuted.
PERMUTED_KINDS = ("initial", "birth_date")


class Mention(NamedTuple):
    """A text span, in code points. Mentions of the same entity share a kind and value."""

    start: int
    end: int
    kind: str
    value: str


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def infer_date_format(date_str: str) -> str:
    """Infer a date's format string. Slash-separated dates are read month-first where possible."""
    if "/" in date_str:
        return "%m/%d/%Y" if int(date_str.partition("/")[0]) <= 12 else "%d/%m/%Y"
    return "%d.%m.%Y" if "." in date_str else "%Y-%m-%d"


def _parse_date(date_str: str) -> date | None:
    try:
        return datetime.strptime(date_str, infer_date_format(date_str)).date()
    except ValueError:
        return None


class EntityDetector:
    """Detects entities by regex, and person names as described in :mod:`~staffgauge.llm.names`.

    Once a person is identified in a text, standalone occurrences of each name part also match.
    """

    def __init__(self, given_names: NameLists):
        self._names = NameFinder(given_names)
        self._hints = {kind: hint for kind, (hint, _) in PATTERNS.items()}
        self._hints["name"] = self._names.hint
        self._patterns = {
            kind: re.compile(pattern) for kind, (_, pattern) in PATTERNS.items()
        }

    def hinted(self, texts: pa.Array) -> Iterator[tuple[int, str, list[str]]]:
        """Yield the index, text and candidate kinds of each row in a batch that may contain PII."""
        kinds_by_row: dict[int, list[str]] = {}
        for kind, hint in self._hints.items():
            candidate_mask = pc.match_substring_regex(texts.view(pa.string()), hint)
            for row in pc.indices_nonzero(candidate_mask).to_pylist():
                kinds_by_row.setdefault(row, []).append(kind)
        return (
            (row, texts[row].as_py().decode(errors="replace"), kinds_by_row[row])
            for row in kinds_by_row
        )

    def entities(self, text: str, kinds: list[str]) -> set[NamePart]:
        """Return the entities whose surrogates could collide, along with candidate name parts."""
        name_parts = self._names.parts(text) if "name" in kinds else []
        roles = {part.value: part.kind for part in name_parts}
        mentions = [
            m for m in self.mentions(text, kinds, roles) if m.kind not in PERMUTED_KINDS
        ]
        name_values = {m.value for m in mentions if m.kind not in PATTERNS}
        pattern_entities = (
            NamePart(m.kind, m.value) for m in mentions if m.kind in PATTERNS
        )
        return {
            *pattern_entities,
            *(part for part in name_parts if part.value in name_values),
        }

    def mentions(
        self, text: str, kinds: list[str], roles: Mapping[str, str]
    ) -> list[Mention]:
        """Return sorted, non-overlapping mentions. ``roles`` maps each name part to its kind."""
        pattern_mentions = (
            self._matches(text, kind) for kind in kinds if kind in PATTERNS
        )
        name_mentions = (
            starmap(Mention, self._names.places(text, roles)) if roles else ()
        )
        covered_mask, selected = bytearray(len(text)), []
        for mention in chain(*pattern_mentions, name_mentions):
            if not any(covered_mask[mention.start : mention.end]):
                covered_mask[mention.start : mention.end] = b"\1" * (
                    mention.end - mention.start
                )
                selected.append(mention)
        return sorted(selected)

    def _matches(self, text: str, kind: str) -> Iterator[Mention]:
        for match in self._patterns[kind].finditer(text):
            value = fold(match[match.lastindex])
            if kind in NUMERIC_KINDS:
                value = "".join(filter(str.isalnum, value))
            elif kind == "birth_date":
                value = _parse_date(value)
            if value and (kind != "iban" or iban_remainder(value) == 1):
                yield Mention(*match.span(match.lastindex), kind, str(value))
