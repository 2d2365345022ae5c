"""Detect person names using capitalization, context and lists of common given names.

In cased scripts, a sequence of capitalized words is a name if it is confirmed by a title, a known
given name, a middle initial, a cue word or an email address in the text. Other capitalized word
pairs are only *candidates*, to be resolved against the rest of the corpus. Chinese and Arabic are
uncased, so a name there requires a title, a cue or, in Arabic, a known given name.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, takewhile
from typing import NamedTuple

# Common given names by script and gender. A name's surrogate comes from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Anna Ayşe Barbara Camille Carmen Charlotte Claire Elif Elizabeth Emily Emma Fatma
        Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Monika Olivia
        Patricia Sabine Sarah Sophie Susan Ursula Zeynep
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmet Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Manuel Mehmet Michael Miguel Mustafa Paul Peter
        Pierre Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    ("latin", "neutral"): "Alex Avery Casey Dominique Jamie Quinn Riley Sasha".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("arabic", "male"): "إبراهيم أحمد خالد محمد محمود مصطفى يوسف".split(),
    ("cjk", "female"): "桂英 丽娜 美玲 淑芬 婷婷 秀英 玉兰".split(),
    ("cjk", "male"): "国强 浩然 建国 建军 俊杰 伟强 志明".split(),
}

# Titles by the gender they indicate. Chinese titles follow the name.
TITLES = {
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Господин السيد الدكتور الأستاذ 先生",
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа السيدة الدكتورة الآنسة 女士 小姐",
    None: "Dr Prof Mx 博士 教授",
}

# Particles that can appear between a given name and a family name.
_PARTICLES = "van|von|der|den|ter|de|del|della|di|da|du|la|le|bin|al"

# Words that introduce a person, and verbs that have people as their subjects and objects.
_CUES = "dear|name is|name:|signed(?: by)?|written by|sincerely,|regards,|heiße|m'appelle|me llamo"
_PERSON_VERBS = "said|says|told|asked|replied|wrote|met|thanked|phoned|emailed|married|sagte|traf|dijo"

# Capitalized words that are not person names: sentence starters, organization and place terms.
_NAME_STOPWORDS = frozenset("""
    the an and but or if when then later yesterday today this that our your his her their he she we
    they it is was in on at to of for with from by dear new united company corporation corp inc ltd
    gmbh group bank university college school institute ministry department council committee team
    office service police court city county street avenue road customer manager
    """.split())

# The most common Chinese family names.
CHINESE_FAMILY_NAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高郑梁谢宋唐许韩邓冯曹彭曾肖田董潘袁蔡蒋"
)

# Gendered suffixes of Russian and Greek family names. Surrogates preserve them.
_GENDERED_ENDING = re.compile("(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η|α)$")

UPPERCASE = f"[{''.join(char for char in map(chr, range(0x530)) if char.isupper())}]"
LOWERCASE = f"[{''.join(char for char in map(chr, range(0x530)) if char.islower())}]"
NAME_PATTERN = rf"(?:O'|Ma?c(?={UPPERCASE}))?{UPPERCASE}{LOWERCASE}{{1,30}}(?:-{UPPERCASE}{LOWERCASE}{{1,30}})?\b"

_WORD = rf"(?:{NAME_PATTERN}|{UPPERCASE}{{2,30}}(?:-{UPPERCASE}{{2,30}})?\b)"
_HAN, _ARABIC = "[一-鿿]", "[ء-ي]"

GIVEN = "given_name"
FAMILY = "family_name"
INITIAL = "initial"

NameLists = Mapping[tuple[str, str], Sequence[str]]


class NamePart(NamedTuple):
    """A lowercased word of a name. ``person`` holds the full name for multi-word names."""

    kind: str
    value: str
    gender: str | None = None
    person: str | None = None
    is_certain: bool = True


def fold(text: str) -> str:
    """Lowercase the text while preserving character offsets."""
    lowered = text.lower()
    return (
        lowered
        if len(lowered) == len(text)
        else "".join(char.lower()[0] for char in text)
    )


class NameFinder:
    """Detects person names in a text, then locates every mention of their name parts."""

    def __init__(self, given_names: NameLists):
        self._listed = {fold(name) for names in given_names.values() for name in names}
        self._titles = {
            fold(t): gender for gender, words in TITLES.items() for t in words.split()
        }
        ascii_titles = "|".join(title for title in self._titles if title.isascii())
        titles = rf"(?:(?={UPPERCASE})(?i:{ascii_titles})\. ){{0,3}}"
        next_word = (
            rf"(?: (?:{UPPERCASE}\. ?){{0,3}}(?:(?:{_PARTICLES}) ){{0,2}}{_WORD})"
        )
        self._run = re.compile(
            rf"\b{titles}(?:{UPPERCASE}\. ?){{0,3}}{_WORD}{next_word}*"
        )
        self._word = re.compile(rf"\b(?:{_WORD}|{_ARABIC}{{2,}}\b)")
        self._initial = re.compile(
            rf"\b{UPPERCASE}(?=\. ?(?:{UPPERCASE}\. ?){{0,2}}({_WORD}))"
        )
        self._cue = re.compile(rf"(?i)\b(?:{_CUES}|{_PERSON_VERBS})\s+$")
        self._verb = re.compile(rf" (?:{_PERSON_VERBS})\b")
        self._chinese = re.compile(
            rf"(我叫|名叫|姓名[:：]|联系人[:：])?([{CHINESE_FAMILY_NAMES}])"
            rf"(?:({_HAN}{{0,2}}?)(先生|女士|小姐|博士|教授)|(?(1)({_HAN}{{1,2}})|(?!)))"
        )
        case_variants = (
            form for name in self._listed for form in (name.capitalize(), name.upper())
        )
        pair = rf"(?:{UPPERCASE}[^ .\n]* (?:(?:{_PARTICLES}) )*|\b(?i:{ascii_titles})\. ){UPPERCASE}"
        self.hint = "|".join(
            [pair, _HAN, _ARABIC, *map(re.escape, sorted(case_variants))]
        )

    def parts(self, text: str) -> list[NamePart]:
        """Return all confirmed and candidate name parts. A word's first confirmed role wins."""
        detected = [
            *self._in_capitals(text),
            *self._in_chinese(text),
            *self._in_arabic(text),
        ]
        roles = {
            part.value: part.kind for part in reversed(detected) if part.is_certain
        }
        return [
            part for part in detected if roles.get(part.value, part.kind) == part.kind
        ]

    def places(
        self, text: str, roles: Mapping[str, str]
    ) -> Iterator[tuple[int, int, str, str]]:
        """Yield (start, end, kind, value) for mentions of words in ``roles`` and their initials."""

        def lookup_entity(word: str) -> tuple[str, str] | None:
            if (value := fold(word)) in roles:
                return roles[value], value
            return (FAMILY, _stem(value)) if roles.get(_stem(value)) == FAMILY else None

        for match in self._word.finditer(text):
            if entity := lookup_entity(match[0]):
                yield match.start(), match.start() + len(entity[1]), *entity
        for match in self._initial.finditer(text):
            if lookup_entity(match[1]):
                yield *match.span(), INITIAL, fold(match[0])
        chinese = sorted(
            (value for value in roles if re.match(_HAN, value)), key=len, reverse=True
        )
        if family := "|".join(value for value in chinese if roles[value] == FAMILY):
            given = (
                "|".join(value for value in chinese if roles[value] == GIVEN) or "(?!)"
            )
            for match in re.finditer(
                f"({family})(?:({given})|{'|'.join(self._titles)})", text
            ):
                for group in range(1, match.lastindex + 1):
                    yield *match.span(group), roles[match[group]], match[group]

    def _in_capitals(self, text: str) -> Iterator[NamePart]:
        pairs = (
            re.findall(r"\b([^\W\d_]++)[._]([^\W\d_]++)\d*@", text)
            if "@" in text
            else ()
        )
        email_names = {(fold(given), fold(family)) for given, family in pairs}
        for run in self._run.finditer(text):
            words = list(self._word.finditer(text, *run.span()))
            start, titles = 0, []
            while start < len(words):
                name = list(takewhile(self._may_be_name, words[start : start + 4]))
                if not name:
                    word = fold(words[start][0])
                    start = start + 1
                    titles = [*titles, word] if word in self._titles else []
                    continue
                values = [fold(word[0]) for word in name]
                if titles or values[0] in self._listed or self._is_shown(text, name):
                    values = values[: 2 if name[0][0].isupper() else 3]
                    yield from self._person(values, titles)
                    start += len(values)
                else:
                    if len(values) > 1:
                        yield from self._person(
                            values[:2], [], tuple(values[:2]) in email_names
                        )
                    start += 1
                titles = []

    def _may_be_name(self, word: re.Match) -> bool:
        return (
            value := fold(word[0])
        ) not in _NAME_STOPWORDS and value not in self._titles

    def _is_shown(self, text: str, name: list[re.Match]) -> bool:
        """Check whether a middle initial or the context confirms a two- or three-word name."""
        start, end = name[0].start(), name[-1].end()
        return len(name) in (2, 3) and bool(
            ("." in text[start:end] and not name[0][0].isupper())
            or self._verb.match(text, end)
            or self._cue.search(text, max(0, start - 20), start)
        )

    def _in_chinese(self, text: str) -> Iterator[NamePart]:
        matches = self._chinese.findall(text) if re.search(_HAN, text) else ()
        for _, family, given_with_title, title, given_with_cue in matches:
            yield NamePart(FAMILY, family)
            if given := given_with_title or given_with_cue:
                yield NamePart(GIVEN, given, self._titles.get(title))

    def _in_arabic(self, text: str) -> Iterator[NamePart]:
        """Yield Arabic name parts. A definite article or preceding "son of" marks a family name."""
        for phrase in re.findall(f"{_ARABIC}+(?: {_ARABIC}+)*", text):
            words = ["", *phrase.split(), "", ""]
            for i, (prev_word, word) in enumerate(pairwise(words[:-2]), 1):
                titles = [prev_word] * (prev_word in self._titles)
                next_word = words[i + 1]
                if (titles or word in self._listed) and word not in self._titles:
                    is_family = next_word.startswith("ال") or next_word in self._listed
                    family = (
                        words[i + 2]
                        if next_word in ("بن", "بنت")
                        else next_word * is_family
                    )
                    yield from self._person(
                        [word, family] if family else [word], titles
                    )

    def _person(
        self, values: list[str], titles: list[str], is_certain: bool = True
    ) -> Iterator[NamePart]:
        """Yield name parts. The last of several words, or one unlisted word, is the family name."""
        gender = next(filter(None, map(self._titles.get, titles)), None)
        full_name = f"{values[0]} {values[-1]}" if len(values) > 1 else None
        for i, value in enumerate(values):
            is_last = 0 < i == len(values) - 1
            if not is_last and (value in self._listed or (full_name and i == 0)):
                yield NamePart(GIVEN, value, gender, full_name, is_certain)
            else:
                yield NamePart(FAMILY, _stem(value), None, full_name, is_certain)


def _stem(family_name: str) -> str:
    return _GENDERED_ENDING.sub("", family_name)
