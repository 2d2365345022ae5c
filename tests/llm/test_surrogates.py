"""Tests for replacing PII with surrogates. All people, addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest

from staffgauge.llm import jobs
from staffgauge.llm.entities import EntityDetector, iban_remainder
from staffgauge.llm.forgery import SurrogateGenerator, match_format
from staffgauge.llm.names import GIVEN_NAMES
from staffgauge.llm.surrogates import replace_personal_data
from tests.llm.corpus import index_by_id, make_text_chunk, documents, generate_words
from tests.support import frame, read_sample_table

KEY = b"made-up key"


def generate_surrogates(spark, texts, key=KEY):
    """Return the list of surrogates generated for each text, in input order."""
    docs = index_by_id(replace_personal_data(documents(spark, texts), key))
    return [
        [row.text[s.start : s.end] for s in row.surrogates]
        for _, row in sorted(docs.items())
    ]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_surrogates_preserve_format_pass_checksums_and_depend_on_key(spark):
    values = [
        *(
            "Jo.Doe7@mail.example.com",
            "jo.doe7@MAIL.example.com",
            "(202) 555-0143",
            "202.555.0143",
        ),
        *(
            "4111 1111 1111 1111",
            "4111111111111111",
            "GB82 WEST 1234 5698 7654 32",
            "078-05-1120",
        ),
        "192.0.2.44",
    ]
    texts = [f"é😀 {value}." for value in values] + [
        "+44 20 7946 0958, 2001:db8::8a2e:370"
    ]
    *single_matches, (phone, ip_address) = generate_surrogates(spark, texts)
    actual = [surrogate for (surrogate,) in single_matches]
    assert list(map(shape, actual)) == list(map(shape, values)) and not set(
        actual
    ) & set(values)
    normalized = [re.sub(r"\W", "", surrogate).lower() for surrogate in actual]
    assert normalized[0:6:2] == normalized[1:6:2]
    assert (
        sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(actual[5])) % 10
        == 0
    )
    assert iban_remainder(normalized[6]) == 1 and actual[6].startswith("GB")
    assert shape(phone) == "99 9999 9999" and re.fullmatch(
        r"\w{4}:\w{3}::\w{4}:\w{3}", ip_address
    )
    assert (
        generate_surrogates(spark, texts[:1], b"another made-up key")
        != single_matches[:1]
    )


def test_detects_email_in_text_without_spaces(spark):
    padding = "请联系" * 40
    df = documents(spark, [f"{padding}çağrı@example.org{padding}"])
    [row] = replace_personal_data(df, KEY).collect()
    assert re.fullmatch(rf"{padding}\w{{5}}@[a-z]{{7}}\.org{padding}", row.text)
    assert "çağrı" not in row.text


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Lopez met John Lopez. Later Maria thanked Dr. Weber, and Weber thanked her.",
        "Ms. Lopez",
        "Анна Петрова и Иван Петров",
    ]
    latin_names, (titled,), (anna, petrova, ivan, petrov) = generate_surrogates(
        spark, texts
    )
    maria, lopez, john, lopez_again, maria_again, weber, weber_again = latin_names
    assert (maria, lopez, lopez, weber) == (
        maria_again,
        lopez_again,
        titled,
        weber_again,
    )
    assert len({maria, lopez, john, weber, "Maria", "Lopez", "John", "Weber"}) == 8
    assert (
        maria in GIVEN_NAMES["latin", "female"] and john in GIVEN_NAMES["latin", "male"]
    )
    assert (
        anna in GIVEN_NAMES["cyrillic", "female"]
        and ivan in GIVEN_NAMES["cyrillic", "male"]
    )
    assert petrova == petrov != "Петр" and re.fullmatch("[А-Я][а-яё]{3}", petrov)


def test_identities_remain_distinct_across_name_formats(spark):
    texts = [
        "Maria Lopez thanked Jessica. Jessica thanked Maria.",
        "Mrs. Nancy Brown and Mr. Kevin Brown",
        "Mrs. Maria Lopez. MARIA LOPEZ.",
        "John F. Kennedy",
        "Kevin Smith met Priya Patel",
        "JOHN SMITH",
        "Peter van der Berg",
        "A photo of Priya Patel, and one of Lake Victoria",
        "Tarek Oduya (tarek.oduya@example.org)",
    ]
    (
        thanks,
        couple,
        case_variants,
        with_initial,
        meeting,
        uppercase,
        dutch,
        photo,
        with_email,
    ) = generate_surrogates(spark, texts)
    maria, lopez, jessica, *repeats = thanks
    assert (
        repeats == [jessica, maria] and len({maria, jessica, "Maria", "Jessica"}) == 4
    )
    nancy, brown, kevin, brown_again = couple
    assert (
        nancy in GIVEN_NAMES["latin", "female"]
        and kevin in GIVEN_NAMES["latin", "male"]
    )
    assert brown == brown_again != "Brown"
    assert case_variants == [maria, lopez, maria.upper(), lopez.upper()]
    assert len(with_initial) == 3 and not {"John", "F", "Kennedy"} & set(with_initial)
    assert (
        meeting[0] == kevin
        and meeting[2] in GIVEN_NAMES["latin", "neutral"]
        and photo == meeting[2:]
    )
    assert uppercase == [with_initial[0].upper(), meeting[1].upper()]
    assert (len(dutch), len(with_email)) == (2, 3)


def test_handles_caseless_scripts_national_phone_numbers_and_early_years(spark):
    texts = [
        "王秀兰女士和李伟先生。王秀兰笑了",
        "قالت السيدة هند القحطاني إن محمد هنا",
        "030 12345678",
    ]
    chinese, arabic, [phone], [birth_date] = generate_surrogates(
        spark, [*texts, "born 0999-01-02"]
    )
    wang, xiulan, li, wei, *repeats = chinese
    assert repeats == [wang, xiulan] and len({wang, li, "王", "李"}) == 4
    assert xiulan in GIVEN_NAMES["cjk", "female"] and wei in GIVEN_NAMES["cjk", "male"]
    hind, surname, muhammad = arabic
    assert (
        hind in GIVEN_NAMES["arabic", "female"]
        and muhammad in GIVEN_NAMES["arabic", "male"]
    )
    assert re.fullmatch(r"[\u0620-\u064a]{8}", surname)
    assert shape(phone) == "99 99999999" and birth_date.startswith("0999-")


def reference_rewrite(texts):
    """Detect entities, resolve surrogate collisions and rewrite the texts without Spark."""
    detector = EntityDetector(GIVEN_NAMES)
    generator = SurrogateGenerator(KEY, GIVEN_NAMES)
    rows = list(detector.hinted(make_text_chunk(texts)))
    detected = {row: detector.entities(text, kinds) for row, text, kinds in rows}
    people = {
        part.person for parts in detected.values() for part in parts if part.is_certain
    }
    detected = {
        row: [p for p in parts if p.person in people] for row, parts in detected.items()
    }
    votes = Counter()
    for part in sum(detected.values(), []):
        votes[part[:2]] += {"female": 1, "male": -1, None: 0}[part.gender]
    assigned, reserved, attempts = {}, set(votes), [0]
    while pending := sorted(votes.keys() - assigned.keys()):
        claims = {}
        for entity in pending:
            gender = (
                "female" if votes[entity] > 0 else "male" if votes[entity] else None
            )
            candidates = (
                (entity[0], generator.candidate(*entity, gender, n)) for n in attempts
            )
            if claim := next((c for c in candidates if c not in reserved), None):
                claims.setdefault(claim, entity)
        assigned |= {entity: surrogate for (_, surrogate), entity in claims.items()}
        reserved, attempts = reserved | claims.keys(), range(
            attempts[-1] + 1, attempts[-1] + 9
        )
    texts = list(texts)
    for row, text, kinds in rows:
        kind_by_value = {part.value: part.kind for part in detected[row]}
        for start, end, kind, value in reversed(
            detector.mentions(text, kinds, kind_by_value)
        ):
            replacement = match_format(text[start:end], kind, assigned[kind, value])
            texts[row] = texts[row][:start] + replacement + texts[row][end:]
    return texts


def test_replacing_many_unknown_names_matches_reference(spark, as_if_large):
    rng = random.Random(0)
    given, family = (
        [word.title() + suffix for word in generate_words(90, 1, 10**4)]
        for suffix in ("n", "son")
    )
    templates = ["Mrs. {} left.", "Mr. {} left.", "{} said so.", "Dear {},"]
    people = [f"{rng.choice(given)} {rng.choice(family)}" for _ in range(150)]
    texts = [rng.choice(templates).format(person) for person in people]
    texts += [f"a book about {person}" for person in people]
    docs = index_by_id(
        replace_personal_data(documents(spark, texts).repartition(3), KEY)
    )
    rewritten = [docs[doc_id].text for doc_id in range(len(texts))]
    assert rewritten == reference_rewrite(texts)
    assert not set(re.findall(r"\w+", " ".join(rewritten))) & set(
        " ".join(people).split()
    )
    assert len(set(rewritten[150:])) == len(set(people))


def test_street_addresses_preserve_street_type(spark):
    streets = {
        "221B Old Maria Street": " Street",
        "7 Elm Rd": " Rd",
        "Lindenstraße 12": "straße ",
        "14, rue de la Fontaine": ", rue de la ",
        "Calle Mayor, 30": "Calle ",
    }
    *actual, repeated = generate_surrogates(
        spark, [f"at {street}." for street in streets] + ["7 Elm Rd"]
    )
    for (street, keyword), (surrogate,) in zip(streets.items(), actual, strict=True):
        assert (
            surrogate != street
            and shape(surrogate) == shape(street)
            and keyword in surrogate
        )
    assert repeated == actual[1]


def test_birth_dates_are_permuted_within_year_consistently_across_formats(spark):
    days = [str(date(1984, 1, 1) + timedelta(offset)) for offset in range(366)]
    texts = [
        " ".join(f"born on {day}," for day in days),
        "DOB: 01/14/1984, geboren am 14.1.1984, née le 14/01/1984",
        "born 1984-02-30, born 1.2/1984, stubborn 1984-01-14, paid 1984-01-14, 3 Good Stories",
    ]
    permuted_days, format_variants, false_positives = generate_surrogates(spark, texts)
    assert sorted(permuted_days) == days and not any(
        map(str.__eq__, permuted_days, days)
    )
    shifted = date.fromisoformat(permuted_days[13])
    assert format_variants == [
        f"{shifted:%m/%d/%Y}",
        f"{shifted:%d.%m.%Y}",
        f"{shifted:%d/%m/%Y}",
    ]
    assert false_positives == []


def test_dense_value_space_yields_unique_surrogates_disjoint_from_input(
    spark, as_if_large
):
    addresses = [".".join(f"{number:04d}") for number in range(0, 10_000, 2)]
    texts = [" ".join(addresses[start : start + 50]) for start in range(0, 5000, 50)]
    actual = generate_surrogates(spark, texts + [f"again {texts[0]}"] * 50)
    surrogates = [surrogate for row in actual[:100] for surrogate in row]
    assert len(set(surrogates)) == 5000 and not set(surrogates) & set(addresses)
    assert actual[100:] == [actual[0]] * 50


def test_preserves_edge_case_rows_and_text_without_pii(spark):
    clean_text = "Version 2.0.1 of 2024-03-09 at 10:30:15 costs 1,234.50; std::vector, a @ b, 1.2.3.4.5"
    long_text = "x" * 500_000 + " @ " + "word " * 200_000 + "a@example.org"
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, long_text),
        *[(None, "a@example.org")] * 2,
    ]
    df = frame(spark, "doc_id BIGINT, text STRING", rows)
    df = df.selectExpr("*", "7 AS kind", "8 AS surrogates")
    actual = replace_personal_data(df, KEY).orderBy("doc_id").collect()
    assert [row.text for row in actual[2:5]] == [None, "", clean_text]
    assert actual[0].text == actual[1].text != "a@example.org"
    assert actual[5].text == long_text.replace("a@example.org", actual[0].text)
    assert {row.kind for row in actual} == {7}


def test_empty_table_and_missing_key(spark):
    assert replace_personal_data(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(documents(spark, []), b"")


def test_replaces_all_pii_in_sample_data(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}"
    )
    docs = index_by_id(jobs.pii_surrogates(spark, data_dir))
    pii_count = 0
    for document in read_sample_table(data_dir, "documents").to_pylist():
        original = document["text"] or ""
        rewritten = docs[document["doc_id"]].text or ""
        assert not set(pii_pattern.findall(original)) & set(
            pii_pattern.findall(rewritten)
        )
        assert pii_pattern.sub("", original) == pii_pattern.sub("", rewritten)
        pii_count += len(pii_pattern.findall(original))
    assert pii_count > 20
