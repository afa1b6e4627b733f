"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from shelflife.llm import queries
from shelflife.llm.entities import GIVEN_NAMES
from shelflife.llm.surrogates import replace_entities
from tests.comparing import index_by_key, values
from tests.llm.corpora import documents, prose

TEXTS = [
    "Maria Lopez|Ms. Lopez|Lopez|Maria|John Lopez|Dr. Okafor",
    "Ольга Иванова|Иван Иванов|Ελένη Παπαδάκη",
    "+1 (212) 555-0142|212.555.0142|+49 30 1234567|212-555-0143",
    "4111 1111 1111 1111|4111111111111111|078-05-1120|10.200.3.44",
    "jo.doe42@mail.example.com|JO.DOE42@MAIL.EXAMPLE.COM|иван@почта.рф",
    "Version 1.2.3.4.5 of Maria, in 2024, costs 12.50 at Lopez Street; id a4111111111111111.",
    "We met Maria Lopez.",
    "请拨打212-555-0143或写信|連絡はjo.doe42@mail.example.comまで|주소는10.200.3.44입니다",
    "张伟@例子.中国|سلمى@مثال.مصر|דנה@דוגמה.com|Dr. Հակոբյան",
]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark) -> list[list[str]]:
    result_df = replace_entities(documents(spark, enumerate(TEXTS)), "first key")
    return [text.split("|") for _, text in values(result_df, "doc_id", "text")]


def test_names_preserve_gender_and_coreference(replaced):
    full, titled, family, given, relative, doctor = replaced[0]
    assert (full, titled) == (
        f"{given} {family}",
        f"Ms. {family}",
    ) and family != "Lopez"
    assert given in set(GIVEN_NAMES["Latin", "female"].split()) - {"Maria"}
    assert relative.removesuffix(f" {family}") in set(
        GIVEN_NAMES["Latin", "male"].split()
    ) - {"John"}
    assert re.fullmatch("Dr. [A-Z][a-z]+", doctor) and doctor[4:] not in (
        "Okafor",
        family,
    )
    assert replaced[6] == [f"We met {full}."]


def test_names_preserve_script_and_suffix(replaced):
    (first, feminine), (second, masculine), (third, greek) = (
        name.split() for name in replaced[1]
    )
    assert (
        first in GIVEN_NAMES["Cyrillic", "female"]
        and second in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert feminine == f"{masculine}а" != "Иванова" and re.fullmatch(
        "[А-Я][а-я]+ов", masculine
    )
    assert third in GIVEN_NAMES["Greek", "female"] and re.fullmatch(
        "[Α-Ω][α-ω]+η", greek
    )


def test_numbers_preserve_format(replaced):
    for row in (2, 3):
        for old, new in zip(TEXTS[row].split("|"), replaced[row], strict=True):
            assert old != new and re.sub(r"\d", "0", old) == re.sub(r"\d", "0", new)
    international, national, _, other = (
        re.sub(r"\D", "", phone) for phone in replaced[2]
    )
    assert (
        international == f"1{national}"
        and national != other
        and replaced[2][2].startswith("+49 3")
    )
    spaced_card, card, _, ip_address = replaced[3]
    assert spaced_card.replace(" ", "") == card and card[0] == "4" and passes_luhn(card)
    assert all(int(octet) < 256 for octet in ip_address.split("."))


def test_emails_preserve_format(replaced):
    lower, upper, cyrillic = replaced[4]
    assert re.fullmatch(r"[a-z]{2}\.[a-z]{3}\d\d@[a-z]{4}\.[a-z]{7}\.com", lower)
    assert upper == lower.upper() and "example" not in lower
    assert re.fullmatch(r"[а-я]{4}@[а-я]{5}\.рф", cyrillic) and "иван" not in cyrillic


def test_detects_mentions_in_scripts_without_spaces(replaced):
    phone = replaced[2][3]
    email = replaced[4][0]
    ip_address = replaced[3][3]
    assert replaced[7] == [
        f"请拨打{phone}或写信",
        f"連絡は{email}まで",
        f"주소는{ip_address}입니다",
    ]


def test_preserves_other_unicode_scripts(replaced):
    def get_scripts(text: str) -> set[str]:
        return {unicodedata.name(character).split()[0] for character in text}

    for old, new in zip(TEXTS[8].split("|"), replaced[8], strict=True):
        assert old != new and get_scripts(old) == get_scripts(new)


def test_text_without_entities_is_unchanged(replaced):
    assert replaced[5] == [TEXTS[5]]


def test_surrogates_are_deterministic_per_key(spark, replaced):
    docs_df = documents(spark, [(9, TEXTS[2])])
    assert replace_entities(docs_df, "first key").first().text.split("|") == replaced[2]
    assert (
        replace_entities(docs_df, "second key").first().text.split("|") != replaced[2]
    )


def test_surrogates_do_not_collide_in_dense_value_space(spark, monkeypatch):
    monkeypatch.setattr("shelflife.llm.documents.MAX_BROADCAST_BYTES", -1)
    addresses = [".".join(str(number)) for number in range(1000, 4000)]
    rows = [*enumerate(addresses), (-1, " ".join(addresses[:200]))]
    text_by_id = index_by_key(
        replace_entities(documents(spark, rows), "key"), "doc_id", "text"
    )
    combined_text = text_by_id.pop(-1)
    assert len(set(text_by_id.values()) - set(addresses)) == len(addresses)
    assert combined_text.split() == [text_by_id[number] for number in range(200)]


def test_handles_null_empty_duplicate_and_long_rows(spark):
    long_text = f"{prose(100_000, 1)} {'a.' * 50_000} "
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.org"),
        (3, "a@b.org"),
        (None, f"{long_text}a@b.org"),
    ]
    actual = values(
        replace_entities(documents(spark, rows), "key"), "doc_id", "text", "n_mentions"
    )
    email = actual[2][1]
    assert email != "a@b.org"
    assert actual == [
        (1, None, 0),
        (2, "", 0),
        (3, email, 1),
        (3, email, 1),
        (None, long_text + email, 1),
    ]
    assert replace_entities(documents(spark, []), "key").isEmpty()


def test_replaces_only_pii_in_sample_corpus(spark, sample_folder):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]*\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    original_df = queries.read_table(spark, sample_folder).select(
        "doc_id", F.col("text").alias("old")
    )
    result_df = queries.surrogate_texts(spark, sample_folder)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    for old, new in values(result_df.join(original_df, "doc_id"), "old", "text"):
        assert pii_pattern.split(old) == pii_pattern.split(new)
        assert not any(mention in new for mention in pii_pattern.findall(old))
