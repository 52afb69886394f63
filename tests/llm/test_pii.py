"""Tests for PII pseudonymisation. All numbers, dates and addresses are synthetic."""

import ipaddress
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from equilake.llm import pii, queries
from equilake.llm.feistel import permute
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, get_executed_plan


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(text: str) -> bool:
    weighted = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits(text)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def passes_mod_97(text: str) -> bool:
    rearranged = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1


def regex_matcher(pattern: str):
    return re.compile(pattern).fullmatch


# Maps each value to its PII kind and a validator that its pseudonym must pass.
VALID_PII = {
    "4111111111111111": (
        "card",
        lambda value: passes_luhn(value) and re.fullmatch(r"4\d{15}", value),
    ),
    "4111-1111-1111-1111": ("card", regex_matcher(r"4\d{3}(-\d{4}){3}")),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": ("iban", passes_mod_97),
    "BE68 5390 0754 7034": ("iban", passes_mod_97),
    "667-05-1120": (
        "ssn",
        regex_matcher(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    ),
    "+1 (415) 555-0134": ("phone", regex_matcher(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}")),
    "415.555.0134": ("phone", regex_matcher(r"[2-9]\d\d\.[2-9]\d\d\.\d{4}")),
    "+44 20 7946 0958": ("phone", regex_matcher(r"\+44 \d\d \d{4} \d{4}")),
    "192.0.2.17": ("ipv4", ipaddress.IPv4Address),
    "2020-02-29": ("date", date.fromisoformat),
    "29.02.2020": ("date", regex_matcher(r"\d\d\.\d\d\.\d{4}")),
    "2/29/2020": ("date", regex_matcher(r"\d\d/\d\d/\d{4}")),
    "February 29, 2020": ("date", regex_matcher(r"[A-Z][a-z]{2,8} \d\d?, \d{4}")),
    "29 Feb 2020": ("date", regex_matcher(r"\d\d? [A-Z][a-z]{2} \d{4}")),
    "Jo.doe7@example.com": (
        "email",
        regex_matcher(r"[A-Z][a-z]\.[a-z]{3}\d@example\.com"),
    ),
}

INVALID_PII = [
    "4111111111111112",
    "x4111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "666-05-1120 123-00-4567",
    "115-555-0134 +1 2",
    "192.0.2.256 1.2.3.4.5 Version 2.0.",
    "2021-02-29 2020-13-01 1899-12-31 0/0/0000",
    "February 30, 2020 or 0 May 2020 or 3 Mayo 2020",
    "0000 0000 0000 0000 0000",
    "a@b @example.com",
    "7" * 100_000,
]

# PII values whose adjacent tokens could be mistaken for part of the same match.
ADJACENT_PII_CASES = [
    ("2024", "4111-1111-1111-1111"),
    ("4111-1111-1111-1111", "4111-1111-1111-1111", "2020-02-29"),
    ("BE68 5390 0754 7034", "BANK"),
    ("BE68 5390 0754 7034", "250", "EUR"),
]


@pytest.fixture(scope="module")
def outcomes(spark) -> dict:
    """Map each input to its pseudonymised text and detected PII kinds."""
    texts = [
        *VALID_PII,
        *INVALID_PII,
        *map(" ".join, ADJACENT_PII_CASES),
        *EDGE_CASE_TEXTS,
        f"𠮷 {' '.join(VALID_PII)}.",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return dict(
        zip(
            texts,
            collect_column(
                pii.pseudonymise(docs_df, "key"), F.struct("text", "pii_kinds")
            ),
        )
    )


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonym_is_valid_and_differs_from_input(outcomes, value):
    (pseudonym, kinds), (expected_kind, is_valid) = outcomes[value], VALID_PII[value]
    assert kinds == [expected_kind] and pseudonym != value and is_valid(pseudonym)


def test_non_pii_text_is_unchanged(outcomes):
    assert all(
        tuple(outcomes[text]) == (text, []) for text in (*INVALID_PII, *EDGE_CASE_TEXTS)
    )


def test_pseudonyms_are_consistent_across_formats(outcomes):
    pseudonyms = {value: outcomes[value].text for value in VALID_PII}
    assert (
        outcomes[f"𠮷 {' '.join(VALID_PII)}."].text
        == f"𠮷 {' '.join(pseudonyms.values())}."
    )
    assert digits(pseudonyms["4111-1111-1111-1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (415) 555-0134"]) == "1" + digits(
        pseudonyms["415.555.0134"]
    )
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["29.02.2020"], pseudonyms["2/29/2020"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert pseudonyms["February 29, 2020"] == f"{day:%B} {day.day}, {day.year}"
    assert pseudonyms["29 Feb 2020"] == f"{day.day} {day:%b %Y}"


@pytest.mark.parametrize("parts", ADJACENT_PII_CASES)
def test_adjacent_tokens_do_not_prevent_detection(outcomes, parts):
    expected_parts = [
        outcomes[part].text if part in VALID_PII else part for part in parts
    ]
    assert outcomes[" ".join(parts)].text == " ".join(expected_parts)


def test_feistel_network_is_a_keyed_permutation(spark):
    fields = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 11, F.floor(F.col("id") / 77)
    )
    permuted_columns = [
        permute(fields, F.lit([7, 11, 13]), F.lit(key)) for key in ("one", "other")
    ]
    inputs, outputs_a, outputs_b = zip(
        *spark.range(7 * 11 * 13).select(fields, *permuted_columns).collect()
    )
    assert sorted(outputs_a) == sorted(outputs_b) == sorted(inputs)
    assert (
        sum(map(list.__eq__, outputs_a, outputs_b)) < 8
        and sum(map(list.__eq__, outputs_a, inputs)) < 8
    )


def test_distinct_dates_get_distinct_pseudonyms(documents):
    days = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in (*range(0, 73_049, 37), 73_048)
    ]
    (text,) = collect_column(
        pii.pseudonymise(documents(" ".join(map(str, days))), "key"), "text"
    )
    actual = set(map(date.fromisoformat, text.split()))
    assert len(actual) == len(days) and all(1900 <= day.year <= 2099 for day in actual)


def test_pseudonymises_sample_corpus_without_udfs_or_shuffles(
    spark, sample_dir, sample_documents
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\d{16}"
    )
    result_df = queries.pseudonymised_documents(spark, sample_dir)
    for before, after in zip(
        sample_documents.text, collect_column(result_df, "text"), strict=True
    ):
        assert pii_pattern.sub("#", after) == pii_pattern.sub("#", before)
        original_pii = {
            value
            for value in pii_pattern.findall(before)
            if not value.isdigit() or passes_luhn(value)
        }
        assert original_pii.isdisjoint(pii_pattern.findall(after))
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result_df))
