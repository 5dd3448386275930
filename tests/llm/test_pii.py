"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, assert_only_adds_columns, records
from tradeloom.llm.pii import (
    BASE_KINDS,
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from tradeloom.llm.queries import personal_data_spans, read_table

SCANNER = PiiScanner()

FRAGMENTS = [
    *"0149@.+- ()aZ_%é😀\n",
    "255",
    "256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "a@b.c",
    "+49",
]


def passes_luhn(number):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text):
    """Return the expected spans by scanning the full text with one regex per PII kind."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_anchor_expansion_matches_full_text_scan(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Mail a.b@example.org.", "Mail [EMAIL]."),
        ("Mail zoë.b@example.org", "Mail [MAILBOX]"),
        ("sam [at] example [dot] org wrote", "[MAILBOX] wrote"),
        ("From 10.0.0.255, not 10.0.0.256", "From [IP], not 10.0.0.256"),
        ("At 2001:db8::8a2e:7334 now", "At [IPV6] now"),
        ("Pay 4111-1111-1111-1111 now", "Pay [CARD] now"),
        ("Call +1 (202) 555-0100.", "Call [PHONE]."),
        ("Tel.: (030) 555 0100, later", "Tel.: [LOCAL_PHONE], later"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 please", "IBAN: [ACCOUNT] please"),
        (
            "Account no. 00123456 and SSN 000-12-3456",
            "Account no. [ACCOUNT] and SSN [ACCOUNT]",
        ),
        ("Address: 12 Made Up Road, Nowhere. Come", "Address: [ADDRESS]. Come"),
        ("ftp://sam:pretend@host/file", "ftp://[CREDENTIAL]@host/file"),
        ('access_token = "0000aaaa1111bbbb"', 'access_token = "[CREDENTIAL]"'),
    ],
)
def test_pii_is_replaced_with_placeholder_for_its_kind(text, redacted):
    assert SCANNER.redacted(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Meet @sam at 12:30:45 about std::vector and version 1.2.3",
        "4111 1111 1111 1112 and IBAN GB82 WEST 1234 5698 7654 33 fail their checksums",
        "The hotel 12345678 gave an account of the secret: happiness",
        "See https://example.org:8080/a",
        "7" * 200_000,
        "a@" * 100_000,
        "1." * 3 + "9" * 5000,
    ],
    ids=lambda text: text[:20],
)
def test_text_resembling_pii_is_not_redacted(text):
    assert SCANNER.redacted(text) is None


def test_sample_spans_match_full_text_scan(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in records(personal_data_spans(spark, data_dir("sf0.01")))
    }
    for doc in records(read_table(spark, data_dir("sf0.01"))):
        row, spans = rows_by_id.pop(doc["doc_id"]), find_reference_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["spans"].startswith(serialized)
        assert all(row[f"n_{kind}"] == serialized.count(kind) for kind in BASE_KINDS)
    assert not rows_by_id


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = records(find_personal_data(odd_docs))
    assert_only_adds_columns(actual, odd_docs, ["pii_spans"])
    start = LONG_TEXT.index("last.line")
    assert [span for row in actual for span in row["pii_spans"]] == [
        {"kind": "email", "start": start, "end": start + 21}
    ]
    redacted_text = LONG_TEXT.replace("last.line@example.org", "[EMAIL]")
    assert records(redact_personal_data(odd_docs)) == [
        row | {"text": redacted_text} if row["doc_id"] == 44 else row
        for row in records(odd_docs)
    ]
    assert records(find_personal_data(no_docs)) == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    corrupted_df = spark.sql("SELECT concat(string(X'FF'), ' a@b.cd') AS text")
    assert find_personal_data(corrupted_df).select("pii_spans").first()[0] == [
        ("email", 2, 8)
    ]
