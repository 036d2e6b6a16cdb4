"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg.llm.personal_data import find_spans, redact_personal_data
from lastleg.llm.queries import CONTEXT_FREE_PII_KINDS, personal_data_report
from tests.llm.corpus import read_rows, make_texts_df, with_conflicting_columns


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *"@@..+- ()a_İ𝔘\n٣019",
    "255",
    "256",
    "0007",
    "1.2.",
    "a@b.c",
    "+1 (2",
    "4111 1111 1111 1111",
    "00000000",
]


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    assert [
        span for span in find_spans(text) if span[0] in CONTEXT_FREE_PII_KINDS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "write to kim.lee [AT] example [dot] org.",
            "spelled_email",
            "kim.lee [AT] example [dot] org",
        ),
        ("Tel: (020) 555-0142, daily", "local_phone", "(020) 555-0142"),
        ("see https://kim:hunter@localhost/a", "url_login", "kim:hunter"),
        (
            "lives at 221B North Maple Street, near",
            "street_address",
            "221B North Maple Street",
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC ABC",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account no.: 0012-345678.", "account", "0012-345678"),
        ("my SSN is 123-45-6789", "ssn", "123-45-6789"),
        ('db_password = "correct-h0rse"', "secret", "correct-h0rse"),
    ],
)
def test_detects_contextual_pii_with_exact_span_boundaries(text, kind, value):
    assert [
        (detected_kind, text[start:end])
        for detected_kind, start, end in find_spans(text)
    ] == [(kind, value)]


def test_ignores_context_keywords_without_valid_value():
    text = (
        "The hotel 12345678 took account of 12 guests on the street @ noon. IBAN GB00 WEST 1234 5698 7654 32, "
        "SSN 000-12-3456, https://example.org/a:b, token: something, in 1999 the Road was 1.2.3 km."
    )
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["a", "@", "9", "9.", "a@", "+1", "+1((", "token=", "http://a:", " Rd", "a[at]"],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 60_000)
    assert time.process_time() - start_time < 3


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark):
    texts = [None, "", "ip 1.2.3.4@example.org!", "x" * 300_000 + " 10.0.0.1"]
    rows = (
        redact_personal_data(
            with_conflicting_columns(make_texts_df(spark, enumerate(texts)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        None,
        "",
        "ip [EMAIL]!",
        "x" * 300_000 + " [IP]",
    ]
    assert {row.row for row in rows} == {"own"}


def test_report_matches_regex_scan(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = personal_data_report(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_DEFINITIONS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)
