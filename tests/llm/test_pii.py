"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from callgauge.llm.pii import find_personal_data, redact_personal_data
from callgauge.llm.queries import personal_data
from callgauge.llm.rows import read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_records, rows_of


def plain_luhn(text: str) -> bool:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    return 12 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", plain_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_matches(spark, *texts: str, **options) -> list[list[tuple]]:
    rows = collect_records(
        find_personal_data(make_documents_df(spark, enumerate(texts)), **options).sort(
            "doc_id"
        )
    )
    return [
        [
            (s["kind"], row["text"][s["start"] : s["end"]], s["score"])
            for s in row["spans"]
        ]
        for row in rows
    ]


def test_spans_match_reference_on_dense_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+- (_aé😀",
        "0",
        "00255",
        "256.",
        "1.2.",
        "4111",
        "1111",
        "a@b.c",
        " order ",
        "+1",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    rows = collect_records(
        find_personal_data(make_documents_df(spark, enumerate(texts)))
    )
    for row in rows:
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] in REFERENCE_DETECTORS
        ]
        assert actual == reference_spans(row["text"])
    assert {
        span["kind"] for row in rows for span in row["spans"]
    } >= REFERENCE_DETECTORS.keys()


def test_checksum_validation_filters_invalid_matches(spark):
    assert collect_pii_matches(
        spark,
        "4111 1111 1111 1111 but not 4111 1111 1111 1112",
        "GB82WEST12345698765432 but not GB83WEST12345698765432",
        "BE68 5390 0754 7034 EUR",
        "CPF 529.982.247-25, CPF 529.982.247-26, CPF 111.111.111-11",
        "2001:db8::8a2e:370:7334 at 12:30:45",
    ) == [
        [("card", "4111 1111 1111 1111", 0.8)],
        [("iban", "GB82WEST12345698765432", 0.8)],
        [("iban", "BE68 5390 0754 7034", 0.8)],
        [("cpf", "529.982.247-25", 0.75)],
        [("ipv6", "2001:db8::8a2e:370:7334", 0.6)],
    ]


def test_context_words_adjust_score(spark):
    assert collect_pii_matches(
        spark,
        "Call (212) 555-0142",
        "Call " + "." * 50 + " (212) 555-0142",
        "SSN 219-09-9999",
        "part 219-09-9999",
        "version 10.0.0.1",
    ) == [
        [("local_phone", "(212) 555-0142", 0.6)],
        [],
        [("ssn", "219-09-9999", 0.8)],
        [],
        [("ip", "10.0.0.1", 0.5)],
    ]
    assert collect_pii_matches(spark, "version 10.0.0.1", min_score=0.6) == [[]]


@pytest.mark.parametrize("filler", ["a", "7", "1 ", "a.", "+1", "f:"])
def test_long_repetitive_prefix_does_not_stall_scan_or_hide_matches(spark, filler):
    (matches,) = collect_pii_matches(
        spark, f"{filler * 200_000} @ .5 x kim@mail.example.org"
    )
    assert [span[:2] for span in matches] == [("email", "kim@mail.example.org")]


def test_redacts_pii_and_preserves_edge_case_rows(spark):
    pii_row = (9, "😀 a@b.example or 4111111111111111@c.example, +1 (974) 555-3436.")
    rows = collect_records(
        redact_personal_data(
            with_conflicting_columns(
                make_documents_df(spark, [*EDGE_CASE_ROWS, pii_row])
            )
        )
    )
    expected = [*(row[1] for row in EDGE_CASE_ROWS), "😀 [EMAIL] or [EMAIL], [PHONE]."]
    assert [row["text"] for row in rows] == expected
    assert_conflicting_columns_unchanged(rows)
    assert (
        rows_of(find_personal_data(make_documents_df(spark, EDGE_CASE_ROWS)), "spans")
        == [([],)] * 12
    )
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_sample_counts_and_digests_match_reference(spark, sample):
    expected = []
    for doc_id, text in rows_of(read_documents(spark, sample), "doc_id", "text"):
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert rows_of(personal_data(spark, sample).drop("spans")) == expected
