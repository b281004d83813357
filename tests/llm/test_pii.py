"""Tests for PII detection and redaction. All personal data is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framecast.llm.pii import SpanModel, calibrate_threshold, detect_pii, fit_span_model
from framecast.llm.pii_candidates import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_loose_spans,
    extract_span_features,
)
from framecast.llm.redaction import redact
from framecast.llm.spans import summarize_spans
from framecast.sources.rows import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

EXAMPLE_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
TEXT_FRAGMENTS = [
    *"a_@.-+() é:",
    "b.c",
    "0",
    "25",
    "256",
    "0255",
    "4111111111111111",
    "4111 1111 ",
    "1.2.3",
    " at ",
    " dot ",
]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (match.start(), rank, match.end())
        for rank, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(BASE_KINDS[rank], start, end) for start, rank, end in sorted(matches)]


def make_annotated_examples(start_id, count):
    """Generate examples annotated with phone number spans.

    An unformatted ten-digit number is labeled based on the preceding word; a formatted one is always a phone number.
    """
    rng, rows = random.Random(start_id), []
    templates = [("call", "#" * 10, True), ("order", "#" * 10, False)]
    templates += [("", "(###) ###-####", True), ("", "20##-0#-1#", False)]
    for doc_id in range(start_id, start_id + count):
        keyword, template, is_phone = rng.choice(templates)
        prefix, value = f"{generate_text(doc_id, 4)} {keyword} ", re.sub(
            "#", lambda _: str(rng.randrange(10)), template
        )
        spans = [
            {"kind": "phone", "start": len(prefix), "end": len(prefix + value)}
        ] * is_phone
        rows.append((doc_id, f"{prefix}{value} {generate_text(-doc_id, 3)}", spans))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        create_local_dataframe(
            spark,
            make_annotated_examples(0, 500) + [(None, None, None)],
            EXAMPLE_SCHEMA,
        ),
        trees=4,
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=600, deadline=None, database=None)
def test_base_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    base_spans = find_base_spans(text)
    assert base_spans == reference_base_spans(text)
    spans = [*base_spans, *find_loose_spans(text, base_spans)]
    assert len({len(extract_span_features(text, span)) for span in spans}) <= 1
    assert not spans or re.search(PREFILTER_PATTERN, text)


def test_scans_long_words_and_numbers_in_linear_time():
    text = f"{'a' * 300_000} @ {'1' * 300_000} {'0' * 9000}.1.2.3"
    assert [span.kind for span in find_base_spans(text)] == ["ip"]
    assert not list(find_loose_spans(text, find_base_spans(text)))


def test_generates_overlapping_candidate_spans():
    candidates = set(find_loose_spans("(555) 010-2345 ann [at] example [dot] com", []))
    assert {
        Span("phone", 0, 14),
        Span("phone", 6, 14),
        Span("national_id", 0, 14),
        Span("email", 15, 41),
    } <= candidates


def test_calibrated_threshold_meets_target_precision_and_lies_between_scores():
    scores = np.array([0.9, 0.8, 0.6, 0.5, 0.4, 0.2])
    labels = np.array([1, 1, 0, 1, 1, 0])
    assert calibrate_threshold(scores, labels, 0.95) == pytest.approx(0.7)
    assert calibrate_threshold(scores, labels, 0.8) == pytest.approx(0.3)
    assert calibrate_threshold(np.array([0.5, 0.5]), np.array([1, 0]), 0.95) is None


def test_classifies_unseen_examples_by_format_and_context(spark, model):
    rows = make_annotated_examples(1000, 200)
    predictions = (
        detect_pii(documents(spark, [row[:2] for row in rows]), model)
        .orderBy("doc_id")
        .collect()
    )
    is_correct = [
        [s[:3] for s in pred.spans] == [tuple(s.values()) for s in row[2]]
        for pred, row in zip(predictions, rows)
    ]
    assert sum(is_correct) >= 0.97 * len(rows)


def test_preserves_base_spans_for_edge_case_rows(spark, model):
    pii_text = "é ann@example.com_bob@example.org 10.0.0.1 4111 1111 1111 1111, +1 (555) 010-2345 1.2.3.256 "
    rows = make_edge_case_rows() + [(None, pii_text)] * 2 + [(1, pii_text * 300)]
    expected = []
    for doc_id, text, *_ in rows:
        spans = reference_base_spans(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in spans) for kind in BASE_KINDS],
                digest,
            )
        )
    summary = summarize_spans(detect_pii(documents(spark, rows), model), BASE_KINDS)
    assert_same_rows(summary.drop("spans"), expected)


def test_overlapping_accepted_candidates_are_redacted_as_single_span(spark):
    docs = documents(spark, [(1, "dial 555 010 2345 678 or ann@example.com")])
    detections = detect_pii(docs, SpanModel(thresholds={"phone": 0.0}))
    assert redact(docs, detections).first().text == "dial [PHONE] or [EMAIL]"
    assert len(detections.first().spans) == 2


def test_empty_input_returns_default_model_and_no_rows(spark, model):
    assert (
        fit_span_model(create_local_dataframe(spark, [], EXAMPLE_SCHEMA)) == SpanModel()
    )
    assert detect_pii(documents(spark, []), model).count() == 0
