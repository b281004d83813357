"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re

from framecast.llm.redaction import redact
from framecast.llm.secret_scan import (
    BASE_KINDS,
    SECRET_KINDS,
    find_credential_parts,
    link_credential_parts,
    scan_secrets,
)
from framecast.llm.spans import summarize_spans
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "MadeUp0nlyForThisTest/MadeUp0nlyForTests"
TEXT_FRAGMENTS = [
    *(
        "token",
        "Secret",
        "API_KEY",
        "passwd",
        "user=ann",
        "host=db",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\n\n",
        "é\U0001f600",
    ),
    *("abcdefghijkl", "short", "0123456789abcdef", "00ff", "AKIA", FAKE_ACCESS_KEY_ID),
]


def make_random_documents(count):
    rng = random.Random(1)
    return [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=60))) for doc_id in range(count)
    ]


def reference_summary(text):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        [
            match
            for match in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 12
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16],
    ]
    sorted_spans = sorted(
        (match.start(), rank, match.end())
        for rank, matches in enumerate(matches_by_kind)
        for match in matches
    )
    serialized_spans = ",".join(
        f"{BASE_KINDS[rank]}:{start}:{end}" for start, rank, end in sorted_spans
    )
    return (
        *map(len, matches_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_base_spans_match_reference(spark):
    rows = (
        make_edge_case_rows()
        + make_random_documents(150)
        + [
            (500, "token=secret: abcdefghijklmnop"),
            (501, f"{FAKE_ACCESS_KEY_ID} é " * 5000),
        ]
    )
    rows += [(None, f"token = '{'ab12' * 5}'")] * 2
    summary = summarize_spans(scan_secrets(documents(spark, rows)), BASE_KINDS)
    assert_same_rows(
        summary.drop("spans"), [(row[0], *reference_summary(row[1])) for row in rows]
    )


def test_low_confidence_parts_require_nearby_complementary_part(spark):
    cases = {
        "password=hunter2": [],
        "user=ann host=db.example.com": [],
        FAKE_SECRET: [],
        "user=ann\npassword=hunter2": ["account", "short_secret"],
        "user=ann\n\npassword=hunter2": [],
        "user=ann\n[other]\npassword=hunter2": [],
        f"user=ann{' ' * 50}password=hunter2": ["account", "short_secret"],
        f"user=ann{' ' * 51}password=hunter2": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET}": ["access", "opaque"],
        "Server=db.example.com;Pwd=a!b?c": ["endpoint", "passphrase"],
        "see https://example.com/commit/0123456789abcdef": ["hex"],
    }
    scanned = (
        scan_secrets(documents(spark, list(enumerate(cases))), reach=50)
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: [span.kind for span in row.spans] for text, row in zip(cases, scanned)
    } == cases


def test_interval_join_returns_each_nearby_pair_once(spark):
    parts = find_credential_parts(documents(spark, make_random_documents(40)))
    part_rows = [
        (row.doc_key.doc_id, row.scope, row.kind, row.start, row.end)
        for row in parts.collect()
    ]
    expected = [
        (left[0], *left[2:], *right[2:])
        for left in part_rows
        for right in part_rows
        if left[:2] == right[:2]
        and left[2] in SECRET_KINDS
        and right[2] not in SECRET_KINDS
        if 0 <= max(left[3], right[3]) - min(left[4], right[4]) <= 15
    ]
    assert len(expected) > 20
    assert_same_rows(
        link_credential_parts(parts, 15)
        .select("doc_key.doc_id", "secret.*", "partner.*")
        .collect(),
        expected,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = documents(
        spark,
        [(1, f"\U0001f600 token={'ab12' * 5} end")] * 2 + [(2, None), (None, "plain")],
    )
    redacted = redact(docs, scan_secrets(docs))
    assert redacted.columns == docs.columns
    expected = [(1, "\U0001f600 [ASSIGN] end")] * 2 + [(2, None), (None, "plain")]
    assert_same_rows(redacted.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
