"""Tests for secret detection and redaction. All credentials are fake."""

import random
import string

import pytest

from roamledger.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    train_identifier_dictionary,
    redact_secrets,
)
from tests.llm.corpus import WORDS, make_documents_df, make_edge_case_rows, prose
from tests.support.compare import collect_rows, values

FAKE_SECRET = "q7Zp2LmX9vKd4RtB8nWc5YhJ"


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [
        (doc_id, f"{prose(random.Random(doc_id), 200)} bearer {FAKE_SECRET}")
        for doc_id in range(100)
    ]
    return SecretScanner(
        train_identifier_dictionary(
            make_documents_df(spark, rows + make_edge_case_rows())
        )
    )


def found(scanner, text, *kinds):
    return [
        (span.kind, text[span.start : span.end])
        for span in scanner.spans(text)
        if span.kind in kinds
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 API_Key\" : 'abc.def=1'", [("assign", "abc.def=1")]),
        (
            "passwd=1234567 token\t= 12345678 \u017fecret=12345678 to\u212aen=12345678",
            [],
        ),
        ("token=secret: 123456789", []),
        ("AKIA" + "X" * 12 + " AKIA" + "X" * 11, [("access", "AKIA" + "X" * 12)]),
        (
            "secret=" + "ab" * 16 + " " + "c" * 31,
            [("assign", "ab" * 16), ("hex", "ab" * 16)],
        ),
    ],
)
def test_detects_known_secret_patterns(scanner, text, expected):
    assert found(scanner, text, "assign", "access", "hex") == expected


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits + "+/", "0123456789abcdef"]
)
def test_random_keys_after_sensitive_keyword_are_flagged_as_novel(scanner, alphabet):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=rng.choice([16, 20, 32, 40, 64, 300])))
        for _ in range(200)
    ]
    texts = [
        f"{prose(rng, rng.choice([0, 80]))} Authorization: Bearer {key} and again ({key})"
        for key in keys
    ]
    assert (
        sum(
            ("novel", key) in found(scanner, text, "novel")
            for key, text in zip(keys, texts)
        )
        >= 196
    )


@pytest.mark.parametrize(
    "text",
    [
        "token = getAuthenticationTokenFromEnvironment()",
        "api key: REPLACE_WITH_YOUR_SECRET_KEY",
        "password xxxxxxxxxxxxxxxxxxxxxxxx",
        "def frobnicate_quux(widget): pass\nsecret = frobnicate_quux_widget",
        "the key to internationalization is patience",
        f"private {''.join(WORDS[:6])}".replace("é", "e"),
        f"nothing sensitive precedes {FAKE_SECRET}",
    ],
)
def test_identifiers_placeholders_and_non_sensitive_contexts_are_not_flagged_as_novel(
    scanner, text
):
    assert found(scanner, text, "novel") == []


def test_scans_full_text_and_handles_edge_case_rows(spark, scanner):
    long_text = f"{prose(random.Random(2), 60_000)} 😀 session {FAKE_SECRET}"
    result = collect_rows(
        find_secrets(
            make_documents_df(spark, [(1, long_text), *make_edge_case_rows()]), scanner
        )
    )
    spans = [
        (row["doc_id"], span["kind"], span["start"], span["end"])
        for row in result
        for span in row["secrets"]
    ]
    assert len(result) == 1 + len(make_edge_case_rows())
    assert sorted(spans) == [
        (-10, "hex", 0, 6_000),
        (1, "novel", len(long_text) - len(FAKE_SECRET), len(long_text)),
    ]


def test_redaction_replaces_overlapping_spans_once(spark, scanner):
    rows = [
        (1, f"{'0f' * 16} é token={'1a' * 20}.x then bearer {FAKE_SECRET}"),
        (2, "clean"),
        (3, None),
    ]
    assert values(
        redact_secrets(make_documents_df(spark, rows), scanner),
        "doc_id",
        "text",
        "n_secrets",
    ) == [
        (1, "<SECRET> é token=<SECRET> then bearer <SECRET>", 4),
        (2, "clean", 0),
        (3, "", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_rows(
            find_secrets(docs_df, SecretScanner(train_identifier_dictionary(docs_df)))
        )
        == []
    )
