"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import hashlib
import random
import re
import zlib

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    sha256,
    stored,
)
from tests.support import assert_same_rows
from wardline.llm.checksums import BASE58, BASE62, has_bech32_checksum
from wardline.llm.credentials import find_secrets, redact_secrets
from wardline.llm.reports import secret_report

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_secret_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def test_prefilter_has_no_false_negatives(spark):
    parts = [
        "password",
        "PassWd",
        "secre",
        "token",
        "api_key",
        "apikey",
        "=",
        ":",
        " ",
        '"',
        "é😀",
    ]
    parts += [
        "AKIA",
        "akia",
        "ABCDEFGH",
        "0123456789abcdef",
        "0123456789abcdef",
        "ſecret",
        "x",
    ]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(1500)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, f"{generate_text(200_000, seed=0)} token=12345678"),
        (-2, "f" * 200_000),
    ]
    expected = [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    assert {span["kind"] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_same_rows(find_secrets(create_documents_df(spark, rows)), expected)


def test_key_validation_rejects_false_positives(spark):
    body = "MadeUp" * 5
    payload = bytes.fromhex("0488ade4") + bytes(74)
    token = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    keys = {
        "github": f"ghp_{token}",
        "npm": f"npm_{token}",
        "wallet": encode_base_n(int.from_bytes(payload + checksum), BASE58, 111),
        "pem": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    }
    rows = [
        (n, f"{key} but not {key[:-9]}Z{key[-8:]}")
        for n, key in enumerate(keys.values())
    ]
    expected = [
        [{"kind": kind, "start": 0, "end": len(key)}] for kind, key in keys.items()
    ]
    assert_same_rows(
        find_secrets(create_documents_df(spark, rows)), enumerate(expected)
    )


def test_bech32_checksum_matches_published_test_vectors():
    assert has_bech32_checksum("A12UEL5L") and not has_bech32_checksum("A12UEL5A")
    assert has_bech32_checksum("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")


def test_redaction_masks_only_secrets(spark):
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, f"é token={'a' * 40} and AKIA{'X' * 16}.")]
    )
    expected = [*EDGE_CASE_ROWS, (1, "é [REDACTED] and [REDACTED].")]
    assert_same_rows(docs.select("doc_id", redact_secrets("text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_secret_report_matches_reference(spark, larger_dir):
    expected = []
    for doc_id, text in stored(larger_dir, "documents", "doc_id", "text"):
        spans = reference_secret_spans(text)
        counts = [
            sum(span["kind"] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_same_rows(secret_report(spark, larger_dir), expected)
