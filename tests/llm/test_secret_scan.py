"""Test secret patterns against reference regexes, plus random string detection and redaction.

Every key, token and password here is made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import uuid

from loglens.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

SECRET_KEY_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_KEY_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def detect_secret_kinds(spark, values):
    secrets_df = find_secrets(
        documents(spark, [f"see {value} here" for value in values])
    )
    return [{span.kind for span in spans} for spans in column(secrets_df, "secrets")]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = ["token", "ToKen", "API_KEY", "passwd", "=", ": ", "'", '"', " ", "😀"]
    fragments += ["AKIA", "EXAMPLE", "0123abcd", "0123456", "."]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=40)) for _ in range(3000)
    ]
    for text, spans in zip(
        texts, column(find_secrets(documents(spark, texts)), "secrets")
    ):
        expected = [
            (kind, *match.span())
            for kind, pattern, group, min_length in PATTERNS
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        actual = [
            (span.kind, span.start, span.end) for span in spans if span.kind != "random"
        ]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_detects_random_strings_by_token_count(spark):
    rng = random.Random(1)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 60))).decode()
        for _ in range(500)
    ]
    assert sum("random" in kinds for kinds in detect_secret_kinds(spark, keys)) >= 490


def test_digests_identifiers_and_words_are_not_flagged(spark):
    digest = hashlib.sha256(b"example")
    non_secrets = [
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        f"order-{uuid.UUID(bytes=digest.digest()[:16])}",
        "XMLHttpRequestUploadHandler",
        "glXQueryDrawableAttrib2fvARB",
        "MAX_TCP_RX_BUF_SZ_V6_X86_64",
        "usr/lib/x86_64-linux-gnu/libz",
        "2024-01-01T12-00-00Z-000123",
        "thhaeaonwhndthshntwhblezq",
        "the2ndInternational3dConference",
    ]
    assert not any(detect_secret_kinds(spark, non_secrets))


def test_redaction_masks_each_merged_span_once(spark):
    hex_secret = "0123456789abcdef"
    long_text = generate_text(50_000)
    cases = [
        (f'😀 token = "{hex_secret}" é', '😀 token = "[SECRET]" é'),
        (f" {hex_secret} {hex_secret}", " [SECRET] [SECRET]"),
        (f"{hex_secret}AKIAEXAMPLE0123456{hex_secret}.", "[SECRET]."),
        (
            f"{long_text} secret: x{hex_secret}x{hex_secret}x",
            f"{long_text} secret: [SECRET]",
        ),
        *[(text, text) for text in EDGE_CASE_TEXTS],
    ]
    masked_df = mask_secrets(documents(spark, [text for text, _ in cases]))
    assert column(masked_df, "text") == [text for _, text in cases]
    assert not any(column(find_secrets(masked_df), "secrets"))


def test_handles_edge_case_rows(spark):
    assert [
        row.secrets for row in find_secrets(make_edge_case_documents(spark)).collect()
    ] == [[] for _ in make_edge_case_rows()]
