"""Secret detection using regex patterns, plus a token-efficiency check for unstructured secrets.

A BPE vocabulary encodes natural language and code at several characters per token, but random
strings at only one or two. Digests and identifiers look just as random but are harmless, so they
are excluded first by an allowlist. No shuffle is required.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import (
    temp_column_names,
    get_tokenizer_path,
    limit_arrow_batch_size,
    sanitize_text,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# With this vocabulary, random Base64 has about 1.4 characters per token; even rare words exceed 2.
MAX_CHARS_PER_TOKEN = 1.9

# Maps each secret kind to (regex, minimum value length). The value is the capture group, or the
# whole match if there is none. "random" matches are only candidates for the token-efficiency check.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
    "random": (r"[A-Za-z0-9+/_-]{20,}={0,2}", 20),
}

# Strings that may look random but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    | (?:md5|sha1|sha256|sha384|sha512)-.*                                # integrity digests
    | [A-Za-z/_-]*(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[A-Za-z/_-]*  # UUIDs
    | [0-9+/_TZ-]+                                                        # numbers and times
    | (?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[+/_-]++|$))++              # words and paths
    | [a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+[0-9]{0,4}+)++[A-Z]{0,5}             # camel case
    """,
    re.VERBOSE,
)

# Pre-tokenization regex for the rank files, applied before BPE merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer candidates are tokenized in chunks because BPE merging is quadratic in pre-token length.
_CHUNK_SIZE = 1024

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "value_start": pa.int32(),
        "end": pa.int32(),
    }
)


class _Span(NamedTuple):
    kind: str
    start: int
    value_start: int
    end: int


class _Scanner:
    def __init__(self, ranks: dict[bytes, int], max_chars_per_token: float) -> None:
        self.tokens = tiktoken.Encoding(
            "secrets",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.max_chars_per_token = max_chars_per_token

    def is_random(self, value: str) -> bool:
        """Return whether a candidate is not allowlisted and has few characters per token."""
        if _ALLOWLIST_PATTERN.fullmatch(value.rstrip("=")):
            return False
        chunks = (value[i : i + _CHUNK_SIZE] for i in range(0, len(value), _CHUNK_SIZE))
        num_tokens = sum(len(self.tokens.encode_ordinary(chunk)) for chunk in chunks)
        return len(value) <= self.max_chars_per_token * num_tokens

    def spans(self, texts: pa.Array) -> list[list[_Span]]:
        """Return the secret spans in each text, ordered by start offset and then by kind."""
        spans_by_row: list[list[_Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            # Prefilter with Arrow's matcher: it returns no offsets but quickly excludes most texts.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    value, (start, end) = match[match.re.groups], match.span()
                    if len(value) >= min_length and (
                        kind != "random" or self.is_random(value)
                    ):
                        spans_by_row[row].append(
                            _Span(kind, start, end - len(value), end)
                        )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def find_secrets(
    docs: DataFrame,
    path: str | None = None,
    text_col: str = "text",
    output_col: str = "secrets",
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add or replace ``output_col`` with the secrets detected in each text.

    ``path`` is a tiktoken rank file on the driver. Each secret has a ``kind`` from
    :data:`SECRET_PATTERNS`, the ``start`` and exclusive ``end`` of its match, and the
    ``value_start`` of the part to mask, all as zero-based code point offsets. Secrets are ordered
    by start and then by kind. Spans of the same kind never overlap, but different kinds can.

    Null or empty text yields no secrets. Every row is scanned independently and in full, regardless
    of its length, other columns or duplicates. Empty input produces empty output.
    """
    ranks = _load_ranks(path or get_tokenizer_path(DEFAULT_VOCABULARY))
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: int, value_start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(ranks, max_chars_per_token)
        for texts in batches:
            yield pa.array(scanner.spans(texts), pa.list_(_SPAN_TYPE))

    return docs.withColumn(output_col, scan(sanitize_text(text_col)))


def mask_secrets(
    docs: DataFrame,
    path: str | None = None,
    text_col: str = "text",
    mask: str = "[SECRET]",
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace each contiguous span of secret values in ``text_col`` with a single ``mask``.

    Adds or replaces the ``n_secrets`` column. Rows are scanned as in :func:`find_secrets`. Null
    text and text without secrets are left unchanged.
    """
    ranks = _load_ranks(path or get_tokenizer_path(DEFAULT_VOCABULARY))
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("count int, text string")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(ranks, max_chars_per_token)
        for texts in batches:
            results = [
                (len(spans), _mask_spans(text.as_py(), spans, mask) if spans else None)
                for text, spans in zip(texts, scanner.spans(texts))
            ]
            yield pa.array(
                results, pa.struct({"count": pa.int32(), "text": pa.string()})
            )

    [scan_col] = temp_column_names(1)
    output_cols = {
        text_col: F.coalesce(F.col(scan_col)["text"], text_col),
        "n_secrets": F.col(scan_col)["count"],
    }
    return (
        docs.withColumn(scan_col, scan(sanitize_text(text_col)))
        .withColumns(output_cols)
        .drop(scan_col)
    )


@cache
def _load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }


def _mask_spans(text: str, spans: list[_Span], mask: str) -> str:
    unmasked_parts, masked_end = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start > masked_end or not unmasked_parts:
            unmasked_parts.append(text[masked_end : span.value_start])
        masked_end = max(masked_end, span.end)
    return mask.join([*unmasked_parts, text[masked_end:]])
