"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text built from labelled data, and a suffix automaton that accepts its
substrings. An input text is greedily split into the longest phrases found in the reference. The
phrase count times the bits per phrase estimates the cross entropy, and the language with the lowest
estimate is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from loglens.llm.columns import (
    limit_arrow_batch_size,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# Texts are split into segments of this size and parsed in lockstep, so a long text takes no more
# steps than a short one. Phrases end at segment boundaries, which affects all languages equally.
SEGMENT_BYTES = 512

_PASSAGE_BYTES = 128
_PAD_BYTE = 0
_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguageModel(NamedTuple):
    """A trained language model. Each row of ``moves`` is a (state, byte, next state) transition."""

    name: str
    specimen_bytes: int
    moves: np.ndarray


class _Parser:
    """A table-driven automaton in which a byte with no transition starts a new phrase."""

    def __init__(self, moves: np.ndarray) -> None:
        sources, symbols, targets = moves.T
        # Column 0 is for padding, and column 1 for all bytes missing from the reference text.
        alphabet = np.unique(symbols)
        self.columns = np.ones(256, np.uint8)
        self.columns[alphabet], self.columns[_PAD_BYTE] = (
            np.arange(len(alphabet)) + 2,
            0,
        )
        width = len(alphabet) + 2
        num_states = targets.max() + 2
        # Each entry is twice the next state's row offset, plus one if a new phrase starts. The
        # last state has no transitions, so any byte read from it starts a new phrase.
        self.between_phrases = (num_states - 1) * width
        fallback_row = np.full(width, 2 * self.between_phrases + 1, np.int32)
        fallback_row[self.columns[symbols[sources == 0]]] = (
            2 * width * targets[sources == 0] + 1
        )
        fallback_row[0] -= 1
        table = np.tile(fallback_row, (num_states, 1))
        table[sources, self.columns[symbols]] = 2 * width * targets
        self.table = table.ravel()

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment, given a byte matrix with one segment per column."""
        row_offsets = np.full(segments.shape[1], self.between_phrases, np.int32)
        counts = np.zeros_like(row_offsets)
        for symbols in segments:
            entries = self.table.take(row_offsets + self.columns.take(symbols))
            counts += entries & 1
            row_offsets = entries >> 1
        return counts


def train_language_models(
    labelled_docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 400,
    reference_bytes: int = 1 << 16,
    total_bytes: int = 1 << 18,
) -> list[LanguageModel]:
    """Build each language's automaton from a sample of at most ``sample_rows`` of its texts.

    Each reference text consists of distinct passages from across the sample. To bound model size,
    it is capped at the smaller of ``reference_bytes`` and an equal share of ``total_bytes``. Rows
    with a null label or no letters are ignored. Sampling is deterministic given the ids and texts.
    """
    df = labelled_docs.select(
        F.col(label).cast("string").alias("name"),
        sanitize_text(text).alias("text"),
        F.pmod(F.xxhash64(doc_id, text), 1 << 53).alias("lot"),
    ).filter(F.col("name").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    max_languages = total_bytes // _PASSAGE_BYTES
    counts = dict(df.groupBy("name").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(
            f"{total_bytes} bytes cannot hold specimens of over {max_languages} languages"
        )
    if not counts:
        return []
    max_bytes = min(reference_bytes, total_bytes // len(counts))

    def build_model(sample: pa.Table) -> pa.Table:
        reference = _build_reference_text(sample["text"].combine_chunks(), max_bytes)
        transitions = build_suffix_automaton(reference).tobytes()
        return pa.table(
            {
                "name": sample["name"][:1],
                "size": [len(reference)],
                "moves": [transitions],
            }
        )

    # Downsample first, so only about twice the sample size is shuffled per language.
    fractions = [2 * sample_rows / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("name")]
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("lot"))
    downsampled = df.filter(F.col("lot") < fraction * (1 << 53)).withColumn(
        "place", row_number
    )
    samples = downsampled.filter(F.col("place") <= sample_rows).groupBy("name")
    models = samples.applyInArrow(
        build_model, "name string, size bigint, moves binary"
    ).collect()
    return [
        LanguageModel(name, length, np.frombuffer(transitions, np.int32).reshape(-1, 3))
        for name, length, transitions in sorted(models)
    ]


def identify_languages(
    docs: DataFrame, models: Sequence[LanguageModel], text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``bits_per_byte`` columns.

    The score is the predicted language's normalized probability, derived from the code lengths.
    Ties go to the earlier model. A text that is null or has no letters, or any text if ``models``
    is empty, gets ``und``, a score of 0 and null ``bits_per_byte``. Each row is parsed in full,
    independently of other columns and duplicate rows. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = "lang_pred string, score double, bits_per_byte double"
    unknown = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        f"struct<{schema}>"
    )
    if not models:
        return with_struct_fields(docs, unknown)

    @F.arrow_udf(schema)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parsers = [_Parser(model.moves) for model in models]
        names = pa.array([model.name for model in models])
        # A phrase is encoded as its offset in the reference text plus one byte for its length.
        bits_per_phrase = np.array(
            [math.log2(model.specimen_bytes) + 8 for model in models]
        )
        for texts in batches:
            phrase_counts, lengths = _cross_parse(texts, parsers)
            bits = phrase_counts * bits_per_phrase
            min_bits = bits.min(axis=1)
            scores = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            columns = [
                names.take(bits.argmin(axis=1)),
                scores,
                min_bits / np.maximum(lengths, 1),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "bits_per_byte"]
            )

    sanitized = sanitize_text(text)
    return with_struct_fields(
        docs,
        F.when(sanitized.rlike(_LETTER_PATTERN), predict(sanitized)).otherwise(unknown),
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the minimal suffix automaton's transitions for ``reference`` (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, np.int32)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing each run of ASCII non-letters to a space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    drop_mask = np.zeros(len(data) + 1, bool)
    drop_mask[1:-1] = (data[1:] == 32) & (data[:-1] == 32)
    drop_mask[offsets] = False
    return data[~drop_mask[:-1]], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    data, offsets = _normalize_texts(texts)
    passages = {
        data[offset : min(offset + _PASSAGE_BYTES, end)].tobytes()
        for start, end in zip(offsets, offsets[1:])
        for offset in range(start, end, _PASSAGE_BYTES)
    }
    return b"".join(sorted(passages, key=xxhash.xxh3_64_intdigest))[:max_bytes]


def _cross_parse(
    texts: pa.Array, parsers: Sequence[_Parser]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's phrase count per language, and its normalized length in bytes."""
    data, offsets = _normalize_texts(texts)
    lengths = np.diff(offsets)
    segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    padded = np.full(segment_offsets[-1] * SEGMENT_BYTES, _PAD_BYTE, np.uint8)
    padded[concat_ranges(segment_offsets[:-1] * SEGMENT_BYTES, lengths)] = data
    segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)
    text_indices = parent_indices(segment_offsets)
    counts = [
        np.bincount(text_indices, parser.count_phrases(segments), len(texts))
        for parser in parsers
    ]
    return np.column_stack(counts), lengths
