"""Licence detection using a positional inverted index of rare words.

The first pass computes the document frequency of each template word. The words with the highest
inverse document frequency (IDF) become a template's *anchors*. In the second pass, each anchor
occurrence yields a candidate start position. A candidate matches if enough of the template's other
words appear near their expected offsets and its key phrases match exactly. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import split_lowercase_words
from loglens.llm.columns import (
    limit_arrow_batch_size,
    sanitize_text,
    with_struct_fields,
)
from loglens.llm.license_templates import TEMPLATES, LicenseTemplate

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ANCHOR_COUNT = 4
_MATCH_SCHEMA = (
    "template: int, label: string, start: bigint, end: bigint, score: double"
)

# Each posting is packed into one integer: word ID in the high bits, position in this many low bits.
_POSITION_BITS = 40


class _IndexEntry(NamedTuple):
    """An indexed template, including its word IDs and anchor offsets."""

    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    key_phrases: list[range]
    slack: int


class _Postings:
    """Positional index of template words in a batch of texts spaced ``gap`` positions apart."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array, gap: int) -> None:
        word_ids, indices, offsets = _look_up_words(texts, vocabulary)
        self.lengths = np.diff(offsets)
        self.origins = offsets[:-1] + gap * np.arange(1, len(offsets))
        positions = indices + gap * np.searchsorted(offsets, indices, "right")
        keys = np.sort(word_ids << _POSITION_BITS | positions)
        self.keys = np.append(keys, np.iinfo(np.int64).max)

    def of(self, word_id: int) -> np.ndarray:
        """Return the positions of a word in ascending order."""
        start, end = np.searchsorted(
            self.keys, np.array([word_id, word_id + 1]) << _POSITION_BITS
        )
        return self.keys[start:end] - (word_id << _POSITION_BITS)

    def near(self, word_id: int, positions: np.ndarray, slack: int = 0) -> np.ndarray:
        """Return a mask of the ``positions`` within ``slack`` of an occurrence of the word."""
        search_keys = (word_id << _POSITION_BITS) + positions
        return (
            self.keys[np.searchsorted(self.keys, search_keys - slack)]
            <= search_keys + slack
        )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text: str = "text",
    min_score: float = 0.75,
    slack: int = 4,
) -> DataFrame:
    """Detect licences and add or replace the ``n_words`` and ``licenses`` columns.

    Text is split on ASCII punctuation, whitespace and control characters, and A-Z is lowercased.
    Each match contains the ``template`` index, its ``label``, zero-based ``start`` and ``end`` word
    offsets, and a ``score``: the IDF-weighted fraction of template words found within ``slack``
    words of their expected positions. Matches are sorted by start, then template.

    Null or empty text has no words and no matches. Every row is scanned in full, regardless of
    length, other columns or duplicates. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    template_texts = pa.array([template.text for template in templates], pa.string())
    vocabulary = split_lowercase_words(template_texts, _SEPARATORS)[0].unique()
    idf = _compute_idf(docs.select(sanitize_text(text)), template_texts, vocabulary)
    index = [
        _build_index_entry(template, vocabulary, idf, slack) for template in templates
    ]
    labels = pa.array([template.label for template in templates])
    gap = 2 * (max(len(entry.words) for entry in index) + slack)

    @F.arrow_udf(f"n_words bigint, licenses array<struct<{_MATCH_SCHEMA}>>")
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(_Postings(texts, vocabulary, gap), index, labels, min_score)

    return with_struct_fields(docs, scan(sanitize_text(text)))


def _look_up_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs and flat indices of words found in ``vocabulary``, and the text offsets."""
    words, offsets = split_lowercase_words(texts, _SEPARATORS)
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    indices = np.flatnonzero(word_ids >= 0)
    return word_ids[indices].astype(np.int64), indices, offsets


def _document_frequencies(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the document frequency of each ``vocabulary`` word, followed by the document count."""
    word_ids, indices, offsets = _look_up_words(texts, vocabulary)
    vocab_size = len(vocabulary)
    doc_word_keys = np.unique(
        np.searchsorted(offsets, indices, "right") * vocab_size + word_ids
    )
    return np.append(
        np.bincount(doc_word_keys % vocab_size, minlength=vocab_size), len(texts)
    )


def _compute_idf(
    texts: DataFrame, template_texts: pa.Array, vocabulary: pa.Array
) -> np.ndarray:
    """Compute the IDF of each template word over the corpus and the templates combined."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts += _document_frequencies(batch.column(0), vocabulary)
        yield pa.record_batch({"word": np.arange(len(counts)), "texts": counts})

    totals = _document_frequencies(template_texts, vocabulary)
    counts_df = (
        texts.mapInArrow(count_partition, "word bigint, texts bigint")
        .groupBy("word")
        .sum("texts")
    )
    for word_id, doc_count in counts_df.collect():
        totals[word_id] += doc_count
    return np.log1p(totals[-1] / totals[:-1])


def _build_index_entry(
    template: LicenseTemplate, vocabulary: pa.Array, idf: np.ndarray, slack: int
) -> _IndexEntry:
    def tokenize(text: str) -> list[bytes]:
        return split_lowercase_words(pa.array([text]), _SEPARATORS)[0].to_pylist()

    tokens, phrases = tokenize(template.text), []
    for phrase in map(tokenize, template.key_phrases or [template.text]):
        starts = [
            i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"a key phrase of {template.label} is empty or not in its text"
            )
        phrases.append(range(starts[0], starts[0] + len(phrase)))
    word_ids = _look_up_words(pa.array([template.text]), vocabulary)[0]
    weights = idf[word_ids] / idf[word_ids].sum()
    # Take one anchor from a key phrase so that every match contains at least one anchor.
    anchors = [max(phrases[0], key=weights.__getitem__)]
    if not template.key_phrases:
        return _IndexEntry(word_ids, weights, np.array(anchors), phrases, 0)
    rarest = np.argsort(-weights, kind="stable")[:_ANCHOR_COUNT]
    return _IndexEntry(word_ids, weights, np.union1d(anchors, rarest), phrases, slack)


def _scan(
    postings: _Postings, index: list[_IndexEntry], labels: pa.Array, min_score: float
) -> pa.Array:
    results = [_match_template(postings, entry, min_score) for entry in index]
    template_ids = np.repeat(
        np.arange(len(index), dtype=np.int32), [len(hits) for hits, _ in results]
    )
    starts, scores = map(np.concatenate, zip(*results))
    ends = starts + np.array([len(entry.words) for entry in index])[template_ids]
    doc_indices = np.searchsorted(postings.origins, ends) - 1
    starts = np.maximum(starts - postings.origins[doc_indices], 0)
    ends = np.minimum(
        ends - postings.origins[doc_indices], postings.lengths[doc_indices]
    )
    matches = pa.StructArray.from_arrays(
        [template_ids, labels.take(template_ids), starts, ends, scores],
        ["template", "label", "start", "end", "score"],
    ).take(np.lexsort((template_ids, starts, doc_indices)))
    offsets = np.searchsorted(
        np.sort(doc_indices), np.arange(len(postings.lengths) + 1)
    )
    matches_by_doc = pa.ListArray.from_arrays(offsets, matches)
    return pa.StructArray.from_arrays(
        [postings.lengths, matches_by_doc], ["n_words", "licenses"]
    )


def _match_template(
    postings: _Postings, entry: _IndexEntry, min_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and scores of one template's matches."""
    starts = np.unique(
        np.concatenate([postings.of(entry.words[i]) - i for i in entry.anchors])
    )
    scores = np.ones(len(starts))
    for i in np.argsort(-entry.weights, kind="stable"):
        scores -= entry.weights[i] * ~postings.near(
            entry.words[i], starts + i, entry.slack
        )
        starts = starts[scores >= min_score]
        scores = scores[scores >= min_score]
    for phrase in entry.key_phrases:
        shifted = starts[:, None] + np.arange(-entry.slack, entry.slack + 1)
        has_phrase = np.all(
            [postings.near(entry.words[i], shifted + i) for i in phrase], axis=0
        )
        starts = starts[has_phrase.any(axis=1)]
        scores = scores[has_phrase.any(axis=1)]
    # Anchors on either side of an edit yield nearby starts. Deduplicate, keeping the top score.
    cluster_ids = np.cumsum(np.diff(starts, prepend=0) > entry.slack)
    order = np.lexsort((-scores, cluster_ids))
    best = order[np.unique(cluster_ids[order], return_index=True)[1]]
    return starts[best], scores[best]
