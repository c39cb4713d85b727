"""Shingle sets and parity sketches for candidate generation and filtering in the Jaccard join.

Each shingle in a set flips the bit indexed by its hash. Shingles common to two sets cancel out, so
the Hamming distance between two sketches is at most the size of the sets' symmetric difference. If
that is at most ``k`` and the bits are split into segments, at most ``k`` segments differ, and by
the pigeonhole principle at least one of any ``k + 1`` segments matches.

For the join, a sketch has one bit per possible hash, and each segment is stored as a *signature*:
the XOR of the positions of its set bits. Unrelated sets therefore share no signatures, regardless
of the number of sets. For candidate filtering, the sketch is XOR-folded to a few bits per shingle.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loglens.llm.arrays import (
    lengths_to_offsets,
    hash_words,
    split_lowercase_words,
    parent_indices,
    hash_bucket,
    concat_ranges,
    find_run_starts,
    mix64,
)

_BAND_GROWTH = 1.5
_SEGMENTS_PER_DIFFERENCE = 1.6
_EXTRA_SEGMENTS = 32
_FOLDED_BITS_PER_SHINGLE = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Signatures(NamedTuple):
    """Signatures for a batch of sets, one band per set, and how many each set can safely drop."""

    owners: np.ndarray
    keys: np.ndarray
    spare: np.ndarray


class ShingleSets:
    """The distinct ``width``-word shingles of each text, stored as sorted 64-bit hashes."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words, offsets = split_lowercase_words(texts)
        # Zero-pad each text so that one shorter than the shingle width still yields one shingle.
        padded = np.insert(hash_words(words), np.repeat(offsets[1:], width), 0)
        windows = np.zeros(max(len(padded) - width, 0), np.uint64)
        for step in range(width):
            windows = windows * _ODD_MULTIPLIER + padded[step : step + len(windows)]
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        hashes = mix64(
            windows[concat_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct = find_run_starts(parent_indices(offsets), hashes)
        self.hashes = hashes[distinct]
        self.bounds = np.searchsorted(distinct, offsets)
        self.sizes = np.diff(self.bounds)

    def signatures(self, threshold_pct: int, probe_lower_band: bool) -> Signatures:
        """Compute each set's signatures in its own size band, or one lower if ``probe_lower_band``.

        Similar sets are joined in the smaller set's band, so a set probes the lower band only if
        it is small enough to meet the similarity threshold with a set in that band.
        """
        limits = _band_limits(threshold_pct)
        distance_pct = 100 - threshold_pct
        bands = np.searchsorted(limits, self.sizes) - probe_lower_band
        if probe_lower_band:
            is_eligible = (bands >= 0) & (
                threshold_pct * self.sizes <= 100 * limits[bands]
            )
            max_diffs = (
                distance_pct * (self.sizes + limits[bands]) // (100 + threshold_pct)
            )
        else:
            is_eligible = self.sizes > 0
            max_diffs = distance_pct * self.sizes // threshold_pct
        num_segments = (
            limits[bands] * _SEGMENTS_PER_DIFFERENCE * distance_pct // threshold_pct
            + _EXTRA_SEGMENTS
        )

        sizes = self.sizes * is_eligible
        hashes = self.hashes[np.repeat(is_eligible, self.sizes)]
        set_ids = parent_indices(lengths_to_offsets(sizes))
        starts = find_run_starts(
            set_ids,
            hash_bucket(hashes, np.repeat(num_segments.astype(np.uint64), sizes)),
        )
        set_ids = set_ids[starts]
        parities = np.bitwise_xor.reduceat(hashes, starts)
        # A set needs an empty-segment signature only if all its other segments could differ in a match.
        num_nonempty = np.bincount(set_ids, minlength=len(sizes))
        sparse_ids = np.flatnonzero(is_eligible & (num_nonempty <= max_diffs))
        set_ids = np.append(set_ids, sparse_ids)
        parities = np.append(parities, np.zeros(len(sparse_ids), np.uint64))
        keys = mix64(parities + bands[set_ids].astype(np.uint64))
        return Signatures(set_ids, keys, np.maximum(num_nonempty - max_diffs - 1, 0))

    def folded(self) -> np.ndarray:
        """Return equal-length XOR-folded sketches, as one row of 64-bit words per set."""
        num_words = int(self.sizes.mean() * _FOLDED_BITS_PER_SHINGLE) // 64 + 1
        word_indices = parent_indices(self.bounds) * num_words + hash_bucket(
            self.hashes, num_words
        )
        starts = find_run_starts(word_indices)
        sketches = np.zeros(len(self.sizes) * num_words, np.uint64)
        bits = np.uint64(1) << (self.hashes & 63)
        sketches[word_indices[starts]] = np.bitwise_xor.reduceat(bits, starts)
        return sketches.reshape(-1, num_words)

    def difference(self, left_index: int, right_index: int) -> int:
        """Return the exact size of the symmetric difference of two sets."""
        sets = [
            self.hashes[self.bounds[i] : self.bounds[i + 1]]
            for i in (left_index, right_index)
        ]
        return sum(map(len, sets)) - 2 * len(np.intersect1d(*sets, assume_unique=True))


def _band_limits(threshold_pct: int) -> np.ndarray:
    """Return the maximum set size of each band. Similar sets are at most one band apart."""
    limits = [8]
    while limits[-1] < 1 << 31:
        limits.append(math.ceil(limits[-1] * max(_BAND_GROWTH, 100 / threshold_pct)))
    return np.array(limits)
