"""Whole-batch operations on texts, for use inside tasks.

Many short sequences are held as one flat array and their *bounds*: sequence ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive sequences of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, in one flat array."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all ``columns`` begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_lowercase_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII ``separators`` with A to Z in lower case, and each text's bounds."""
    data, bounds = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    membership = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(lowered.translate(membership), bool)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    lengths = np.flatnonzero(in_word & ~joined[1:]) + 1 - starts
    letters = np.frombuffer(lowered.translate(None, separators), np.uint8)
    return to_binary_array(letters, lengths_to_offsets(lengths)), np.searchsorted(
        starts, bounds
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Permute 64-bit values so that every bit depends on all others (SplitMix64's last step)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_bucket(hashes: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Which of ``count`` equal ranges each 64-bit hash lies in. Sorted hashes stay together."""
    return (((hashes >> 32) * np.asarray(count).astype(np.uint64)) >> 32).view(np.int64)
