"""Byte-level BPE encoding and decoding that splits texts at guaranteed token boundaries.

Two bytes that are never adjacent in any token cannot be merged, so a text can be split between
them without changing its tokens. Combined with the pre-tokenizer's splits, this produces short
fragments, most of them duplicates. Each distinct fragment in a batch is encoded once,
independently, and the results are concatenated for each text. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from loglens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from loglens.llm.columns import (
    get_tokenizer_path,
    limit_arrow_batch_size,
    sanitize_text,
    with_struct_fields,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Character classes that the byte-level pre-tokenizer splits between, and the contraction suffixes
# that it keeps attached to an apostrophe.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Maximum fragment length in bytes for vectorized merging in a matrix. Longer fragments use a heap.
_MATRIX_WIDTH = 48


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables, shipped to every task. Their size is independent of the corpus."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray
    joinable: np.ndarray
    special_ids: dict[bytes, int]
    character_kinds: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair has no merge rule."""
        indices = self.merge_pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(indices < 0, len(self.merge_results), indices)


def encode(
    docs: DataFrame,
    path: str | None = None,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Encode each text into token ids, adding or replacing ``output_col``.

    ``path`` is a tokenizer file on the submitting machine. The ids match the tokenizers library
    without added special tokens, truncation or padding; special tokens that appear literally in
    the text map to their ids. Null and empty texts produce no tokens. Each row is encoded in full
    and independently, regardless of length, other columns or duplicates. Empty input returns an
    empty DataFrame.
    """
    vocabulary = load_vocabulary(path or get_tokenizer_path(DEFAULT_VOCABULARY))
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return _encode(vocabulary, texts)

    return docs.withColumn(output_col, encode_texts(sanitize_text(text_col)))


def decode(
    df: DataFrame,
    path: str | None = None,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into text, adding or replacing ``output_col``.

    Special tokens are included in the output. Null lists, null ids and unknown ids decode to empty
    strings, and invalid UTF-8 bytes become replacement characters.
    """
    token_bytes = load_vocabulary(
        path or get_tokenizer_path(DEFAULT_VOCABULARY)
    ).spellings
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode(token_bytes, id_lists)

    return df.withColumn(
        output_col, decode_ids(F.coalesce(ids_col, F.array().cast("array<int>")))
    )


def round_trip(
    docs: DataFrame, path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    vocabulary = load_vocabulary(path or get_tokenizer_path(DEFAULT_VOCABULARY))
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(vocabulary, texts)
        decoded = _decode(vocabulary.spellings, ids)
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return with_struct_fields(docs, encode_and_decode(sanitize_text(text_col)))


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if not _is_plain_byte_bpe(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = tokenizer["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    merges = tokenizer["model"]["merges"]
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in token_to_id.items()
    }
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [a << 8 | b for token in id_to_bytes.values() for a, b in pairwise(token)]
    ] = True
    special_ids = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
    # The last entry is an empty sentinel used for out-of-vocabulary ids.
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
    ]
    return Vocabulary(
        spellings=pa.array(token_bytes, pa.large_binary()),
        byte_ids=np.array([token_to_id[character] for character in alphabet]),
        merge_pairs=pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        ),
        merge_results=np.array([token_to_id[left + right] for left, right in merges]),
        joinable=joinable,
        special_ids=special_ids,
        character_kinds=_classify_code_points(),
    )


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), tokenizer["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[name] for token in tokenizer["added_tokens"] for name in token_options
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onward."""
    fallback_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _classify_code_points() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for plane in np.arange(0x110000, dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        for char_class, exclude_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                characters
            )
            char_classes[_code_points(members)] = char_class
    return char_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    split_points = find_split_points(vocabulary, data, offsets)
    fragments = to_binary_array(data, split_points).dictionary_encode()
    ids, id_offsets = _encode_fragments(vocabulary, fragments.dictionary)
    indices = fragments.indices.to_numpy()
    lengths = np.diff(id_offsets)[indices]
    text_offsets = lengths_to_offsets(lengths)[np.searchsorted(split_points, offsets)]
    return pa.ListArray.from_arrays(
        text_offsets, ids[concat_ranges(id_offsets[indices], lengths)]
    )


def find_split_points(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the byte offsets in ``data`` that no token can span."""
    special_spans = _find_special_token_spans(vocabulary, data.tobytes(), offsets)
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = ~vocabulary.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_split[
        _find_pre_tokenizer_splits(vocabulary, data, np.append(offsets, special_spans))
    ] = True
    for start, end in special_spans:
        is_split[start + 1 : end] = False
    return np.flatnonzero(is_split)


def _find_special_token_spans(
    vocabulary: Vocabulary, data: bytes, offsets: np.ndarray
) -> np.ndarray:
    spans = []
    if found_tokens := [token for token in vocabulary.special_ids if token in data]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(found_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_pre_tokenizer_splits(
    vocabulary: Vocabulary, data: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Find splits between words, numbers, punctuation and whitespace, and at text ``boundaries``."""
    code_points = _code_points(data.tobytes().decode())
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, boundaries)] = True
    char_classes = vocabulary.character_kinds[code_points]

    is_split = is_boundary.copy()
    is_split[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last whitespace character before other text; a space then prefixes that text.
    is_split[:-2] |= (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return char_offsets[is_split]


def _encode_fragments(
    vocabulary: Vocabulary, fragments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the fragments, returning a flat array of token ids and per-fragment offsets."""
    data, offsets = flatten_bytes(fragments)
    symbols = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    # Each fragment's ids are written starting at its byte offset; unused positions remain -1.
    ids = np.full(len(data), -1, np.int32)
    for token, token_id in vocabulary.special_ids.items():
        if (index := fragments.index(token).as_py()) >= 0:
            ids[starts[index]], lengths[index] = token_id, 0
    for index in np.flatnonzero(lengths > _MATRIX_WIDTH):
        merged = _merge_long_fragment(
            vocabulary, symbols[offsets[index] : offsets[index + 1]].tolist()
        )
        ids[starts[index] : starts[index] + len(merged)] = merged

    # Each merge shortens a row by one, so it is batched with the fragments of the next width down.
    rows = np.empty((0, _MATRIX_WIDTH), np.int64)
    row_starts = starts[:0]
    for width in range(_MATRIX_WIDTH, 0, -1):
        columns = np.arange(width)
        new_starts = starts[lengths == width]
        rows = np.vstack([rows, symbols[new_starts[:, None] + columns]])
        row_starts = np.append(row_starts, new_starts)
        ranks = np.full(rows.shape, len(vocabulary.merge_results))
        ranks[:, :-1] = vocabulary.ranks(rows[:, :-1], rows[:, 1:])
        done = ranks.min(axis=1) == len(vocabulary.merge_results)
        ids[row_starts[done, None] + columns] = rows[done]
        rows = rows[~done]
        row_starts = row_starts[~done]
        ranks = ranks[~done]
        best_merge = np.arange(len(rows)), ranks.argmin(axis=1)
        rows[best_merge] = vocabulary.merge_results[ranks[best_merge]]
        rows = rows[columns != best_merge[1][:, None] + 1].reshape(len(rows), width - 1)
    return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]


def _merge_long_fragment(vocabulary: Vocabulary, symbols: list[int]) -> list[int]:
    """Apply the lowest-rank merge (leftmost on ties) until none remain, in O(n log n) time."""
    size = len(symbols)
    merge_pairs = vocabulary.merge_pairs
    heap = []
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))

    def push_candidate(left: int) -> None:
        if left >= 0 and next_index[left] < size:
            pair = symbols[left] << 32 | symbols[next_index[left]]
            if pair in merge_pairs:
                heapq.heappush(heap, (merge_pairs.get_loc(pair), left, pair))

    for left in range(size):
        push_candidate(left)
    while heap:
        rank, left, pair = heapq.heappop(heap)
        right = next_index[left]
        if right < size and symbols[left] << 32 | symbols[right] == pair:
            symbols[left], symbols[right] = int(vocabulary.merge_results[rank]), -1
            next_index[left] = next_index[right]
            prev_index[next_index[right]] = left
            push_candidate(prev_index[left])
            push_candidate(left)
    return [symbol for symbol in symbols if symbol >= 0]


def _decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
    data, offsets = flatten_bytes(
        token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    texts = to_binary_array(
        data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
