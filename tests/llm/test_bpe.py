"""Test BPE against the tokenizers library and verify encode/decode round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loglens.llm import bpe
from loglens.llm.arrays import flatten_bytes
from loglens.llm.columns import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    *" \t\n\r\x85\xa0\x1c\u180e\u3000'''strevmld01½é中😀.,<|>\0",
    *[
        "  ",
        "'s",
        "'re",
        "'ll",
        "'S",
        "the",
        "ing",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(bpe.DEFAULT_VOCABULARY))


def assert_matches_reference_tokenizer(spark, tokenizer, texts):
    result = bpe.round_trip(documents(spark, texts)).orderBy("doc_id").toArrow()
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for text, token_ids, encoding in zip(
        texts, result["token_ids"].to_pylist(), expected, strict=True
    ):
        assert token_ids == encoding.ids, repr(text)
    assert result["decoded"].to_pylist() == [text or "" for text in texts]


def test_random_fragment_combinations_match_reference(spark, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(8000)
    ]
    assert_matches_reference_tokenizer(spark, library, EDGE_CASE_TEXTS + texts)


def test_code_point_classification_matches_reference(spark, library):
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[offset::50])
        for offset in range(50)
    ]
    assert_matches_reference_tokenizer(spark, library, texts)


def test_long_fragments_and_texts_match_reference(spark, library):
    long_word = generate_text(8000, letters="aeinst").replace(" ", "")
    runs = [character * length for character in "a -0" for length in (47, 48, 49, 5001)]
    assert_matches_reference_tokenizer(
        spark, library, [long_word, generate_text(200_000), *runs]
    )


def test_splits_word_at_byte_pair_absent_from_vocabulary():
    vocabulary = bpe.load_vocabulary(get_tokenizer_path(bpe.DEFAULT_VOCABULARY))
    assert not any(b"qz" in token for token in vocabulary.spellings.to_pylist())
    assert list(
        bpe.find_split_points(vocabulary, *flatten_bytes(pa.array(["iraqzone"])))
    ) == [0, 4, 8]


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(6)] for _ in range(500)
    ]
    rows = enumerate([*id_sequences, [50256], None, [None, -1, 64]])
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    )
    expected = library.decode_batch(
        [*id_sequences, [50256], [], [64]], skip_special_tokens=False
    )
    assert column(decoded_df, "decoded") == expected


def test_edge_case_rows_round_trip(spark):
    rows = bpe.decode(bpe.encode(make_edge_case_documents(spark))).collect()
    assert [row.decoded for row in rows] == [
        row[1] or "" for row in make_edge_case_rows()
    ]


def test_replaces_invalid_utf8(spark):
    # These synthetic bytes are deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert bpe.decode(bpe.encode(docs_df)).first().decoded == "a\ufffdb"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
