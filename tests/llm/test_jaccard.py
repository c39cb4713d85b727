"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm.jaccard import JaccardJoin
from loglens.llm.parity_sketch import ShingleSets
from loglens.operators import joins
from loglens.session import configured
from tests.event_log import logged_work
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    label_connected_components,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def get_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def cluster_brute_force(texts, threshold_pct=80, width=5):
    shingles = [get_shingles(text, width) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return list(zip(ids, map(len, shingles), label_connected_components(ids, edges)))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def corpus():
    """Build near-threshold pairs of many sizes, a transitive chain, duplicates and boilerplate."""
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for length in range(1, 200, 3):
        text = generate_text(length, length)
        truncated = " ".join(text.split()[: round(length * rng.uniform(0.76, 0.88))])
        texts += [text, truncated, apply_random_edits(text, length // 45, rng).upper()]
    chain_words = generate_text(400, 1000).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        apply_random_edits(
            generate_text(120, 1001), rng.choice([0, 1, 1, 2, 3, 4]), rng
        )
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(80, 1002)} {generate_text(rng.randint(5, 40), 2000 + n)}"
        for n in range(100)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(chunk_bytes=20_000, block_bytes=40_000, fan_out=3),
        JaccardJoin(percent=50, width=2),
    ],
    ids=["default", "in_many_tiles", "loose"],
)
def test_clusters_match_brute_force(spark, join):
    texts = corpus()
    expected = cluster_brute_force(texts, join.percent, join.width)
    assert collect_sorted_rows(join.classes(documents(spark, texts))) == expected


def test_threshold_is_inclusive(spark):
    at_threshold = generate_text(14, 1).split()
    below_threshold = generate_text(104, 2).split()
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:12],
            below_threshold,
            below_threshold[:83],
        )
    ]
    assert column(JaccardJoin().classes(documents(spark, texts)), "component_id") == [
        0,
        0,
        2,
        3,
    ]


def test_handles_edge_case_rows(spark):
    rows = collect_sorted_rows(JaccardJoin().classes(make_edge_case_documents(spark)))
    assert rows[:5] == [
        (None, 0, None),
        (None, 36, 9),
        (0, 0, 0),
        (0, 36, 0),
        (1, 0, 1),
    ]
    assert rows[-5:] == [
        (8, 29_996, 8),
        (9, 36, 9),
        (10, 36, 9),
        (11, 36, 11),
        (11, 36, 11),
    ]


def test_unrelated_texts_are_not_shuffled_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    # Use very long words so the raw text is much larger than any data derived from it.
    rng = random.Random(0)
    texts = [" ".join(rng.randbytes(500).hex() for _ in range(20)) for _ in range(400)]
    texts += [texts[0]] * 200
    documents(spark, texts).write.parquet(path := f"{tmp_path}/documents")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_broadcast_conf), logged_work(spark, tmp_path) as stats:
        deduplicated_df = JaccardJoin().keep_one(spark.read.parquet(path))
        assert column(deduplicated_df, "text") == texts[:400]
    assert stats.bytes_shuffled < sum(map(len, texts)) / 2


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 300), st.floats(0, 1), st.integers(5, 100))
def test_similar_sets_meet_minimum_signature_overlap(
    seed, num_shared, left_fraction, threshold_pct
):
    num_differing = num_shared * (100 - threshold_pct) // threshold_pct
    words = [f"{seed}w{i}" for i in range(num_shared + num_differing)]
    num_left_only = round(num_differing * left_fraction)
    shingle_sets = ShingleSets(
        pa.array(
            [
                " ".join(words[: num_left_only + num_shared]),
                " ".join(words[num_left_only:]),
            ]
        ),
        1,
    )
    left_sketch, right_sketch = shingle_sets.folded()
    assert (
        np.bitwise_count(left_sketch ^ right_sketch).sum()
        <= shingle_sets.difference(0, 1)
        == num_differing
    )

    bands = [
        shingle_sets.signatures(threshold_pct, is_probe) for is_probe in (False, True)
    ]
    assert any(
        len(np.intersect1d(a.keys[a.owners == 0], b.keys[b.owners == 1]))
        > max(a.spare[0], b.spare[1])
        for a in bands
        for b in bands
    )
