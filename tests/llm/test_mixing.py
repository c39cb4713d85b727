"""Test source targets against hand-computed values, and sampled word counts against the targets."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from loglens.llm.mixing import replicate_rows, plan_mix, compute_source_targets
from loglens.session import configured
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import make_df, collect_sorted_rows

SOURCE_SIZES_SCHEMA = "source string, source_size bigint"


def test_redistributes_excess_from_capped_sources(spark):
    # In code point order, Z, a, b, é and null get weights 5, 2, 1, 5 and 2. Z is capped
    # immediately, and é is capped once Z's excess is redistributed.
    sizes_df = make_df(
        spark,
        [(None, 400), ("é", 120), ("b", 270), ("a", 200), ("Z", 10)],
        SOURCE_SIZES_SCHEMA,
    )
    targets = {
        row.source: row.target
        for row in compute_source_targets(sizes_df, (5, 2, 1), 1, 3).collect()
    }
    assert targets == pytest.approx({"Z": 30, "é": 360, "a": 244, "b": 122, None: 244})


def test_named_weights_exclude_unlisted_sources(spark):
    sizes_df = make_df(spark, [(None, 10), ("a", 20), ("b", 970)], SOURCE_SIZES_SCHEMA)
    targets_df = compute_source_targets(sizes_df, {"a": 1, None: 3}, 1, 2)
    assert collect_sorted_rows(targets_df) == [
        (None, 10, 20),
        ("a", 20, 40),
        ("b", 970, 0),
    ]


def test_sampled_sizes_are_within_one_document_of_targets(spark):
    rng = random.Random(0)
    sources = rng.choices(["a", "b", "c", None], [1, 8, 20, 5], k=3000)
    texts = ["w " * int(rng.expovariate(0.02)) for _ in sources]
    rows = [(n, texts[n], "en", name, 0) for n, name in enumerate(sources)]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    plan_df = plan_mix(docs_df, (5, 2, 1))
    plan_rows = plan_df.collect()
    for source in set(sources):
        source_rows = [row for row in plan_rows if row.source == source]
        rate = source_rows[0].target / sum(row.size for row in source_rows)
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row.size for row in source_rows
        )

    output_counts = Counter(row.doc_id for row in replicate_rows(plan_df).collect())
    assert output_counts == Counter({row.doc_id: row.copies for row in plan_rows})
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(plan_mix(docs_df.repartition(5), (5, 2, 1)).collect()) == sorted(
            plan_rows
        )
    assert sorted(plan_mix(docs_df, (5, 2, 1), seed=1).collect()) != sorted(plan_rows)


def test_handles_edge_case_rows(spark):
    rows = plan_mix(make_edge_case_documents(spark), (1,)).collect()
    assert sorted(row.size for row in rows) == sorted(
        len(split_words(row[1])) for row in make_edge_case_rows()
    )
    assert {(row.target, row.copies) for row in rows if not row.source} == {(120, 3)}


def test_source_without_words_gets_zero_copies(spark):
    docs_df = make_df(spark, [(1, None, None, "a", None)], DOCUMENTS_SCHEMA)
    assert collect_sorted_rows(
        plan_mix(docs_df, {"a": 1}).select("target", "copies")
    ) == [(0, 0)]
