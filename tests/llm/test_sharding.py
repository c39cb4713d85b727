"""Test shard assignment against a greedy reference that schedules one group at a time."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from loglens.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from loglens.session import configured
from tests.llm.support import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_sorted_rows


def compute_shard_loads(sizes, loads):
    loads = list(loads)
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_valid_shard_assignment(rows, n_shards, group_col="text"):
    group_sizes, loads = Counter(), [0] * n_shards
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        group_sizes[row[group_col]] += row.size
        loads[row.shard] += row.size
    assert loads == compute_shard_loads(group_sizes.values(), [0] * n_shards)
    assert len({(row[group_col], row.shard) for row in rows}) == len(group_sizes)
    for shard in range(n_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


@given(
    st.lists(st.integers(0, 200), min_size=1, max_size=6),
    st.integers(1, 30),
    st.integers(1, 80),
)
def test_batch_assignment_matches_sequential_assignment(loads, size, count):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    quotas = assign_to_least_loaded(heap, size, count)
    expected = compute_shard_loads([size] * count, loads)
    assert [load + size * quotas[shard] for shard, load in enumerate(loads)] == expected
    assert {shard: load for load, shard in heap} == dict(enumerate(expected))


def test_shard_loads_match_reference_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        f"{rng.randrange(2000)}{'é' * int(rng.expovariate(0.1))}" for _ in range(2000)
    ]
    docs = documents(spark, texts + ["hot"] * 1000)
    sharded_df = assign_shards(docs, 7)
    assert_valid_shard_assignment(sharded_df.collect(), 7)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            assign_shards(docs.repartition(5), 7)
        ) == collect_sorted_rows(sharded_df)


def test_handles_edge_case_rows(spark):
    for group_col in ("text", "source"):
        rows = assign_shards(
            make_edge_case_documents(spark), 16, group=group_col
        ).collect()
        assert len(rows) == len(make_edge_case_rows())
        assert_valid_shard_assignment(rows, 16, group_col)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, map(str, range(100, 300))), 2), f"{tmp_path}/out"
    )
    for shard in range(2):
        shard_table = pq.read_table(f"{tmp_path}/out/shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(100))
