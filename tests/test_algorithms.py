"""Test algorithms optimized for scale against brute force on adversarial inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from loglens.operators import counting, graphs, orders, patterns
from loglens.operators.counter_health import with_smoothed_level
from loglens.plans.journeys_sql import FREQUENT_VISIT_PATTERNS
from loglens.sources.datasets import SCHEMAS, read_requests
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
)


@pytest.mark.parametrize(("weight", "length"), [(0.2, 7000), (0.999, 300)])
def test_exponential_smoothing_propagates_level_across_blocks(spark, weight, length):
    rng = random.Random(1)
    series = {
        "noisy": [rng.randrange(1000) for _ in range(length)],
        "fading": [2**62] + [0] * (length // 3),
        "single": [4],
    }
    expected = []
    for key, counts in series.items():
        level = None
        for i, hits in enumerate(counts):
            prev_level = level
            level = (
                float(hits)
                if prev_level is None
                else weight * hits + (1 - weight) * prev_level
            )
            expected.append(("os", key, at(i * 7), hits, level, prev_level))
    counters_df = make_df(
        spark, [row[:4] for row in expected], SCHEMAS["stored_counters"]
    )
    smoothed_rows = collect_sorted_rows(with_smoothed_level(counters_df, weight))
    assert_same_rows(smoothed_rows, expected)
    assert [row[4] for row in smoothed_rows] == pytest.approx(
        [row[4] for row in sorted(expected)], rel=1e-9, abs=0
    )


@pytest.mark.parametrize("block_size", [3, 512])
def test_co_purchased_pairs_match_brute_force(spark, block_size):
    rng = random.Random(2)
    items = [str(item) for item in range(80)]
    sizes = [60, 45, 45] + [rng.randint(1, 4) for _ in range(60)]
    baskets = {
        str(user): sorted(rng.sample(items, size)) for user, size in enumerate(sizes)
    }
    buyer_counts = Counter(item for basket in baskets.values() for item in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(basket, 2)
    )
    purchase_rows = [
        (user, item) for user, basket in baskets.items() for item in basket
    ] * 2
    purchases_df = make_df(spark, purchase_rows, "user_id string, item_id string")
    assert_same_rows(
        orders.find_co_purchased_pairs(purchases_df, block_size).collect(),
        [
            (
                a,
                b,
                count,
                buyer_counts[a],
                buyer_counts[b],
                count * len(baskets) / (buyer_counts[a] * buyer_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(node, node + 1) for node in range(300, 400)],
        *[(999, leaf) for leaf in range(500, 700)],
        *[(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)],
        (5000, 5000),
    ]
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    components_df = graphs.connected_components(
        make_df(spark, edges * 2, "a int, b int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_long_chain_converges_to_one_component(spark):
    components_df = graphs.connected_components(
        spark.range(40_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 40_001)
    ]


def test_session_pruning_preserves_frequent_sequences(spark, awkward, thin_slices):
    sequences_df = patterns.frequent_sequences(
        read_requests(spark, awkward), long_session=3
    )
    assert assert_matches_sql(sequences_df, awkward, FREQUENT_VISIT_PATTERNS) > 0


def test_pruning_preserves_subsequences_and_bounds_length(spark):
    def get_subsequences(paths):
        def is_subsequence(pattern):
            remaining = iter(paths)
            return all(step in remaining for step in pattern)

        return {
            p
            for n in range(1, 5)
            for p in product("abcde", repeat=n)
            if is_subsequence(p)
        }

    rng = random.Random(4)
    visits = [
        rng.choices("abcde", [60, 20, 4, 1, 1], k=rng.randint(1, 90)) for _ in range(80)
    ]
    visits.append(["c"] + ["a", "b"] * 1000 + ["d"] + ["a"] * 1000 + ["c"])
    steps_df = make_df(
        spark,
        [
            (n, at(i // 3), i, path)
            for n, paths in enumerate(visits)
            for i, path in enumerate(paths)
        ],
        "visit int, event_time timestamp_ntz, request_id int, path string",
    )
    pruned_chunks_df = patterns.prune_redundant_steps(
        steps_df, ["visit", F.floor(F.col("request_id") / 25)]
    )
    pruned_rows = collect_sorted_rows(
        patterns.prune_redundant_steps(pruned_chunks_df, ["visit"])
    )
    for visit_id, visit in enumerate(visits):
        pruned_visit = [path for n, _, _, path in pruned_rows if n == visit_id]
        assert get_subsequences(pruned_visit) == get_subsequences(visit)
        assert len(pruned_visit) <= len(set(visit)) * (len(set(visit)) + 3)


@pytest.mark.parametrize(("window", "slide"), [(60, None), (100, 40), (3600, 60)])
def test_tumbling_and_sliding_window_counts_match_brute_force(spark, window, slide):
    rng = random.Random(5)
    logs = [(rng.randrange(600), rng.choice(["se", "", None])) for _ in range(200)]
    step = slide or window
    expected = Counter(
        (at(start), at(start + window), country)
        for second, country in logs
        for start in range(-3600, 600, step)
        if country is not None and start <= second < start + window
    )
    logs_df = make_df(
        spark, [(at(s), c) for s, c in logs], "event_time timestamp_ntz, country string"
    )
    counts_df = counting.windowed_counts(logs_df, ["country"], window, slide)
    assert collect_sorted_rows(counts_df) == sorted(
        (*group, hits) for group, hits in expected.items()
    )
