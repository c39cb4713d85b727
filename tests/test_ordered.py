"""Compare sliced window operations with row-by-row reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loglens.functions.times import epoch
from loglens.operators import ordered, ranges
from loglens.operators.runs import as_spans, merge_runs, with_run_start
from loglens.session import configured
from tests.support import at, make_df, sort_rows, collect_sorted_rows

SCHEMA = "key string, time timestamp_ntz, id int, value int"
ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def events():
    """Return sorted rows with many ties and boundary-length gaps; two thirds share a hot key."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["", "a", "b"]
    return sorted(
        (rng.choice(keys), at(10 * rng.randrange(200)), event_id, rng.randrange(5))
        for event_id in range(400)
    )


def earlier(events, event):
    return [other for other in events if other[0] == event[0] and other < event]


@pytest.fixture(params=[0, 3, 1000], ids=["whole", "sliced", "cut_at_every_row"])
def any_slices(request, monkeypatch, thin_slices):
    monkeypatch.setattr(ordered, "CUTS_PER_PARTITION", request.param)


def test_previous_rows_and_running_sums_do_not_depend_on_slices(
    spark, events, any_slices
):
    events_df = make_df(spark, events, SCHEMA).repartition(3).replace("hot", None)
    lagged_df = ordered.with_previous_row(events_df, ["key"], ORDER, ["id"])
    assert dict(lagged_df.select("id", "previous.id").collect()) == {
        event[2]: preceding[-1][2] if (preceding := earlier(events, event)) else None
        for event in events
    }
    running_sum_df = ordered.with_running_aggregates(
        events_df, ["key"], ORDER, value=F.sum
    )
    assert dict(running_sum_df.select("id", "value").collect()) == {
        event[2]: event[3] + sum(other[3] for other in earlier(events, event))
        for event in events
    }
    assert lagged_df.count() == running_sum_df.count() == len(events)


def test_global_running_sum_accumulates_across_keys(spark, events, any_slices):
    events_df = make_df(spark, events, SCHEMA)
    running_sum_df = ordered.with_global_running_sum(
        events_df, F.col("key"), ORDER, F.col("value"), "total"
    )
    assert [row[-1] for row in collect_sorted_rows(running_sum_df)] == list(
        accumulate(event[3] for event in events)
    )


def test_asof_join_matches_latest_preceding_row_within_tolerance(
    spark, events, any_slices
):
    right_rows = [event for event in events if event[3] == 0]
    joined_df = ordered.asof_join(
        make_df(spark, events, SCHEMA),
        make_df(spark, right_rows, SCHEMA),
        ["key"],
        ORDER,
        60,
    )
    expected = {}
    for event in events:
        cutoff = event[1] - timedelta(minutes=1)
        candidates = [row for row in earlier(right_rows, event) if row[1] >= cutoff]
        expected[event[2]] = candidates[-1][2] if candidates else None
    assert dict(joined_df.select("id", "latest.id").collect()) == expected


@pytest.mark.parametrize("ends_included", [True, False])
def test_trailing_aggregates(spark, events, any_slices, ends_included):
    right_rows = [event for event in events if event[3] < 3]
    events_df = make_df(spark, events, SCHEMA)
    right_df = make_df(spark, right_rows, SCHEMA)
    result_df = ordered.with_trailing_sums(
        events_df, right_df, ["key"], ORDER, 60, ends_included, total=F.col("value")
    )
    expected = []
    for event in events:
        start, end = event[1] - timedelta(minutes=1), event[1]
        window_rows = [
            row for row in right_rows if row[0] == event[0] and start <= row[1] <= end
        ]
        window_rows = [
            row for row in window_rows if ends_included or start < row[1] < end
        ]
        earliest = min((row[1] for row in window_rows), default=None)
        expected.append((*event, sum(row[3] for row in window_rows), earliest))
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: ordered.with_previous_row(df, ["key"], ORDER, ["id"]),
        lambda df: ordered.with_position(df, ["key"], ORDER),
        lambda df: ordered.asof_join(df, df, ["key"], ORDER, 60),
        lambda df: ordered.with_trailing_sums(
            df, df, ["key"], ORDER, 60, rows_near=F.lit(1)
        ),
    ],
    ids=["previous", "position", "as_of", "trailing"],
)
def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(
    spark, operation
):
    skewed_df = spark.range(200_000).select(
        F.lit("hot").alias("key"), epoch().alias("time"), "id"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = operation(skewed_df).withColumn("task", F.spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows)
    assert rows_per_task.total() == 200_000
    assert max(rows_per_task.values()) < 200_000 / 3


def test_runs_split_only_above_max_gap_and_merge_incrementally(spark, events):
    expected_runs, expected_starts = [], {}
    for key, time, event_id, value in events:
        if (
            not expected_runs
            or expected_runs[-1][0] != key
            or time - expected_runs[-1][2] > timedelta(seconds=20)
        ):
            expected_runs.append([key, time, time, 0])
        expected_runs[-1][2:] = time, expected_runs[-1][3] + value
        expected_starts[event_id] = expected_runs[-1][1]

    def merge_spans(df):
        return merge_runs(df, ["key"], 20, value=F.sum)

    events_df = make_df(spark, events, SCHEMA)
    spans_df = as_spans(events_df, "time")
    partial_runs_df = merge_spans(spans_df.filter("id < 200")).union(
        merge_spans(spans_df.filter("id >= 200"))
    )
    assert (
        collect_sorted_rows(merge_spans(spans_df))
        == collect_sorted_rows(merge_spans(partial_runs_df))
        == [tuple(run) for run in expected_runs]
    )
    assigned_df = with_run_start(events_df, ["key"], "time", 20, value=F.sum)
    assert dict(assigned_df.select("id", "run_start").collect()) == expected_starts
    totals_df = assigned_df.select("key", "run_start", "value").distinct()
    assert collect_sorted_rows(totals_df) == [
        (key, start, total) for key, start, _, total in expected_runs
    ]


def test_explode_range_handles_long_empty_and_null_ranges(spark):
    bounds_df = make_df(
        spark, [(-3, 10_000), (5, 4), (None, 9)], "low bigint, high bigint"
    )
    exploded_df = ranges.explode_range(
        bounds_df, F.col("low"), F.col("high"), "n"
    ).select("n")
    assert collect_sorted_rows(exploded_df) == [(n,) for n in range(-3, 10_001)]
