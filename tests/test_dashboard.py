"""Test the streaming dashboard with a controlled clock."""

from __future__ import annotations

import pytest

from loglens import serving
from loglens.sources.counter_store import CounterStore
from loglens.sources.datasets import SCHEMAS
from loglens.sources.tables import KeyedTable
from loglens.streaming.dashboard import start_dashboard
from loglens.streaming.replay import ReplaySource
from loglens.streaming.runtime import AVAILABLE_NOW, await_streams
from loglens.streaming.tallies import OPEN_COUNTS
from tests.examples import make_message
from tests.support import at, make_df, collect_sorted_rows


@pytest.fixture
def inbox(spark, tmp_path):
    return ReplaySource(spark, f"{tmp_path}/inbox", messages(spark).schema)


@pytest.fixture
def store(spark, tmp_path):
    return CounterStore(spark, f"{tmp_path}/counters", period="minute")


def messages(spark, *seconds):
    return make_df(
        spark,
        [make_message(second, second) for second in seconds],
        SCHEMAS["log_messages"],
    )


def start(source, store, output_dir, trigger=AVAILABLE_NOW, **options):
    stream_args = f"{output_dir}/state", trigger
    return start_dashboard(
        source.stream(), [], store, str(output_dir), *stream_args, **options
    )


def test_replay_evicts_expired_counters(spark, inbox, store, tmp_path):
    for batch_seconds in [(10, 70, 75), (400,), (410,)]:
        inbox.deliver(messages(spark, *batch_seconds))
        await_streams(start(inbox, store, tmp_path, lifetime=180, replay=True))
    assert collect_sorted_rows(spark.table(f"{store.namespace}.orders")) == [
        (0, at(420), 2)
    ]
    open_counts = KeyedTable(spark, f"{tmp_path}/state/open_counts", OPEN_COUNTS)
    assert open_counts.read().count() == store.scan().count() == 5
    feeds_df = serving.read_feeds(spark, f"{tmp_path}/feeds")
    assert ("order_data", "0", at(420), 2) in collect_sorted_rows(feeds_df)


def test_future_dated_message_is_quarantined_without_blocking_stream(
    spark, inbox, store, tmp_path
):
    inbox.deliver(
        make_df(spark, [make_message(0, 0, "made-up junk")], SCHEMAS["log_messages"])
    )
    for batch_seconds in [(1, 86_400), (2, 3, 4), (5, -7200)]:
        inbox.deliver(messages(spark, *batch_seconds))
        await_streams(start(inbox, store, tmp_path, clock=lambda: at(61)))
    assert ("order_data", "0", at(60), 5) in collect_sorted_rows(
        serving.read_feeds(spark, f"{tmp_path}/feeds")
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/uncounted").select(
        "msg_offset", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (-7200, "expired"),
        (0, "no_match"),
        (86_400, "ahead_of_clock"),
    ]


def test_idle_dashboard_shows_zero_when_stale_and_clears_after_expiry(
    spark, inbox, store, tmp_path
):
    clock_times = iter([at(61), at(121), at(3660)])
    snapshots = []

    def clock():
        # Called at the start of each micro-batch, after the previous batch has completed.
        if (tmp_path / "panels").exists():
            reader = spark.read.schema("metric string, hits bigint")
            panels_df = reader.json(f"{tmp_path}/panels").select("metric", "hits")
            feeds_df = serving.read_feeds(spark, f"{tmp_path}/feeds")
            snapshots.append(
                (dict(panels_df.collect()), feeds_df.count(), store.scan().count())
            )
        return next(clock_times, at(3660))

    inbox.deliver(messages(spark, 1, 2))
    query = start(inbox, store, tmp_path, "0 seconds", clock=clock)
    try:
        while len(snapshots) < 3:
            query.awaitTermination(1)
    finally:
        query.stop()
    fresh_counts = dict.fromkeys(
        ["requests", "orders", "countries", "os", "browsers"], 2
    )
    assert snapshots[:3] == [(fresh_counts, 5, 5), ({"requests": 0}, 5, 5), ({}, 0, 0)]
