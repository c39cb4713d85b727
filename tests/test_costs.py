"""Check job I/O volume and skew handling using Spark event log metrics."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens import maintenance
from loglens.functions.times import moment
from loglens.models.recommendations import recommend_new_items
from loglens.models.robots import build_host_features
from loglens.operators import joins, runs
from loglens.plans.catalog import all_jobs
from loglens.session import configured
from loglens.sources.counter_store import CounterStore
from loglens.sources.datasets import SCHEMAS, read_requests
from loglens.sources.tables import KeyedTable
from tests import awkward_data
from tests.event_log import logged_work
from tests.examples import line, make_message, order, make_request, search, view
from tests.support import make_arrow_table, at, make_df, collect_sorted_rows

JOBS = all_jobs()
FULL_DAY_OFFSETS = range(-43_200, 43_200, 4)

# Parquet skips data by page, so small test tables need small pages to mimic large tables.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}

# Lower the AQE skew thresholds so small inputs count as skewed, and disable auto-broadcast.
AGGRESSIVE_SPLIT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Limit task size so small test tables need multiple tasks, as large tables do.
SMALL_TASK_CONF = AGGRESSIVE_SPLIT_CONF | {"spark.loglens.valuesPerTask": "20000"}


def make_rows_at(dataset, seconds, first_id=0):
    row_factories = {
        "web_requests": lambda _, t: make_request(
            t, order() if t % 8 else view("1"), f"h{t // 8}"
        ),
        "log_messages": lambda n, t: make_message(n, t, line(host=f"h{t // 8}")),
        "counter_writes": lambda n, t: (n, "searches", f"k{t // 8}", at(t), 1, at(t)),
    }
    return [row_factories[dataset](*args) for args in enumerate(seconds, first_id)]


@pytest.mark.parametrize(
    ("name", "dataset", "most_read"),
    [
        ("consume_access_log", "log_messages", 20),
        ("stream_new_visitors", "log_messages", 20),
        ("stream_latest_counters", "counter_writes", 20),
        ("stream_checkout_views", "web_requests", 1500),
        ("stream_visitor_sessions", "web_requests", 2500),
    ],
)
def test_batch_with_late_and_current_rows_avoids_full_day_scan(
    spark, tmp_path, name, dataset, most_read
):
    data_dir = awkward_data.write_datasets(
        tmp_path / "data", {dataset: make_rows_at(dataset, FULL_DAY_OFFSETS)}
    )
    with configured(spark, SMALL_PAGE_OPTIONS):
        JOBS[name](spark, data_dir, f"{tmp_path}/output")
    batch = make_arrow_table(
        make_rows_at(dataset, [-40_001, 43_199], len(FULL_DAY_OFFSETS)),
        SCHEMAS[dataset],
    )
    pq.write_table(batch, f"{data_dir}/{dataset}.parquet/more.parquet")
    with logged_work(spark, tmp_path, streams_only=True) as stats:
        JOBS[name](spark, data_dir, f"{tmp_path}/output")
    assert 2 <= stats.rows_written <= 10
    assert stats.rows_read <= most_read


@pytest.mark.parametrize(
    ("name", "dataset"),
    [
        ("consume_by_event_time", "log_messages"),
        ("stream_dashboard_feed", "log_messages"),
        ("backfill_counters_from_files", "archive_lines"),
        ("keyword_attribution", "web_requests"),
    ],
)
def test_large_table_is_scanned_once(
    spark, recorded, thin_slices, tmp_path, name, dataset
):
    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "9999"}
    with configured(spark, full_metadata_conf), logged_work(spark, tmp_path) as stats:
        JOBS[name](spark, recorded).collect()
    assert (
        stats.rows_from(dataset)
        == pq.read_metadata(f"{recorded}/{dataset}.parquet").num_rows
    )


def test_with_run_start_uses_skew_join_for_hot_host(spark, tmp_path):
    requests_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS host",
        "make_timestamp_ntz(2024, 1, 1, 0, 0, id % 60) AS time",
        "md5(string(id)) AS url",
    )
    with configured(spark, AGGRESSIVE_SPLIT_CONF), logged_work(
        spark, tmp_path
    ) as stats:
        runs.with_run_start(requests_df, ["host"], "time", 1800).toArrow()
    assert stats.steps("skew=true")


def test_funnel_uses_skew_join_for_hot_host(spark, tmp_path):
    rows = [make_request(0, search("x"))] + [
        make_request(n / 30, view("1")) for n in range(20_000)
    ]
    data_dir = awkward_data.write_datasets(
        tmp_path / "data", {"web_requests": rows}, files=8
    )
    with configured(spark, AGGRESSIVE_SPLIT_CONF), logged_work(
        spark, tmp_path
    ) as stats:
        JOBS["search_to_checkout_funnel"](spark, data_dir).collect()
    assert stats.steps("skew=true")


def test_top_ranked_items_use_skew_join_when_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    purchases_df = spark.range(30_000).selectExpr("id AS user_id", "id % 5 AS item_id")
    item_scores_df = spark.range(5).selectExpr(
        "id AS item_id", "0L AS group", "id AS appeal"
    )
    groups_df = purchases_df.select("user_id", F.lit(0).cast("long").alias("group"))
    with configured(spark, AGGRESSIVE_SPLIT_CONF), logged_work(
        spark, tmp_path
    ) as stats:
        assert (
            recommend_new_items(purchases_df, groups_df, item_scores_df, 1)
            .toArrow()
            .num_rows
            == 30_000
        )
    assert stats.steps("skew=true")


def searches(spark, num_keys, hits, files):
    return spark.range(num_keys, numPartitions=files).selectExpr(
        "'searches' AS metric",
        "string(id) AS counter_key",
        "TIMESTAMP_NTZ '2024-01-01' AS stamped_at",
        f"{hits} AS hits",
    )


def test_single_file_day_is_sorted_across_multiple_tasks(spark, tmp_path):
    store = CounterStore(spark, f"{tmp_path}/counters")
    with configured(spark, SMALL_TASK_CONF):
        store.merge(searches(spark, 40_000, hits=1, files=8))
        with logged_work(spark, tmp_path) as stats:
            store.merge(searches(spark, 100, hits=2, files=1))
    assert dict(store.scan().groupBy("hits").count().collect()) == {1: 39_900, 2: 100}
    assert 0 < stats.most_rows_held <= 15_000


@pytest.mark.parametrize("change", ["merge", "expire"])
def test_single_file_rewrite_sorts_retained_rows_across_multiple_tasks(
    spark, tmp_path, change
):
    store = CounterStore(spark, f"{tmp_path}/counters")
    older_df = searches(spark, 100, hits=2, files=1)
    newer_df = searches(spark, 40_000, hits=1, files=1).withColumn(
        "stamped_at", moment(at(0))
    )
    store.merge(older_df.union(newer_df))
    assert len(store.scan().inputFiles()) == 1
    broadcast_conf = SMALL_TASK_CONF | {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    with configured(spark, broadcast_conf), logged_work(spark, tmp_path) as stats:
        if change == "merge":
            store.merge(older_df)
        else:
            store.expire(at(0))
    assert store.scan().count() == (40_100 if change == "merge" else 40_000)
    assert 0 < stats.most_rows_written <= 25_000


def test_host_features_keep_task_size_bounded(spark, tmp_path):
    rows = [make_request(10 * n, view("1"), f"h{n % 4}") for n in range(24_000)]
    data_dir = awkward_data.write_datasets(
        tmp_path / "data", {"web_requests": rows * 2}, files=8
    )
    with configured(spark, SMALL_TASK_CONF), logged_work(spark, tmp_path) as stats:
        features_df = build_host_features(read_requests(spark, data_dir))
        feature_rows = features_df.select(
            "requests", F.round(F.exp("pace"), 9), "views"
        ).collect()
    assert feature_rows == [(6000, 1.5, 1.0)] * 4
    assert 0 < stats.most_rows_held <= 2500


def test_compaction_shuffles_only_new_requests_once(spark, tmp_path):
    rows = [make_request(n, view(str(n)), f"h{n}") for n in range(20_000)]
    landing = KeyedTable(spark, f"{tmp_path}/landing", maintenance.LANDED_REQUESTS)
    archive = KeyedTable(spark, f"{tmp_path}/archive", maintenance.ARCHIVED_REQUESTS)
    for batch in (rows[1:] + rows[1:50], rows[:2] * 2):
        landing.append(make_df(spark, batch, SCHEMAS["web_requests"]))
        with configured(spark, SMALL_TASK_CONF), logged_work(spark, tmp_path) as stats:
            maintenance.compact_requests(
                landing, archive, at(43_200), file_bytes=200_000
            )
        assert stats.rows_shuffled <= len(batch) + 100
        sizes = [
            file.stat().st_size for file in tmp_path.glob("archive/utc_day=*/*.parquet")
        ]
        assert 100_000 <= sum(sizes) / len(sizes) and max(sizes) <= 300_000
    assert collect_sorted_rows(archive.read()) == sorted(rows)
