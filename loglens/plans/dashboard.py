"""Dashboard queries over the stored counters.

Jobs that take ``as_of`` return a snapshot at that time, which defaults to one second after the
latest counter timestamp. The others return results for every poll.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import metrics, serving
from loglens.functions.times import moment
from loglens.metrics import Metric
from loglens.operators import panels, snapshots
from loglens.session import new_work_dir
from loglens.sources.datasets import read_counters, read_table


def _read_counters_with_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> tuple[DataFrame, datetime | None]:
    counters = read_counters(spark, data_dir)
    return counters, as_of or snapshots.default_as_of(counters)


def _latest_counts(
    spark: SparkSession, data_dir: str, as_of: datetime | None, metric: Metric
) -> DataFrame:
    latest = snapshots.filter_by_metric(
        panels.feeds(*_read_counters_with_as_of(spark, data_dir, as_of)), metric
    )
    return panels.with_typed_key(latest, metric).select(
        metric.key_column, "stamped_at", "hits"
    )


def _stacked_panel(
    counters: DataFrame, metric: Metric, keys: tuple[str, ...]
) -> DataFrame:
    chart = panels.with_typed_key(panels.stacked_chart(counters, metric, keys), metric)
    return chart.select("as_of", metric.key_column, "hits", "stack_top", "stack_total")


def _pie_panel(
    spark: SparkSession, data_dir: str, as_of: datetime | None, metric: Metric
) -> DataFrame:
    counters, as_of = _read_counters_with_as_of(spark, data_dir, as_of)
    chart = panels.with_typed_key(panels.pie_chart(counters, metric, as_of), metric)
    return chart.select("as_of", metric.key_column, "hits", "pct")


def serve_dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the latest unexpired count per key to six JSON feeds and return their rows."""
    counters, as_of = _read_counters_with_as_of(spark, data_dir, as_of)
    target_dir = output_dir or new_work_dir(spark, "feeds")
    serving.write_feeds(counters, as_of, target_dir)
    feeds = serving.read_feeds(spark, target_dir).withColumn("as_of", moment(as_of))
    return feeds.select("feed", "counter_key", "as_of", "stamped_at", "hits")


def latest_requests(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest unexpired count for each response code."""
    return _latest_counts(spark, data_dir, as_of, metrics.REQUESTS)


def latest_searches(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest unexpired count for each search keyword."""
    return _latest_counts(spark, data_dir, as_of, metrics.SEARCHES)


def latest_orders(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, count: int = 1
) -> DataFrame:
    """Return the latest ``count`` unexpired order counts (one by default)."""
    latest = panels.latest_order_counts(
        *_read_counters_with_as_of(spark, data_dir, as_of), count
    )
    return panels.with_typed_key(latest, metrics.ORDERS).select(
        "id", "stamped_at", "hits"
    )


def latest_countries(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest unexpired count for each country."""
    return _latest_counts(spark, data_dir, as_of, metrics.COUNTRIES)


def latest_os(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest unexpired count for each operating system family."""
    return _latest_counts(spark, data_dir, as_of, metrics.OS)


def latest_browsers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest unexpired count for each browser family."""
    return _latest_counts(spark, data_dir, as_of, metrics.BROWSERS)


def requests_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked counts for the four charted response codes at every poll."""
    return _stacked_panel(
        read_counters(spark, data_dir), metrics.REQUESTS, metrics.CHARTED_CODES
    )


def searches_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked counts for the eight charted keywords at every poll."""
    return _stacked_panel(
        read_counters(spark, data_dir), metrics.SEARCHES, metrics.CHARTED_KEYWORDS
    )


def orders_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count at every poll where it is fresh."""
    return panels.orders_line_chart(read_counters(spark, data_dir)).select(
        "as_of", "stamped_at", "hits"
    )


def countries_panel(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the fresh request count for each country on the map."""
    counters, as_of = _read_counters_with_as_of(spark, data_dir, as_of)
    bubbles = panels.map_bubbles(
        counters, read_table(spark, data_dir, "map_regions"), as_of
    )
    return bubbles.select("as_of", "country_code", "map_label", "hits")


def world_map_layer(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return every map region with its latest counter and status: fresh, stale or none."""
    counters, as_of = _read_counters_with_as_of(spark, data_dir, as_of)
    layer = panels.map_base_layer(
        counters, read_table(spark, data_dir, "map_regions"), as_of
    )
    return layer.select(
        "country_code", "map_label", "area_name", "stamped_at", "hits", "status"
    )


def os_panel(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each operating system's share of requests, using only fresh counters."""
    return _pie_panel(spark, data_dir, as_of, metrics.OS)


def browsers_panel(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each browser's share of requests, using only fresh counters."""
    return _pie_panel(spark, data_dir, as_of, metrics.BROWSERS)


def poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every poll for the series on the watch list, stacked by metric."""
    watch_list = read_table(spark, data_dir, "watch_list")
    history = panels.stacked_history(
        snapshots.match_series(read_counters(spark, data_dir), watch_list)
    )
    value_columns = ["stamped_at", "hits", "stack_top", "stack_total"]
    return history.select("as_of", "series_id", "metric", "counter_key", *value_columns)


def share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fresh counter's share of its metric's total at every poll."""
    fresh_counters = snapshots.replay_fresh_polls(read_counters(spark, data_dir))
    return snapshots.share_of_total(fresh_counters).select(
        "as_of", "metric", "counter_key", "hits", "pct"
    )


def poll_answers_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each recorded poll's watch list snapshot, with the viewer's local poll time."""
    polls = read_table(spark, data_dir, "dashboard_polls").withColumnRenamed(
        "polled_at", "as_of"
    )
    poll_snapshots = snapshots.build_poll_snapshots(
        snapshots.with_local_time(polls, F.col("reader_zone")),
        read_table(spark, data_dir, "watch_list"),
        read_counters(spark, data_dir),
    )
    return snapshots.zero_if_stale(poll_snapshots).select(
        "poll_id",
        "series_id",
        F.col("local_as_of").alias("local_polled_at"),
        "stamped_at",
        "hits",
    )


def zoom_watched_series(
    spark: SparkSession,
    data_dir: str,
    start_ago: timedelta = timedelta(minutes=90),
    end_ago: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return the watch list's counters in a time range relative to the latest counter's minute."""
    counters = read_counters(spark, data_dir)
    start = end = None
    if latest_timestamp := snapshots.newest_stamp(counters):
        latest_minute = latest_timestamp.replace(second=0, microsecond=0)
        start = latest_minute - start_ago
        end = latest_minute - end_ago
    watch_list = read_table(spark, data_dir, "watch_list")
    watched_counters = snapshots.match_series(
        snapshots.filter_time_range(counters, start, end), watch_list
    )
    return watched_counters.select("series_id", *counters.columns)
