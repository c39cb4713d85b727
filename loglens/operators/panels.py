"""Datasets for the dashboard's feeds and its six panels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.arithmetic import percentage, widen_to_decimal
from loglens.functions.times import MINUTE, seconds, period_index
from loglens.metrics import (
    BROWSERS,
    CHARTED_CODES,
    CHARTED_KEYWORDS,
    COUNTRIES,
    TTL,
    MAX_AGE,
    METRICS,
    ORDERS,
    ORDERS_KEY,
    OS,
    REQUESTS,
    SEARCHES,
    Metric,
)
from loglens.operators import snapshots
from loglens.operators.counter_upkeep import has_integer_key
from loglens.operators.counting import COUNTER_KEY

_STACKED_CHART_KEYS = {REQUESTS.name: CHARTED_CODES, SEARCHES.name: CHARTED_KEYWORDS}
_PIE_CHART_METRICS = [OS.name, BROWSERS.name]


def with_typed_key(df: DataFrame, metric: Metric) -> DataFrame:
    """Add the metric's typed key column from ``counter_key``, dropping keys of the wrong type."""
    valid_rows = df.filter(has_integer_key()) if metric.key_type == "int" else df
    return valid_rows.withColumn(
        metric.key_column, F.col("counter_key").try_cast(metric.key_type)
    )


def feeds(counters: DataFrame, as_of: datetime | None, ttl: int = TTL) -> DataFrame:
    """Return the latest unexpired count for each key, labeled with its ``feed`` name."""
    metric_name = F.col("metric")
    feed = F.coalesce(
        *[F.when(metric_name == metric.name, metric.feed) for metric in METRICS]
    )
    feed_counters = counters.filter(
        metric_name.isin([metric.name for metric in METRICS])
    ).filter((metric_name != ORDERS.name) | (F.col("counter_key") == ORDERS_KEY))
    return snapshots.latest_per_key(feed_counters, as_of, ttl).withColumn("feed", feed)


def stacked_history(series_counters: DataFrame) -> DataFrame:
    """Return stacked series at every poll. A stale series is zero until its last row expires."""
    return snapshots.stack_series(
        snapshots.zero_if_stale(snapshots.replay_polls(series_counters))
    )


def stacked_chart(
    counters: DataFrame, metric: Metric, keys: Sequence[str]
) -> DataFrame:
    """Return :func:`stacked_history` for the given keys of one metric."""
    return stacked_history(snapshots.filter_series(counters, metric, keys))


def latest_order_counts(
    counters: DataFrame, as_of: datetime | None, limit: int = 1
) -> DataFrame:
    """Return the latest ``limit`` order counts that are unexpired at ``as_of``."""
    orders = snapshots.key_history(
        snapshots.filter_unexpired_counters(counters, as_of), ORDERS, ORDERS_KEY
    )
    return orders.orderBy(F.desc("stamped_at")).limit(limit)


def orders_line_chart(counters: DataFrame, fill_empty: bool = False) -> DataFrame:
    """Return the order count at every poll, omitting stale counts since 0 would imply no orders.

    The consumers write no row for a minute without orders. Set ``fill_empty`` to show those as 0.
    """
    orders = snapshots.key_history(counters, ORDERS, ORDERS_KEY)
    if fill_empty:
        return snapshots.zero_if_stale(snapshots.replay_polls(orders))
    return snapshots.replay_fresh_polls(orders)


def fresh_snapshot(
    counters: DataFrame, metric: Metric, as_of: datetime | None
) -> DataFrame:
    """Return the keys of ``metric`` that were counted in the window before ``as_of``."""
    latest = snapshots.latest_per_key(
        snapshots.filter_by_metric(counters, metric), as_of
    )
    return snapshots.drop_stale(latest)


def pie_chart(counters: DataFrame, metric: Metric, as_of: datetime | None) -> DataFrame:
    """Return the fresh keys of ``metric`` with their ``pct`` of the fresh total."""
    return snapshots.share_of_total(fresh_snapshot(counters, metric, as_of))


def map_bubbles(
    counters: DataFrame, regions: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return the regions that have a fresh request count."""
    return snapshots.join_countries(fresh_snapshot(counters, COUNTRIES, as_of), regions)


def map_base_layer(
    counters: DataFrame, regions: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return every region with the ``status`` of its latest counter: fresh, stale or none."""
    latest = snapshots.latest_per_key(
        snapshots.filter_by_metric(counters, COUNTRIES), as_of
    )
    is_fresh = snapshots.is_fresh()
    status = F.when(is_fresh, "fresh").when(~is_fresh, "stale").otherwise("none")
    return snapshots.join_countries(latest, regions, "left").withColumn(
        "status", status
    )


def _filter_charted_rows(counters: DataFrame, regions: DataFrame | None) -> DataFrame:
    """Keep the rows that a panel can display, adding ``series_id`` for stacked charts."""
    metric_name = F.col("metric")
    key = F.col("counter_key")
    series_positions = [
        F.when(
            (metric_name == name) & key.isin(*keys),
            F.array_position(F.lit(list(keys)), key),
        )
        for name, keys in _STACKED_CHART_KEYS.items()
    ]
    df = counters.withColumn("series_id", F.coalesce(*series_positions))
    is_on_map = metric_name == COUNTRIES.name
    if regions is not None:
        is_on_map &= key.isin(regions.select("country_code"))
    is_orders = (metric_name == ORDERS.name) & (key == ORDERS_KEY)
    return df.filter(
        F.col("series_id").isNotNull()
        | metric_name.isin(_PIE_CHART_METRICS)
        | is_orders
        | is_on_map
    )


def _with_display_values(snapshot: DataFrame, panel_keys: Sequence[str]) -> DataFrame:
    """Zero stale stacked rows, drop other stale rows, and add ``stack_top`` and ``pct`` per panel."""
    is_stacked = F.col("series_id").isNotNull()
    panel_window = Window.partitionBy(*panel_keys)
    pct = percentage(
        F.col("hits"), F.sum(widen_to_decimal(F.col("hits"))).over(panel_window)
    )
    display_columns = {
        "stack_top": F.when(
            is_stacked, F.sum("hits").over(panel_window.orderBy("series_id"))
        ),
        "pct": F.when(F.col("metric").isin(_PIE_CHART_METRICS), pct),
    }
    visible = snapshots.zero_if_stale(
        snapshot.filter(is_stacked | snapshots.is_fresh())
    )
    return visible.withColumns(display_columns).select(
        *panel_keys, "counter_key", "stamped_at", "hits", *display_columns
    )


def current_panels(snapshot: DataFrame, regions: DataFrame | None) -> DataFrame:
    """Build the six panels from a snapshot. Without ``regions``, the map includes every country."""
    return _with_display_values(
        _filter_charted_rows(snapshot, regions), ["as_of", "metric"]
    )


def build_poll_panels(
    polls: DataFrame, versions: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build each poll's panel from the ``versions`` both stamped and written by the poll time.

    Each key's history is split into validity intervals, each showing a single version. Intervals
    are joined to polls by minute bucket, so a poll matches roughly one version per key.
    """
    key_window = Window.partitionBy(*COUNTER_KEY).orderBy("since")
    latest_version = F.max(F.struct("stamped_at", "written_at", "hits")).over(
        key_window
    )
    display_duration = F.when(F.col("series_id").isNull(), seconds(MAX_AGE)).otherwise(
        seconds(TTL)
    )
    visible_until = F.least("until", F.col("stamped_at") + display_duration)
    minute_buckets = F.sequence(
        period_index("since", MINUTE), period_index(visible_until, MINUTE)
    )
    intervals = (
        _filter_charted_rows(versions, regions)
        .withColumn("since", F.greatest("stamped_at", "written_at"))
        .withColumns(
            {"newest": latest_version, "until": F.lead("since").over(key_window)}
        )
        .select(
            *COUNTER_KEY,
            "series_id",
            "since",
            "until",
            "newest.stamped_at",
            "newest.hits",
        )
        .filter(F.col("since") <= visible_until)
        .withColumn("minute", F.explode(minute_buckets))
    )
    as_of = F.col("as_of")
    distinct_polls = polls.select(
        "poll_id", "metric", F.col("polled_at").alias("as_of")
    ).distinct()
    joined = distinct_polls.withColumn("minute", period_index(as_of, MINUTE)).join(
        intervals, ["metric", "minute"]
    )
    valid_to = F.least("until", F.col("stamped_at") + seconds(TTL))
    return _with_display_values(
        joined.filter((F.col("since") <= as_of) & (as_of < valid_to)),
        ["poll_id", "metric"],
    )


def all_panels(counters: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the six panels at every poll. Columns that a panel does not use are null."""
    countries = snapshots.replay_fresh_polls(
        snapshots.filter_by_metric(counters, COUNTRIES)
    )
    family_counters = counters.filter(F.col("metric").isin(OS.name, BROWSERS.name))
    series_counters = snapshots.filter_series(
        counters, REQUESTS, CHARTED_CODES
    ).unionByName(snapshots.filter_series(counters, SEARCHES, CHARTED_KEYWORDS))
    panels = [
        stacked_history(series_counters),
        orders_line_chart(counters),
        snapshots.join_countries(countries, regions),
        snapshots.share_of_total(snapshots.replay_fresh_polls(family_counters)),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )
    return combined.select(
        "as_of",
        "metric",
        "counter_key",
        "hits",
        "pct",
        "stack_top",
        "stack_total",
        "map_label",
    )
