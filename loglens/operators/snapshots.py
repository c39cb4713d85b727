"""Point-in-time counter snapshots: latest values, freshness, shares and stacked series.

Counters are rows of ``metric``, ``counter_key``, ``stamped_at`` and ``hits``. A snapshot adds the
query time ``as_of`` and has one row per key and query time. These are batch operators.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.arithmetic import floor_div, percentage, widen_to_decimal
from loglens.functions.times import (
    MICROS_PER_SECOND,
    moment,
    seconds,
    period_start,
    to_micros,
    to_local_time,
)
from loglens.metrics import TTL, MAX_AGE, ORDERS, POLL_DELAY, POLL_INTERVAL, Metric
from loglens.operators.counting import COUNTER_KEY
from loglens.operators.ordered import asof_join, with_position


def newest_stamp(counters: DataFrame) -> datetime | None:
    """Return the latest timestamp across all metrics, or ``None`` if there are no counters."""
    return counters.agg(F.max("stamped_at")).first()[0]


def default_as_of(counters: DataFrame) -> datetime | None:
    """Return the latest timestamp plus the poll delay.

    Without the delay, counts from two consecutive minutes would both be fresh.
    """
    latest = newest_stamp(counters)
    return None if latest is None else latest + timedelta(seconds=POLL_DELAY)


def filter_by_metric(counters: DataFrame, metric: Metric) -> DataFrame:
    """Return the counter rows for ``metric``."""
    return counters.filter(F.col("metric") == metric.name)


def key_history(counters: DataFrame, metric: Metric, key: str) -> DataFrame:
    """Return all counter rows for the given metric and key."""
    return filter_by_metric(counters, metric).filter(F.col("counter_key") == key)


def filter_time_range(
    df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    time_col: str = "stamped_at",
) -> DataFrame:
    """Return rows with ``time_col`` between ``start`` and ``end``, inclusive."""
    return df.filter(F.col(time_col).between(moment(start), moment(end)))


def filter_unexpired_counters(
    counters: DataFrame, as_of: datetime | None, ttl: int = TTL
) -> DataFrame:
    """Return rows written at or before ``as_of`` that are less than ``ttl`` seconds old."""
    stamped_at = F.col("stamped_at")
    as_of_col = moment(as_of)
    return counters.filter(
        (stamped_at <= as_of_col) & (stamped_at > as_of_col - seconds(ttl))
    )


def latest_per_group(counters: DataFrame, *aggs: Column) -> DataFrame:
    """Return the latest row per group, grouping by all columns but ``stamped_at`` and ``hits``."""
    keys = [name for name in counters.columns if name not in ("stamped_at", "hits")]
    return counters.groupBy(keys).agg(
        F.max("stamped_at").alias("stamped_at"),
        F.max_by("hits", "stamped_at").alias("hits"),
        *aggs,
    )


def latest_per_key(
    counters: DataFrame, as_of: datetime | None, ttl: int = TTL
) -> DataFrame:
    """Return the snapshot at ``as_of``: the latest unexpired row per key, not a sum."""
    latest = latest_per_group(filter_unexpired_counters(counters, as_of, ttl))
    return latest.withColumn("as_of", moment(as_of))


def is_fresh(max_age: int = MAX_AGE) -> Column:
    """Return whether a snapshot row is at most ``max_age`` seconds old."""
    return F.col("stamped_at") >= F.col("as_of") - seconds(max_age)


def drop_stale(snapshot: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Drop rows older than ``max_age`` seconds."""
    return snapshot.filter(is_fresh(max_age))


def zero_if_stale(snapshot: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Set ``hits`` to 0 for rows older than ``max_age`` seconds."""
    return snapshot.withColumn(
        "hits", F.when(is_fresh(max_age), F.col("hits")).otherwise(0)
    )


def first_poll_index(ts: Column, interval: int = POLL_INTERVAL) -> Column:
    """Return the index of the first scheduled poll at or after ``ts``."""
    return -floor_div(
        POLL_DELAY * MICROS_PER_SECOND - to_micros(ts), interval * MICROS_PER_SECOND
    )


def poll_time(poll_index: Column | str, interval: int = POLL_INTERVAL) -> Column:
    """Convert an index from :func:`first_poll_index` to its poll time, just after a window ends."""
    return period_start(poll_index, interval) + seconds(POLL_DELAY)


def replay_polls(
    counters: DataFrame, interval: int = POLL_INTERVAL, ttl: int = TTL
) -> DataFrame:
    """Return the snapshot at every scheduled poll.

    Instead of joining polls to counters, each row is exploded into the polls it is valid for,
    until it is superseded or expires. The cost is therefore proportional to the output size.
    """
    keys = [name for name in counters.columns if name not in ("stamped_at", "hits")]
    stamped_at = F.col("stamped_at")
    latest = latest_per_group(
        counters.withColumn("poll", first_poll_index(stamped_at, interval))
    )
    next_update_poll = F.lead("poll").over(Window.partitionBy(keys).orderBy("poll"))
    expiry_poll = first_poll_index(stamped_at + seconds(ttl), interval)
    return (
        latest.withColumn("last_poll", F.least(next_update_poll, expiry_poll) - 1)
        .filter(F.col("poll") <= F.col("last_poll"))
        .withColumn("poll", F.explode(F.sequence("poll", "last_poll")))
        .select(poll_time("poll", interval).alias("as_of"), *counters.columns)
    )


def replay_fresh_polls(
    counters: DataFrame, interval: int = POLL_INTERVAL, max_age: int = MAX_AGE
) -> DataFrame:
    """Return the fresh rows of :func:`replay_polls`, using one shuffle instead of two."""
    first = first_poll_index(F.col("stamped_at"), interval)
    polls = counters.withColumn(
        "poll", F.explode(F.sequence(first, first + max_age // interval))
    )
    candidates = polls.select(
        poll_time("poll", interval).alias("as_of"), *counters.columns
    )
    return latest_per_group(drop_stale(candidates, max_age))


def build_poll_snapshots(
    polls: DataFrame, series: DataFrame, counters: DataFrame, ttl: int = TTL
) -> DataFrame:
    """Build a snapshot of the metric's ``series`` per ``poll_id``, ``metric`` and ``as_of``."""
    poll_series = polls.join(series.select("series_id", "metric"), "metric")
    updates = match_series(counters, series).select(
        "series_id", F.col("stamped_at").alias("as_of"), "hits"
    )
    # A null poll_id sorts a counter before polls with the same timestamp, so they include it.
    joined = asof_join(
        poll_series,
        updates.withColumn("poll_id", F.lit(None).cast("bigint")),
        keys=["series_id"],
        order=["as_of", "poll_id"],
        tolerance=ttl,
    ).select(
        *poll_series.columns, F.col("latest.as_of").alias("stamped_at"), "latest.hits"
    )
    return joined.filter(F.col("stamped_at") > F.col("as_of") - seconds(ttl))


def match_series(counters: DataFrame, series: DataFrame) -> DataFrame:
    """Inner join counters to ``series`` on metric and key, adding ``series_id``."""
    return counters.join(series.select("series_id", *COUNTER_KEY), COUNTER_KEY)


def filter_series(
    counters: DataFrame, metric: Metric, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`match_series` for a fixed key list, using a filter for predicate pushdown."""
    matched = filter_by_metric(counters, metric).filter(
        F.col("counter_key").isin(*keys)
    )
    return matched.withColumn(
        "series_id", F.array_position(F.lit(list(keys)), matched.counter_key)
    )


def join_countries(
    snapshot: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join map regions to country counters; ``how="left"`` keeps unmatched regions."""
    country_counters = snapshot.withColumn("country_code", F.col("counter_key"))
    return regions.join(country_counters, "country_code", how)


def share_of_total(snapshot: DataFrame) -> DataFrame:
    """Add ``pct``, the row's percentage of its metric's total hits at ``as_of``."""
    total = F.sum(widen_to_decimal(F.col("hits"))).over(
        Window.partitionBy("as_of", "metric")
    )
    return snapshot.withColumn("pct", percentage(F.col("hits"), total))


def stack_series(snapshot: DataFrame) -> DataFrame:
    """Add ``stack_top`` (running sum by ``series_id``) and ``stack_total`` for stacked charts."""
    window = Window.partitionBy("as_of", "metric").orderBy("series_id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return snapshot.withColumns(
        {
            "stack_top": F.sum("hits").over(window),
            "stack_total": F.sum("hits").over(full_window),
        }
    )


def with_local_time(snapshot: DataFrame, time_zone: Column) -> DataFrame:
    """Add ``local_as_of``: ``as_of`` in ``time_zone``, or null if the zone is unknown."""
    return snapshot.withColumn("local_as_of", to_local_time("as_of", time_zone))


def with_history_position(counters: DataFrame) -> DataFrame:
    """Add each row's ``position`` within its key: newest first, but oldest first for orders."""
    direction = F.when(F.col("metric") == ORDERS.name, 1).otherwise(-1)
    with_sort_key = counters.withColumn("turn", direction * to_micros("stamped_at"))
    return with_position(with_sort_key, COUNTER_KEY, ["turn"]).drop("turn")
