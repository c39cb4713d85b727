"""Validation, deduplication and rollups for the counter tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import DAY, HOUR, floor_time, seconds
from loglens.metrics import METRIC_NAMES, METRICS, WINDOW
from loglens.operators.counting import COUNTER_KEY
from loglens.operators.snapshots import latest_per_group


def _key_error() -> Column:
    metric = F.col("metric")
    key = F.col("counter_key")
    return F.coalesce(
        F.when(metric.isNull() | ~metric.isin(*METRIC_NAMES), "unknown_metric"),
        F.when(key.isNull() | (key == ""), "missing_key"),
    )


def write_error() -> Column:
    """Return the validation error for a counter write, or null if it is valid."""
    return F.coalesce(
        _key_error(),
        F.when(F.col("stamped_at").isNull(), "missing_stamp"),
        F.when(F.col("hits").isNull() | (F.col("hits") < 0), "bad_hits"),
    )


def has_integer_key() -> Column:
    """Check whether ``counter_key`` is a canonical non-negative integer of at most nine digits."""
    return F.col("counter_key").rlike(r"\A(?:0|[1-9][0-9]{0,8})\z")


def typed_table_error() -> Column:
    """Return the reason a counter is invalid for its metric's typed table, or null if valid."""
    is_int_metric = F.col("metric").isin(
        [metric.name for metric in METRICS if metric.key_type == "int"]
    )
    return F.coalesce(
        _key_error(), F.when(is_int_metric & ~has_integer_key(), "bad_integer_key")
    )


def split_valid_invalid(df: DataFrame, error: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding ``error`` to the latter as ``reason``."""
    return df.filter(error.isNull()), df.filter(error.isNotNull()).withColumn(
        "reason", error
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per metric, key and timestamp, breaking ties by highest ``hits``."""
    latest = F.max(F.struct("written_at", "hits"))
    return writes.groupBy(*COUNTER_KEY, "stamped_at").agg(latest["hits"].alias("hits"))


def counter_versions(counters: DataFrame, writes: DataFrame) -> DataFrame:
    """Union stored counters with valid writes. Stored counters get a null ``written_at``."""
    valid_writes = writes.filter(write_error().isNull()).drop("write_id")
    return counters.unionByName(valid_writes, allowMissingColumns=True)


def latest_minute_counts(counters: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keep the latest count per key and ``minute_end``, counting ``versions`` left by retries."""
    by_minute = counters.withColumn("minute_end", floor_time("stamped_at", window))
    return latest_per_group(by_minute, F.count("*").alias("versions"))


def _roll_up(counts: DataFrame, grain: str, period_seconds: int) -> DataFrame:
    period = floor_time("period_start", period_seconds).alias("period_start")
    totals = counts.groupBy(period, *COUNTER_KEY).agg(
        F.sum("hits").alias("hits"),
        F.sum("minutes").alias("minutes"),
        F.max("peak_hits").alias("peak_hits"),
    )
    return totals.select(F.lit(grain).alias("grain"), "*")


def hourly_rollup(counters: DataFrame, window: int = WINDOW) -> DataFrame:
    """Aggregate each key's ``hits``, ``minutes`` with data and ``peak_hits`` by hour."""
    minute_counts = latest_minute_counts(counters, window).withColumns(
        {
            "period_start": F.col("minute_end") - seconds(window),
            "minutes": F.lit(1),
            "peak_hits": F.col("hits"),
        }
    )
    return _roll_up(minute_counts, "hour", HOUR)


def daily_rollup(hourly_counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`hourly_rollup` by day."""
    return _roll_up(hourly_counts, "day", DAY)
