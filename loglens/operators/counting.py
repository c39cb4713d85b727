"""Windowed request counts. These support both batch and streaming input unless noted.

Counts are partially aggregated before the shuffle, so a hot key, such as a dominant response code
or country, costs no more than a rare one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loglens import metrics
from loglens.functions import agents, endpoints
from loglens.functions.agents import AgentRule
from loglens.functions.times import floor_time, seconds, time_window
from loglens.metrics import ALLOWED_LATENESS, ORDERS_KEY, WINDOW
from loglens.operators.ranges import time_grid

COUNTER_KEY = ["metric", "counter_key"]

# Placeholder for the browser and OS metrics until raw user agents have been counted.
_AGENTS = "agents"


def window_bounds() -> list[Column]:
    """Return the bounds of the grouping ``window`` as ``window_start`` and ``window_end``."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def windowed_counts(
    logs: DataFrame,
    keys: Sequence[str],
    window: int = WINDOW,
    slide: int | None = None,
    time_col: str = "event_time",
) -> DataFrame:
    """Count ``hits`` per window and ``keys``, excluding null keys and empty windows."""
    df, hits = logs, F.count("*")
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    if slide and slide < window and not logs.isStreaming:
        # Sliding windows duplicate their input rows, so pre-aggregate into tumbling panes.
        panes = windowed_counts(df, keys, math.gcd(window, slide), time_col=time_col)
        df = panes
        hits = F.sum("hits")
        time_col = "window_start"
    counts = df.groupBy(time_window(time_col, window, slide), *keys).agg(
        hits.alias("hits")
    )
    return counts.select(*window_bounds(), *keys, "hits")


def order_series(
    logs: DataFrame, window: int = WINDOW, time_col: str = "event_time"
) -> DataFrame:
    """Count checkouts per window, zero-filled from first order to last request (batch only)."""
    counts = (
        logs.groupBy(time_window(time_col, window))
        .agg(F.count_if(endpoints.is_checkout()).alias("hits"))
        .select(F.col("window.start").alias("window_start"), "hits")
    )
    has_orders = F.col("hits") > 0
    time_range = counts.agg(
        F.min(F.when(has_orders, F.col("window_start"))).alias("first"),
        F.max("window_start").alias("last"),
    )
    zeros = time_grid(time_range, window, "window_start").withColumn("hits", F.lit(0))
    series = counts.filter(has_orders).unionByName(zeros)
    filled = series.groupBy("window_start").agg(F.sum("hits").alias("hits"))
    window_end = F.col("window_start") + seconds(window)
    return filled.select("window_start", window_end.alias("window_end"), "hits")


def count_by_family(
    logs: DataFrame,
    rules: Sequence[AgentRule],
    kind: str,
    window: int = WINDOW,
    time_col: str = "event_time",
) -> DataFrame:
    """Count ``hits`` per window and user agent family of the given ``kind``.

    Batch queries aggregate by raw user agent first, so the rules run on far fewer rows. Streaming
    queries cannot aggregate twice, so they evaluate the rules on every request.
    """
    family = agents.family(rules, kind).alias(kind)
    if logs.isStreaming:
        return windowed_counts(
            logs.select(time_col, family), [kind], window, time_col=time_col
        )
    normalized = logs.withColumn("user_agent", agents.agent_or_empty())
    per_agent = windowed_counts(normalized, ["user_agent"], window, time_col=time_col)
    return per_agent.groupBy("window_start", "window_end", family).agg(
        F.sum("hits").alias("hits")
    )


def _family_keys(rules: Sequence[AgentRule], agent_col: str) -> dict[str, Column]:
    return {
        metrics.BROWSERS.name: agents.family(rules, agents.BROWSER, agent_col),
        metrics.OS.name: agents.family(rules, agents.OS, agent_col),
    }


def explode_metric_keys(
    logs: DataFrame, agent_keys: Mapping[str, Column], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each request to a row of ``id_cols``, ``metric`` and ``counter_key`` per counter."""
    keys = {
        metrics.REQUESTS.name: F.col("response_code").cast("string"),
        metrics.COUNTRIES.name: F.col("country_code"),
        metrics.SEARCHES.name: endpoints.keyword(),
        metrics.ORDERS.name: F.when(endpoints.is_checkout(), ORDERS_KEY),
        **agent_keys,
    }
    wide = logs.select(*id_cols, *[key.alias(name) for name, key in keys.items()])
    return wide.unpivot(list(id_cols), list(keys), *COUNTER_KEY).dropna(
        subset="counter_key"
    )


def timestamp_counts(counts: DataFrame) -> DataFrame:
    """Timestamp counts with the window end, not processing time, so retries are idempotent."""
    return counts.drop("window_start").withColumnRenamed("window_end", "stamped_at")


def _partial_counters(
    logs: DataFrame,
    rules: Sequence[AgentRule],
    window: int,
    time_col: str,
    *extra_keys: str,
) -> GroupedData:
    """Pre-aggregate batch ``hits``, split by user agent and ``extra_keys``; group by counter."""
    keyed = explode_metric_keys(
        logs, {_AGENTS: agents.agent_or_empty()}, [time_col, *extra_keys]
    )
    counts = timestamp_counts(
        windowed_counts(keyed, [*COUNTER_KEY, *extra_keys], window, time_col=time_col)
    )
    families = [
        F.struct(F.lit(name).alias("metric"), family.alias("counter_key"))
        for name, family in _family_keys(rules, "counter_key").items()
    ]
    original_key = F.array(F.struct(*COUNTER_KEY))
    target_keys = F.when(F.col("metric") == _AGENTS, F.array(*families)).otherwise(
        original_key
    )
    partial_counts = counts.select(
        F.inline(target_keys), "stamped_at", *extra_keys, "hits"
    )
    return partial_counts.groupBy(*COUNTER_KEY, "stamped_at")


def count_metrics(
    logs: DataFrame,
    rules: Sequence[AgentRule],
    window: int = WINDOW,
    time_col: str = "event_time",
) -> DataFrame:
    """Count all six metrics in one pass, classifying user agents as in :func:`count_by_family`."""
    if not logs.isStreaming:
        return _partial_counters(logs, rules, window, time_col).agg(
            F.sum("hits").alias("hits")
        )
    keyed = explode_metric_keys(logs, _family_keys(rules, "user_agent"), [time_col])
    counts = timestamp_counts(
        windowed_counts(keyed, COUNTER_KEY, window, time_col=time_col)
    )
    return counts.select(*COUNTER_KEY, "stamped_at", "hits")


def is_late(window: int = WINDOW, lateness: int = ALLOWED_LATENESS) -> Column:
    """Check whether a request arrived at least ``lateness`` seconds after its window ended.

    Unlike a watermark, this depends only on the row itself, so it is deterministic across replays.
    """
    return F.col("arrived_at") >= floor_time("event_time", window) + seconds(
        window + lateness
    )


def count_with_and_without_late(
    logs: DataFrame,
    rules: Sequence[AgentRule],
    window: int = WINDOW,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute counters excluding (``hits_before``) and including (``hits_after``) late requests."""
    flagged = logs.withColumn("late", is_late(window, lateness))
    return _partial_counters(flagged, rules, window, "event_time", "late").agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("hits"))).alias("hits_before"),
        F.sum("hits").alias("hits_after"),
    )


def clock_drift(logs: DataFrame, key: str, window: int = WINDOW) -> DataFrame:
    """Count requests per window and ``key`` by event time, arrival time and both (batch only)."""
    window_pairs = (
        logs.filter(F.col(key).isNotNull())
        .groupBy(
            floor_time("event_time", window).alias("happened"),
            floor_time("arrived_at", window).alias("arrived"),
            key,
        )
        .count()
        .withColumn(
            "window_start", F.explode(F.array_distinct(F.array("happened", "arrived")))
        )
    )
    by_event = F.col("happened") == F.col("window_start")
    by_arrival = F.col("arrived") == F.col("window_start")
    conditions = {
        "by_event": by_event,
        "by_arrival": by_arrival,
        "by_both": by_event & by_arrival,
    }
    counts = window_pairs.groupBy("window_start", key).agg(
        *[
            F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ]
    )
    return counts.withColumn("drift", F.col("by_arrival") - F.col("by_event"))
