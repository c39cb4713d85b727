"""Health checks and anomaly detection for stored counters and their dashboard views."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.arithmetic import floor_div, widen_to_decimal
from loglens.functions.times import HOUR, seconds, seconds_between
from loglens.metrics import (
    BROWSERS,
    CHARTED_CODES,
    CHARTED_KEYWORDS,
    COUNTRIES,
    TTL,
    OS,
    REQUESTS,
    SEARCHES,
)
from loglens.operators.counter_upkeep import latest_minute_counts
from loglens.operators.counting import COUNTER_KEY
from loglens.operators.joins import skew_join_summary
from loglens.operators.ordered import with_position, with_trailing_sums
from loglens.operators.runs import as_spans, merge_runs
from loglens.operators.snapshots import first_poll_index, latest_per_group, poll_time

# Every request increments each of these metrics, so their totals must match.
_ALL_TRAFFIC_METRICS = (REQUESTS.name, COUNTRIES.name, BROWSERS.name, OS.name)

# Decay factor across one smoothing block. Its inverse times a 64-bit count does not overflow a
# double, while its square times such a count underflows to zero.
_BLOCK_DECAY = 1e-200


def consistency_by_minute(counters: DataFrame) -> DataFrame:
    """Return per-minute totals of the four all-traffic metrics and flag whether they match."""
    minute_counts = latest_minute_counts(
        counters.filter(F.col("metric").isin(*_ALL_TRAFFIC_METRICS))
    )
    totals = {
        f"{name}_hits": F.sum(
            F.when(F.col("metric") == name, F.col("hits")).otherwise(0)
        )
        for name in _ALL_TRAFFIC_METRICS
    }
    audit = minute_counts.groupBy("minute_end").agg(
        *[total.alias(name) for name, total in totals.items()],
        F.sum(F.col("versions") - 1).alias("superseded_rows"),
    )
    return audit.withColumn("consistent", F.least(*totals) == F.greatest(*totals))


def find_write_gaps(
    counters: DataFrame, gap_threshold: int = 90, ttl: int = TTL
) -> DataFrame:
    """Find gaps between each metric's writes and flag those that exceed the row TTL."""
    runs = merge_runs(as_spans(counters, "stamped_at"), ["metric"], gap_threshold)
    next_start = F.lead("run_start").over(
        Window.partitionBy("metric").orderBy("run_start")
    )
    gaps = runs.select(
        "metric", F.col("run_end").alias("last_stamp"), next_start.alias("next_stamp")
    )
    return gaps.dropna(subset="next_stamp").withColumns(
        {
            "gap_seconds": seconds_between("last_stamp", "next_stamp"),
            "went_blank": F.col("next_stamp") > F.col("last_stamp") + seconds(ttl),
        }
    )


def find_superseded_before_poll(counters: DataFrame) -> DataFrame:
    """Find rows superseded before their ``next_poll``, with the newer count as ``shown_hits``."""
    polled = counters.withColumn(
        "next_poll", poll_time(first_poll_index(F.col("stamped_at")))
    )
    latest = (
        latest_per_group(polled, F.count("*").alias("rivals"))
        .filter(F.col("rivals") > 1)
        .withColumnsRenamed({"stamped_at": "shown_stamp", "hits": "shown_hits"})
    )
    return (
        skew_join_summary(polled, latest, [*COUNTER_KEY, "next_poll"])
        .filter(F.col("stamped_at") < F.col("shown_stamp"))
        .select(*polled.columns, "shown_hits")
    )


def find_unlisted_keys(counters: DataFrame, regions: DataFrame) -> DataFrame:
    """Find codes, keywords and countries not shown in any panel, with their share of the metric."""
    metric = F.col("metric")
    key = F.col("counter_key")
    panel_counters = counters.filter(
        metric.isin(REQUESTS.name, SEARCHES.name, COUNTRIES.name)
    )
    metric_totals = panel_counters.groupBy("metric").agg(F.sum("hits").alias("total"))
    is_charted = ((metric == REQUESTS.name) & key.isin(*CHARTED_CODES)) | (
        (metric == SEARCHES.name) & key.isin(*CHARTED_KEYWORDS)
    )
    return (
        panel_counters.filter(~is_charted)
        .join(
            regions,
            (metric == COUNTRIES.name) & (key == regions.country_code),
            "left_anti",
        )
        .groupBy(COUNTER_KEY)
        .agg(F.sum("hits").alias("hits"), F.max("stamped_at").alias("last_stamp"))
        .join(F.broadcast(metric_totals), "metric")
        .select(
            *COUNTER_KEY,
            "hits",
            "last_stamp",
            F.try_divide("hits", "total").alias("share"),
        )
    )


def detect_spikes(
    counters: DataFrame,
    lookback: int = HOUR,
    factor: int = 3,
    min_hits: int = 10,
    min_rows: int = 10,
) -> DataFrame:
    """Find counts at least ``factor`` times their key's mean in the prior ``lookback`` seconds."""
    hits = F.col("hits")
    row_count = F.col("baseline_rows")
    total = F.col("baseline_hits")
    with_baseline = with_trailing_sums(
        counters.filter(hits >= min_hits),
        counters,
        COUNTER_KEY,
        ["stamped_at"],
        lookback,
        ends_included=False,
        baseline_rows=F.lit(1),
        baseline_hits=widen_to_decimal(hits),
    )
    is_spike = (row_count >= min_rows) & (
        widen_to_decimal(hits) * row_count >= total * factor
    )
    mean = total.cast("double") / row_count
    return with_baseline.filter(is_spike).select(
        *counters.columns, row_count, mean.alias("baseline_mean")
    )


def with_smoothed_level(counters: DataFrame, weight: float = 0.2) -> DataFrame:
    """Add each key's exponentially smoothed ``level`` and the previous level as ``expected``.

    The recurrence is linear, so a key's rows need not be processed in a single task. They are split
    into blocks. Within a block, the level is a running sum of rescaled counts plus the decayed
    carry-over from earlier blocks. Only the previous two blocks contribute, because anything older
    underflows a double.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    block_size = math.ceil(math.log(_BLOCK_DECAY, decay))
    position = F.col("position")
    step = F.col("step")
    hits = F.col("hits")
    numbered = with_position(counters, COUNTER_KEY, ["stamped_at"])
    blocks = numbered.withColumns(
        {
            "block": floor_div(position - 1, block_size),
            "step": (position - 1) % block_size,
        }
    ).withColumn(
        "share",
        F.when(position == 1, hits).otherwise(weight * hits) / F.pow(decay, step),
    )

    # Carry each full block's total into the next two blocks as an extra row that sorts first.
    block_offset = F.col("ahead")
    carry_over = (
        blocks.groupBy(*COUNTER_KEY, "block")
        .agg(F.sum("share").alias("total"), F.count("*").alias("rows"))
        .filter(F.col("rows") == block_size)
        .withColumn("ahead", F.explode(F.lit([1, 2])))
        .select(
            *COUNTER_KEY,
            (F.col("block") + block_offset).alias("block"),
            (-block_offset).alias("step"),
            (
                F.col("total")
                * decay**block_size
                * F.pow(decay, block_size * (block_offset - 1))
            ).alias("share"),
        )
    )
    block_window = Window.partitionBy(*COUNTER_KEY, "block").orderBy("step")
    running_sum = F.sum("share").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_sum = F.sum("share").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = blocks.unionByName(carry_over, allowMissingColumns=True).withColumns(
        {
            "level": running_sum * F.pow(decay, step),
            "expected": prior_sum * F.pow(decay, step - 1),
        }
    )
    return smoothed.filter(step >= 0).select(*counters.columns, "level", "expected")
