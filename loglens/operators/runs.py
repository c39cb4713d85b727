"""Gap-based sessionization: group each key's activity into runs separated by inactivity.

All of a key's rows that start in the same time slot of ``gap`` seconds belong to the same run.
Tasks therefore pre-aggregate them before the shuffle, and only one row per key and slot is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import seconds, period_index
from loglens.operators.ordered import SO_FAR, MergeableAggregate


def as_spans(df: DataFrame, time: str) -> DataFrame:
    """Add ``run_start`` and ``run_end`` to point-in-time events, for :func:`merge_runs`."""
    return df.withColumns({"run_start": F.col(time), "run_end": F.col(time)})


def _assign_slots_to_runs(
    spans: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Mapping[str, MergeableAggregate],
) -> DataFrame:
    slots = spans.groupBy(*keys, period_index("run_start", gap).alias("_slot")).agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        *[agg_func(name).alias(name) for name, agg_func in measures.items()],
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max("run_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = F.col("run_start") <= max_previous_end + seconds(gap)
    run_starts = slots.withColumn(
        "run_start", F.when(continues_run, None).otherwise(F.col("run_start"))
    )
    return run_starts.withColumn(
        "run_start", F.max("run_start").over(key_window.rowsBetween(*SO_FAR))
    )


def merge_runs(
    spans: DataFrame, keys: Sequence[str], gap: int, **measures: MergeableAggregate
) -> DataFrame:
    """Merge each key's spans into runs that end after more than ``gap`` seconds of inactivity.

    Spans and runs both have ``run_start`` and ``run_end``, so runs can be merged incrementally
    with later input. ``measures`` maps each column name to its aggregate function.
    """
    return (
        _assign_slots_to_runs(spans, keys, gap, measures)
        .groupBy(*keys, "run_start")
        .agg(
            F.max("run_end").alias("run_end"),
            *[agg_func(name).alias(name) for name, agg_func in measures.items()],
        )
    )


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: int,
    **measures: MergeableAggregate,
) -> DataFrame:
    """Add ``run_start`` to each row and replace its ``measures`` with run-level aggregates."""
    run_window = Window.partitionBy(*keys, "run_start")
    slots = _assign_slots_to_runs(as_spans(df, time), keys, gap, measures).withColumns(
        {name: agg_func(name).over(run_window) for name, agg_func in measures.items()}
    )
    slotted = df.drop(*measures).withColumn("_slot", period_index(time, gap))
    return slotted.join(slots, [*keys, "_slot"]).select(*df.columns, "run_start")
