"""Join helpers that handle skewed keys and inputs too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_FIELD = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is below :data:`MAX_BROADCAST_BYTES`."""
    row_text = F.concat_ws("", *[df[name].cast("string") for name in df.columns])
    row_bytes = F.octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) < MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if it fits; otherwise the join is shuffled.

    Spark cannot estimate its size, and would shuffle the other side before detecting it is small.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` with few rows per key, splitting skewed keys across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A summary just grouped by ``keys`` is already partitioned for the join, so a hot key would stay
    in one task. Joining on a struct of the keys forces the required shuffle.
    """
    keyed_summary = summary.withColumn("_summarized", F.struct(*keys)).drop(*keys)
    return df.join(keyed_summary, F.struct(*keys) == F.col("_summarized"), how).drop(
        "_summarized"
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that puts a whole group in one task."""
    summary = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return skew_join_summary(df, summary, keys)
