"""Generate a row for every integer or period in a range, to fill gaps in aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import period_index, period_start

_RANGE_CHUNK = 4096


def explode_range(
    df: DataFrame, start: Column, end: Column, output_column: str, spread: bool = False
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, as ``output_column``.

    Ranges may be any length. If a few rows can have very long ranges, set ``spread`` to
    repartition them across tasks.
    """
    chunks = df.filter(start <= end).withColumn(
        "_from", F.explode(F.sequence(start, end, F.lit(_RANGE_CHUNK)))
    )
    if spread:
        chunks = chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_from"
        )
    chunk_values = F.sequence(
        "_from", F.least(F.col("_from") + (_RANGE_CHUNK - 1), end)
    )
    return chunks.select(*df.columns, F.explode(chunk_values).alias(output_column))


def time_grid(spans: DataFrame, step: int, output_column: str) -> DataFrame:
    """Expand each ``first`` to ``last`` span into the start times of its ``step``-second periods."""
    periods = explode_range(
        spans,
        period_index("first", step),
        period_index("last", step),
        output_column,
        spread=True,
    )
    return periods.withColumn(output_column, period_start(output_column, step)).drop(
        "first", "last"
    )
