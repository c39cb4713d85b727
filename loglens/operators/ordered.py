"""Skew-resistant operations on each key's ordered rows.

A window partitioned by host sends all rows from a busy gateway to a single task. Here a hot key
is split into slices of similar size, even if all its rows fall within one second, and windows are
partitioned by key and slice. State from preceding slices is passed to each slice as one extra row.
Results never depend on the slice boundaries.

Throughout, ``order`` names columns sorted in ascending order, and keys may be null. Boundaries
are computed in a separate pass, so expensive input should be materialized first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import MICROS_PER_SECOND, seconds, to_micros

# An aggregate that can be reapplied to its own partial results, such as sum, min or max.
MergeableAggregate = Callable[[str], Column]

SO_FAR = (Window.unboundedPreceding, Window.currentRow)

# Slice boundaries are broadcast, so their number is capped regardless of cluster size.
MAX_CUTS = 65_535
CUTS_PER_PARTITION = 8
# A key with fewer sampled boundaries than this fits in a typical partition and is not split.
MIN_CUTS_PER_KEY = 6
# Sample size for the task that selects boundaries, as a fraction of a typical partition's rows.
CANDIDATE_SHARE = 1 / 128


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table:
    """Return each hot key as ``_key``, with the upper bounds of its slices as ``_cuts``.

    The rows with the lowest hashes become boundaries, so a key's slice count is proportional to
    its size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(*keys, *order)
    return (
        df.filter(row_hash < 2.0**64 * (CANDIDATE_SHARE / num_partitions - 0.5))
        .select(
            row_hash.alias("_draw"),
            F.struct(*keys).alias("_key"),
            F.struct(*order).alias("_cut"),
        )
        .orderBy("_draw")
        .limit(min(MAX_CUTS, CUTS_PER_PARTITION * num_partitions))
        .groupBy("_key")
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
        .filter(F.size("_cuts") >= MIN_CUTS_PER_KEY)
        .toArrow()
    )


def with_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: pa.Table
) -> DataFrame:
    """Add the zero-based ``slice`` index per key and ``slice_end``, null for the last slice."""
    if not boundaries:
        return df.withColumns({"slice": F.lit(0), "slice_end": F.lit(None)})
    keyed = df.withColumns(
        {"_key": F.struct(*keys), "_place": F.struct(*order), "_at": F.lit(0)}
    )
    # Without an explicit schema, Arrow timestamps would be read as local to the session time zone.
    schema = keyed.select("_key", F.array("_place").alias("_cuts")).schema
    boundaries_df = df.sparkSession.createDataFrame(boundaries, schema)
    joined = keyed.join(F.broadcast(boundaries_df), "_key", "left")
    for bit in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        step_sql = f"if(get(_cuts, _at + {2**bit - 1}) < _place, {2**bit}, 0)"
        joined = joined.withColumn("_at", F.expr(f"_at + {step_sql}"))
    # The generator prevents the optimizer from inlining this binary search into downstream filters.
    slice_columns = F.expr(
        "inline(array(struct(_at AS slice, get(_cuts, _at) AS slice_end)))"
    )
    return joined.select(*df.columns, slice_columns)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``carried`` columns from the key's preceding row.

    It is null for a key's first row. The last row of each slice is copied into the next slice so
    that the lag works across boundaries.
    """
    slice_id = F.col("slice")
    target_slices = F.when(
        F.col("slice_end") == F.struct(*order), F.array(slice_id, slice_id + 1)
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    return (
        with_slice(df, keys, order, find_slice_boundaries(df, keys, order))
        .select(
            *df.columns,
            F.posexplode(target_slices.otherwise(F.array(slice_id))).alias(
                "_lent", "slice"
            ),
        )
        .withColumn("previous", F.lag(F.struct(*carried)).over(slice_window))
        .filter("_lent = 0")
        .drop("_lent", "slice")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: MergeableAggregate,
) -> DataFrame:
    """Replace each column in ``measures`` with its inclusive running aggregate per key."""

    def build_running_columns(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        running_window = (
            Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(*SO_FAR)
        )
        return {
            name: agg_func(name).over(running_window)
            for name, agg_func in measures.items()
        }

    boundaries = find_slice_boundaries(df, keys, order)
    if not boundaries:
        return df.withColumns(build_running_columns(keys, order))
    sliced = with_slice(df, keys, order, boundaries)
    # Every slice contains at least its boundary row, so none is skipped when carrying totals over.
    carryover_totals = (
        sliced.filter("slice_end IS NOT NULL")
        .groupBy(*keys, (F.col("slice") + 1).alias("slice"))
        .agg(*[agg_func(name).alias(name) for name, agg_func in measures.items()])
        .withColumns(build_running_columns(keys, ["slice"]))
    )
    return (
        sliced.select(*df.columns, "slice", F.lit(True).alias("_own"))
        .unionByName(carryover_totals, allowMissingColumns=True)
        .withColumns(build_running_columns([*keys, "slice"], [*order, "_own"]))
        .filter("_own")
        .drop("slice", "_own")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the one-based row number within each key."""
    return with_running_aggregates(
        df.withColumn("position", F.lit(1)), keys, order, position=F.sum
    )


def with_global_running_sum(
    df: DataFrame, tier: Column, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``, the running sum of ``value`` over all rows sorted by ``tier`` and ``order``.

    Tiers may be any size, but there must be few enough for a single task to sum their totals.
    """
    tiered = df.withColumns({"_tier": tier, name: value})
    preceding_total = F.sum("_total").over(Window.orderBy("_tier")) - F.col("_total")
    offsets = (
        tiered.groupBy("_tier")
        .agg(F.sum(name).alias("_total"))
        .withColumn("_before", preceding_total)
    )
    return (
        with_running_aggregates(tiered, ["_tier"], order, **{name: F.sum})
        .join(offsets, "_tier")
        .select(*df.columns, (F.col("_before") + F.col(name)).alias(name))
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tolerance: int,
) -> DataFrame:
    """Add ``latest``, the key's last row in ``events`` that strictly precedes each row in ``order``.

    The first column of ``order`` is a timestamp, and ``latest`` is null if there is no event within
    ``tolerance`` seconds. This as-of join unions and sorts its inputs instead of pairing rows.
    """
    time_column = order[0]
    is_event = F.col("_is_mark")
    event_struct = F.struct(
        *order, *[name for name in events.columns if name not in (*keys, *order)]
    )
    combined = df.unionByName(
        events.select(*keys, *order, event_struct.alias("latest")),
        allowMissingColumns=True,
    ).withColumn("_is_mark", F.col("latest").isNotNull())
    within_tolerance = F.col(f"latest.{time_column}") >= F.col(time_column) - seconds(
        tolerance
    )
    filled = with_running_aggregates(
        combined, keys, [*order, "_is_mark"], latest=F.max
    ).filter(~is_event)
    return filled.select(
        *df.columns, F.when(within_tolerance, F.col("latest")).alias("latest")
    )


def with_trailing_sums(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_seconds: int,
    ends_included: bool = True,
    **sums: Column,
) -> DataFrame:
    """Add ``sums`` and the ``earliest`` time of the key's ``events`` in the last ``window_seconds``.

    The first column of ``order`` is the timestamp. Spark recomputes a sliding frame for every row,
    which is quadratic during a burst. Instead, this sweeps backwards in time, adding each event
    when it enters the window and subtracting it when it leaves.
    """
    timestamp = F.col(order[0])
    margin_micros = 0 if ends_included else 1
    sign = F.col("_sign")
    offset = (
        F.when(sign > 0, window_seconds * MICROS_PER_SECOND - margin_micros)
        .when(sign < 0, margin_micros)
        .otherwise(0)
    )
    deltas = events.withColumn("_sign", F.explode(F.lit([1, -1]))).select(
        *keys,
        *order,
        sign,
        timestamp.alias("earliest"),
        *[(sign * value).alias(name) for name, value in sums.items()],
    )
    combined = df.withColumn("_sign", F.lit(0)).unionByName(
        deltas, allowMissingColumns=True
    )
    # Within the same microsecond, additions sort first, then input rows, then subtractions.
    sweep = combined.withColumn("_turn", -3 * (to_micros(timestamp) + offset) - sign)
    aggregates = dict.fromkeys(sums, F.sum)
    is_in_window = to_micros("earliest") + margin_micros <= to_micros(timestamp)
    return (
        with_running_aggregates(
            sweep, keys, ["_turn", *order[1:]], earliest=F.min, **aggregates
        )
        .filter(sign == 0)
        .select(
            *df.columns,
            *[F.coalesce(name, F.lit(0)).alias(name) for name in sums],
            F.when(is_in_window, F.col("earliest")).alias("earliest"),
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key with their ``position``.

    Spark applies the ``row_number`` limit in every task before the shuffle, so even a very large
    group shuffles only a few rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= count)
