"""Sequential pattern mining of request paths across sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import endpoints
from loglens.functions.arithmetic import floor_div
from loglens.operators.enrich import filter_page_requests
from loglens.operators.joins import broadcast_if_small
from loglens.operators.ordered import find_slice_boundaries, with_slice
from loglens.operators.sessions import (
    REQUEST_ORDER,
    SESSION_GAP,
    SESSION_KEY,
    request_sort_key,
    with_session,
)
from loglens.session import materialize

# prune_redundant_steps() only preserves patterns of up to this many steps.
MAX_STEPS = 4

_SLICES_PER_SEGMENT = 256


def prune_redundant_steps(
    steps: DataFrame, segment_keys: Sequence[Column | str]
) -> DataFrame:
    """Keep only the requests in each segment needed to preserve patterns of up to four paths.

    Any pattern that occurs also occurs with its first two steps as early as possible and its last
    two as late as possible. It is therefore enough to keep each path's next request after any
    path's first request, and its previous request before any path's last request. With ``n``
    paths, at most ``n * (n + 3)`` requests remain regardless of segment length. Pruned segments
    can be concatenated and pruned again.
    """
    segmented = steps.withColumn("_stretch", F.struct(*segment_keys))
    segment_window = Window.partitionBy("_stretch").orderBy(REQUEST_ORDER)
    path_window = Window.partitionBy("_stretch", "path").orderBy(REQUEST_ORDER)
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    paths_started = F.col("_opened")
    paths_ended = F.col("_closed")
    return (
        segmented.repartition("_stretch")
        .withColumns(
            {
                "_first": F.lag("request_id").over(path_window).isNull(),
                "_last": F.lead("request_id").over(path_window).isNull(),
            }
        )
        .withColumns(
            {
                "_opened": F.count_if("_first").over(preceding_window),
                "_closed": F.count_if("_last").over(running_window),
            }
        )
        .withColumn(
            "_idle",
            paths_started.eqNullSafe(F.lag(paths_started).over(path_window))
            & paths_ended.eqNullSafe(F.lead(paths_ended).over(path_window)),
        )
        .filter(~F.col("_idle"))
        .select(steps.columns)
    )


def _prune_sessions(steps: DataFrame, frequent_paths: DataFrame) -> DataFrame:
    """Drop infrequent paths, then prune steps per slice, per segment of slices and per session."""
    frequent_steps = steps.join(
        broadcast_if_small(frequent_paths), "path", "left_semi"
    ).distinct()
    boundaries = find_slice_boundaries(frequent_steps, SESSION_KEY, REQUEST_ORDER)
    pruned = with_slice(frequent_steps, SESSION_KEY, REQUEST_ORDER, boundaries)
    for segment_keys in (
        ["slice"],
        [floor_div(F.col("slice"), _SLICES_PER_SEGMENT)],
        [],
    ):
        pruned = prune_redundant_steps(pruned, [*SESSION_KEY, *segment_keys])
    return pruned.select(steps.columns)


def frequent_sequences(
    logs: DataFrame,
    min_support_pct: int = 2,
    gap: int = SESSION_GAP,
    long_session: int = 500,
) -> DataFrame:
    """Return sequences of two to four paths in at least ``min_support_pct`` percent of sessions.

    PrefixSpan takes each session as one array. To bound the array size, sessions with more than
    ``long_session`` requests are pruned first, without losing any pattern.
    """
    requests = filter_page_requests(logs).select(
        "host", *REQUEST_ORDER, endpoints.path().alias("path")
    )
    steps = materialize(
        with_session(requests.withColumn("size", F.lit(1)), gap, size=F.sum)
    )
    total_sessions = steps.select(SESSION_KEY).distinct().count()
    min_sessions = max(1, -(-total_sessions * min_support_pct // 100))

    sessions_per_path = (
        steps.select(*SESSION_KEY, "path").distinct().groupBy("path").count()
    )
    frequent_paths = materialize(
        sessions_per_path.filter(F.col("count") >= min_sessions).select("path")
    )
    is_long_session = F.col("size") > long_session
    sorted_steps = F.sort_array(F.collect_set(request_sort_key("path")))
    sequences = materialize(
        steps.filter(~is_long_session)
        .unionByName(_prune_sessions(steps.filter(is_long_session), frequent_paths))
        .repartition(*SESSION_KEY)
        .groupBy(SESSION_KEY)
        .agg(
            F.transform(sorted_steps, lambda step: F.array(step["path"])).alias(
                "sequence"
            )
        )
        .select("sequence")
    )

    # PrefixSpan uses ceil(minSupport * count); subtracting 0.5 makes that exactly min_sessions.
    min_support = min(1.0, (min_sessions - 0.5) / max(1, sequences.count()))
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=MAX_STEPS)
    patterns = prefix_span.findFrequentSequentialPatterns(sequences).filter(
        F.size("sequence") > 1
    )
    paths = F.flatten("sequence")
    return patterns.select(
        *[F.get(paths, index).alias(f"step_{index + 1}") for index in range(MAX_STEPS)],
        F.col("freq").alias("sessions"),
        F.try_divide("freq", F.lit(total_sessions)).alias("support"),
    )
