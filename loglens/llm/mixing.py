"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, a prefix sum assigns every document an interval whose length is its expected
copy count. The intervals are shifted by one random offset, and a document is sampled once for each
integer in its interval, so its copy count is the expected value rounded up or down. Documents of
similar size are adjacent, which limits the rounding error in words to about one document's size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import (
    WORD_PATTERN,
    count_matches,
    hash_prefix,
    temp_column_names,
    sanitize_text,
    with_prefix_sum,
)
from loglens.operators.joins import broadcast_if_small
from loglens.session import materialize

# Weights keyed by source, or a sequence cycled over the sources in ascending order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Expected copy counts are fixed-point values with this many fractional bits, which makes sums
# order-independent. This allows 500 billion copies per source without overflow.
_FRACTION_BITS = 24
_CLASSES_PER_DOUBLING = 32


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add or replace the ``size``, ``source_size``, ``target`` and ``copies`` columns.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources
    by weight (see :func:`compute_source_targets`). Copies per document are capped at ``max_copies``.

    A null source is treated as its own source. Null or empty text has size 0, and a source with no
    words gets no copies. Documents are never split or truncated. Duplicate rows and rows with a
    null ID each count as a document. Ties are broken by hashing ``seed``, ID and text, so results
    are deterministic regardless of partitioning. Empty input produces empty output.
    """
    key_col, size_col, hash_col, totals_col, offset_col = temp_column_names(5)
    df = docs.withColumns(
        {
            key_col: F.struct(F.col(source).cast("string").alias("source")),
            size_col: count_matches(sanitize_text(text), WORD_PATTERN),
            hash_col: F.xxhash64(F.lit(seed), doc_id, text),
        }
    )
    sizes_df = df.groupBy(F.col(key_col)["source"].alias("source")).agg(
        F.sum(size_col).alias("source_size")
    )
    targets_df = compute_source_targets(sizes_df, weights, share, max_copies).select(
        F.struct("source").alias(key_col),
        F.struct("source_size", "target").alias(totals_col),
    )
    df = df.join(broadcast_if_small(targets_df), key_col)

    source_size = F.col(totals_col)["source_size"]
    target = F.col(totals_col)["target"]
    rate = F.coalesce(F.try_divide(target, source_size), F.lit(0))
    expected = F.round(rate * (1 << _FRACTION_BITS)).cast("long")
    size_class = F.floor(F.log2(F.col(size_col) + 1) * _CLASSES_PER_DOUBLING)
    partition_keys = [
        F.col(key_col),
        size_class,
        hash_prefix(docs.sparkSession, F.col(hash_col)),
    ]
    offsets_df = with_prefix_sum(
        df, offset_col, expected, partition_keys, [F.col(hash_col), F.col(doc_id)]
    )

    start = F.col(offset_col) + F.pmod(
        F.xxhash64(F.lit(seed), key_col), 1 << _FRACTION_BITS
    )
    sample_count = F.shiftright(start + expected, _FRACTION_BITS) - F.shiftright(
        start, _FRACTION_BITS
    )
    copies = sample_count.cast("int")
    output_cols = {
        "size": F.col(size_col),
        "source_size": source_size,
        "target": target,
        "copies": copies,
    }
    return offsets_df.withColumns(output_cols).drop(
        key_col, size_col, hash_col, totals_col, offset_col
    )


def replicate_rows(plan_df: DataFrame) -> DataFrame:
    """Build the mix by repeating each row from :func:`plan_mix` ``copies`` times."""
    [copy_col] = temp_column_names(1)
    return plan_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_col)


def compute_source_targets(
    sizes_df: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute the ``target`` word count for each ``source``, given its ``source_size``.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by
    weight until no target exceeds its cap. Sources missing from a weight mapping get weight 0.
    Sources are never collected to the driver, so this scales to one source per website.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies < 0:
        raise ValueError(
            "a mix needs weights, and no weight, share or limit may be negative"
        )
    sources_df = _with_weights(materialize(sizes_df), weights)
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources_df.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            target = F.least(weight * scale, cap).alias("target")
            return sources_df.select("source", "source_size", target)
        scale = next_scale


def _with_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sizes_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    order = source.asc_nulls_last()
    partitioned_df = materialize(
        sizes_df.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    ranked_df = with_prefix_sum(
        partitioned_df, "rank", F.lit(1), [F.lit(0), F.col("part")], [order]
    )
    weight_cycle = F.lit([float(weight) for weight in weights])
    return materialize(
        ranked_df.withColumn("weight", weight_cycle[F.col("rank") % len(weights)])
    )
