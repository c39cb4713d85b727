"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups that must be co-located are assigned, largest first, to the least-loaded shard. Groups of
equal size are interchangeable, so the heap only needs a histogram of group sizes. The histogram is
small: ``n`` distinct sizes require ``n * n / 2`` bytes of data, so 100 TB has under 15 million. It
is streamed through the heap, and the resulting quotas are joined back to the groups. Shard loads
are identical to those from scheduling each group individually.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import hash_prefix, temp_column_names, with_prefix_sum
from loglens.session import materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    group: str = "text",
) -> DataFrame:
    """Assign rows to shards, adding or replacing the ``size``, ``shard`` and ``slot`` columns.

    The size is the text's UTF-8 byte length plus one, so 1 for null or empty text. Rows with the
    same ``group`` value, including null, share a shard. Shard sizes differ by at most the size of
    the largest group, regardless of text length. Slots are contiguous, zero-based positions within
    a shard, in pseudorandom order. Ties are broken by hash, so results are deterministic. Duplicate
    rows and rows with a null ID each get their own slot. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, size_col, hash_col, shard_col, slot_col = temp_column_names(5)
    digest = F.unhex(F.sha2(F.col(group).cast("string"), 256))
    keyed = docs.withColumns(
        {
            key_col: F.coalesce(digest, F.lit(b"")),
            size_col: F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1,
            hash_col: F.xxhash64(id_col, text_col),
        }
    )
    groups = keyed.groupBy(F.col(key_col).alias("key")).agg(
        F.sum(size_col).alias("size")
    )
    assigned = keyed.join(
        _assign_groups(materialize(groups), num_shards).toDF(key_col, shard_col),
        key_col,
    )
    partition_cols = [F.col(shard_col), hash_prefix(docs.sparkSession, F.col(hash_col))]
    numbered = with_prefix_sum(
        assigned, slot_col, F.lit(1), partition_cols, [F.col(hash_col), F.col(id_col)]
    )
    output_cols = {
        "size": F.col(size_col),
        "shard": F.col(shard_col),
        "slot": F.col(slot_col),
    }
    return numbered.withColumns(output_cols).drop(
        key_col, size_col, hash_col, shard_col, slot_col
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=N`` Parquet partition, with files in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter[int]:
    """Assign each of ``num_groups`` groups of equal ``size`` to the least-loaded shard.

    Updates the ``(load, shard)`` heap in place and returns the number of groups per shard.
    """
    quotas: Counter[int] = Counter()
    if num_groups > len(heap):
        # Greedy assignment would raise the least-loaded shards to a common load. Assign whole
        # groups up to that load in bulk, leaving fewer groups than shards for the loop below.
        prefix_sums = accumulate(load for load, _ in sorted(heap))
        target_load = min(
            (total + size * num_groups) // n for n, total in enumerate(prefix_sums, 1)
        )
        quotas += {shard: (target_load - load) // size for load, shard in heap}
        heap[:] = sorted((load + size * quotas[shard], shard) for load, shard in heap)
    for _ in range(num_groups - quotas.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        quotas[shard] += 1
    return quotas


def _assign_groups(groups: DataFrame, num_shards: int) -> DataFrame:
    """Map each group ``key`` to a shard using its rank among groups of the same ``size``."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            size_counts = zip(batch["size"].to_pylist(), batch["count"].to_pylist())
            quotas = [
                assign_to_least_loaded(heap, size, count) for size, count in size_counts
            ]
            shard_ids = pa.array(
                [list(quota) for quota in quotas], pa.list_(pa.int32())
            )
            rank_limits = [list(accumulate(quota.values())) for quota in quotas]
            yield pa.record_batch(
                {"size": batch["size"], "takers": shard_ids, "limits": rank_limits}
            )

    histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    quotas = histogram.mapInArrow(
        schedule, "size bigint, takers array<int>, limits array<bigint>"
    )
    partition_cols = [
        F.col("size"),
        hash_prefix(groups.sparkSession, F.xxhash64("key")),
    ]
    ranked = with_prefix_sum(
        groups, "rank", F.lit(1), partition_cols, [F.xxhash64("key"), F.col("key")]
    )
    shard_index = F.size(F.filter("limits", lambda limit: limit <= F.col("rank")))
    return materialize(
        ranked.join(quotas, "size").select("key", F.col("takers")[shard_index])
    )
