"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Sketch each text per size band, and group the signatures of the sketch segments.
2. Apply prefix filtering: keep only as many of a text's rarest signatures as the pigeonhole
   principle requires. Most texts then share none, even if they contain common boilerplate.
3. Put texts that still share a signature into a candidate *group*, keyed by the first text with
   that signature. Within a group, filter by Hamming distance and verify against the shingle sets.
4. Emit edges to local component roots from each task, and merge them into connected components.

Pairs are never materialized, so a cluster of exact or near duplicates has linear cost. Only a
cluster of texts just below the similarity threshold needs an all-pairs comparison, done in tiles.
Texts and shingles are identified by 64-bit hashes; a text's hash is its ``node``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.arrays import hash_bucket, concat_ranges, find_run_starts, mix64
from loglens.llm.columns import temp_column_names, limit_arrow_batch_size, sanitize_text
from loglens.llm.groups import replicate_to_tiles, with_component, with_component_id
from loglens.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Router,
    to_arrow_table,
    deliver,
    concat_pieces,
    chunk_batches,
    downcast,
    make_message,
)
from loglens.llm.parity_sketch import ShingleSets
from loglens.llm.sieve import split_by_bloom_filter
from loglens.operators.graphs import connected_components
from loglens.operators.joins import fits_broadcast, skew_join_summary, with_group_totals
from loglens.session import materialize, scratch_tables

# Signatures shared by at least this many texts in a chunk are hot keys. They are pre-aggregated
# map-side instead of being shuffled as one posting per text.
_FREQUENT_SIGNATURE_THRESHOLD = 8
# Fixed weight added to each text's byte size, so that many short texts cannot overload a tile.
_TEXT_OVERHEAD = 2048

# A text's position (``place``) packs its chunk id with its index in the chunk, which takes this
# many bits. Postings reference texts by position, which needs a quarter of the space of a hash.
_POSITION_BITS = 24

# Each row counts a text's ``n`` signatures with the same frequency bucket and minimum position.
_SHARED_SIGNATURES_SCHEMA = "node bigint, place bigint, visiting boolean, commonness int, least bigint, n bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words is a single shingle. A null or blank text has no shingles and no links. Texts are never
    truncated. The byte sizes control how much text a task processes at a time, and ``fan_out`` how
    many tasks it writes to. Neither affects the result.
    """

    percent: int = 80
    width: int = 5
    chunk_bytes: int = 16 << 20
    block_bytes: int = 2 << 20
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")
        if not 0 < self.chunk_bytes <= 8 << _POSITION_BITS:
            raise ValueError("a chunk can have at most 128 MB")

    def classes(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

        Links depend only on the text, and the threshold is inclusive. Duplicate rows get the same
        result. A row with a null id belongs to its component but does not determine its id; if all
        ids in a component are null, so is ``component_id``. Other columns are ignored, and empty
        input gives empty output.
        """
        labelled = with_component_id(self._components(docs, doc_id, text))
        return labelled.select(F.col("id").alias(doc_id), "n_shingles", "component_id")

    def keep_one(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the minimum id (nulls last) per component.

        Rows without words belong to no component and are all kept. The columns are unchanged.
        """
        df = self._components(docs, doc_id, text).where(F.col("component").isNotNull())
        sort_key = F.struct(F.col("id").isNull().alias("nameless"), "id", "node")
        ranked = with_group_totals(
            df, ["component"], best=F.min(sort_key), rivals=F.count("*")
        )
        best_count = F.count_if(sort_key == F.col("best")).alias("winners")
        duplicates = materialize(
            ranked.where("rivals > 1").groupBy("node", "best").agg(best_count)
        )

        node_col, result_col = temp_column_names(2)
        lookup = duplicates.select("node", F.struct("best.id", "winners")).toDF(
            node_col, result_col
        )
        best_count = F.col(result_col)["winners"]
        best_id = F.col(result_col)["id"]
        joined = _join_lookup(
            docs.withColumn(node_col, F.xxhash64(sanitize_text(text))), lookup
        )
        deduped = joined.where(
            best_count.isNull() | (best_count > 0) & F.col(doc_id).eqNullSafe(best_id)
        )
        if not duplicates.where("winners > 1").isEmpty():
            is_tied = F.coalesce(best_count > 1, F.lit(False))
            deduped = deduped.where(~is_tied).union(
                deduped.where(is_tied).dropDuplicates([node_col])
            )
        return deduped.drop(node_col, result_col)

    def _components(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        """Return ``id``, ``node``, ``n_shingles`` and ``component`` (null without shingles)."""
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            F.col(doc_id).alias("id"), sanitize_text(text).alias("text")
        )
        texts = texts.withColumn("node", F.xxhash64("text"))
        with scratch_tables(docs.sparkSession) as store:
            text_stats = store(self._measure(texts))
            num_partitions = (
                text_stats.agg(F.sum("bytes")).first()[0] or 0
            ) // self.chunk_bytes + 1
            route = Router(num_partitions, self.fan_out)
            postings = route.forward("postings", self._post_signatures(texts, route))[
                -1
            ]
            frequencies = route.forward(
                "shared",
                deliver(partial(_count_signature_frequencies, route), postings),
            )[-1]
            shared = deliver(
                _list_shared_signatures, frequencies, schema=_SHARED_SIGNATURES_SCHEMA
            )
            members = store(
                _merge_groups(store(_select_rarest_groups(shared, text_stats)))
            )
            components = self._connect(
                members, store(_fetch_member_texts(members, texts)), store
            )
            component = F.when(F.col("n_shingles") > 0, F.col("component")).alias(
                "component"
            )
            result = with_component(text_stats, components).select(
                "id", "node", "n_shingles", component
            )
            return materialize(result)

    def _measure(self, texts: DataFrame) -> DataFrame:
        @F.arrow_udf("n_shingles bigint, spare_at_home bigint, spare_visiting bigint")
        def compute_stats(batch: pa.Array) -> pa.Array:
            shingles = ShingleSets(batch, self.width)
            spare_counts = [
                shingles.signatures(self.percent, secondary).spare
                for secondary in (False, True)
            ]
            names = ["n_shingles", "spare_at_home", "spare_visiting"]
            return pa.StructArray.from_arrays([shingles.sizes, *spare_counts], names)

        stats = texts.withColumns(
            {"bytes": F.octet_length("text"), "sizes": compute_stats("text")}
        )
        return stats.select("id", "node", "bytes", "sizes.*")

    def _post_signatures(self, texts: DataFrame, route: Router) -> DataFrame:
        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk_index, chunk in enumerate(
                chunk_batches(batches, self.chunk_bytes)
            ):
                chunk_id = TaskContext.get().partitionId() << 14 | chunk_index
                postings = concat_pieces(
                    arrays for batch in chunk for arrays in self._sign(batch)
                )
                yield from to_arrow_table(
                    _route_postings(*postings, route, chunk_id)
                ).to_batches()

        # Sort so that duplicates are adjacent and a retried task emits the same messages.
        return (
            texts.select("node", "text")
            .sortWithinPartitions("node")
            .mapInArrow(emit_postings, MESSAGE_SCHEMA)
        )

    def _sign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        batch = batch.take(find_run_starts(batch["node"].to_numpy()))
        shingles = ShingleSets(batch["text"], self.width)
        for secondary in (False, True):
            text_indices, keys, _ = shingles.signatures(self.percent, secondary)
            yield keys, batch["node"].to_numpy()[text_indices], np.full(
                len(keys), secondary
            )

    def _connect(
        self,
        members: DataFrame,
        texts: DataFrame,
        store: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Compute connected components from the links within each candidate group."""

        def compare_tile(tile: pa.Table) -> pa.Table:
            return self._link(tile)

        def find_edges(tiles: DataFrame) -> DataFrame:
            joined = tiles.select("group", "low", "high", "node", "component").join(
                texts, "node"
            )
            return joined.groupBy("group", "low", "high").applyInArrow(
                compare_tile, "a long, b long"
            )

        # Hash large groups into blocks with two salts, which almost always connects the duplicates.
        num_blocks = F.ceil(F.col("group_weight") / self.block_bytes)
        salts = F.sequence(F.lit(1), F.least(num_blocks, F.lit(2)))
        salted = members.withColumn("low", F.explode(salts))
        block = F.pmod(F.xxhash64("node", "low"), num_blocks)
        edges = find_edges(
            salted.withColumns({"high": block, "component": F.col("node")})
        )
        components = connected_components(edges)

        # Any missed link must involve a member outside its group's largest component.
        large_groups = store(with_component(members.where(num_blocks > 1), components))
        sizes = large_groups.groupBy("group", "component").count()
        largest = F.max(F.struct("count", "component"))["component"]
        stats = sizes.groupBy("group").agg(
            largest.alias("main"), F.count("*").alias("components")
        )
        unresolved = store(
            skew_join_summary(large_groups, stats.where("components > 1"), ["group"])
        )
        if unresolved.isEmpty():
            return components
        outside_largest = F.col("component") != F.col("main")
        tiles = replicate_to_tiles(
            unresolved, outside_largest, F.col("weight"), self.block_bytes
        )
        return connected_components(find_edges(tiles).union(components))

    def _link(self, tile: pa.Table) -> pa.Table:
        """Return edges from each component in a tile to the minimum component it connects to."""
        shingles = ShingleSets(tile["text"].combine_chunks(), self.width)
        sketches = shingles.folded()
        sizes = shingles.sizes
        initial = tile["component"].to_numpy()
        labels = initial.copy()
        for i in range(len(tile) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            max_diffs = (
                (100 - self.percent)
                * (sizes[i] + sizes[candidates])
                // (100 + self.percent)
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            is_close = (distances <= max_diffs) & (
                abs(sizes[candidates] - sizes[i]) <= max_diffs
            )
            for j, max_diff in zip(candidates[is_close], max_diffs[is_close]):
                if labels[j] != labels[i] and shingles.difference(i, j) <= max_diff:
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low
        return pa.table(
            {"a": initial[initial != labels], "b": labels[initial != labels]}
        )


def _fetch_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each member's text once. Duplicates are combined before the shuffle to avoid skew."""
    bloom_hits, _ = split_by_bloom_filter(texts.select("node", "text"), members, "node")
    return bloom_hits.dropDuplicates(["node"]).join(members, "node", "left_semi")


def _join_lookup(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join a materialized key-value ``lookup``, avoiding a shuffle of unmatched documents."""
    key, value = lookup.columns
    if fits_broadcast(lookup):
        return docs.join(F.broadcast(lookup), key, "left")
    bloom_hits, bloom_misses = split_by_bloom_filter(docs, lookup, key)
    [right_key] = temp_column_names(1)
    joined = bloom_hits.join(
        lookup.toDF(right_key, value), F.col(key) == F.col(right_key), "left"
    )
    return joined.drop(right_key).union(bloom_misses.withColumn(value, F.lit(None)))


def _route_postings(
    keys: np.ndarray,
    nodes: np.ndarray,
    secondary: np.ndarray,
    route: Router,
    chunk_id: int,
) -> Iterator[tuple]:
    """Partition postings by signature, and send their nodes to the chunk's reply partition."""
    node_indices, nodes = pd.factorize(nodes)
    hot_rows = _find_repeated_keys(keys, _FREQUENT_SIGNATURE_THRESHOLD)
    starts = find_run_starts(keys[hot_rows])
    [reply_partition] = _home_partitions(np.array([chunk_id]), route)
    yield make_message(
        "holders",
        reply_partition,
        chunk_id,
        nodes,
        starts,
        node_indices[hot_rows],
        secondary[hot_rows],
    )

    # Collapse each hot key into its first posting, tagged with a count and a 1-based hot key id.
    counts = np.ones(len(keys), np.uint32)
    hot_ids = np.zeros(len(keys), np.uint32)
    counts[hot_rows], first_rows = 0, hot_rows[starts]
    counts[first_rows] = np.diff(starts, append=len(hot_rows))
    hot_ids[first_rows] = np.arange(len(first_rows)) + 1
    node_indices[first_rows] = np.minimum.reduceat(node_indices[hot_rows], starts)
    rows = np.flatnonzero(counts)[np.argsort(keys[counts > 0])]
    keys = keys[rows]
    positions = node_indices[rows] | chunk_id << _POSITION_BITS
    columns = (
        keys,
        positions,
        secondary[rows],
        downcast(hot_ids[rows]),
        downcast(counts[rows]),
    )
    yield from route.send(
        "postings", hash_bucket(keys, route.destinations), chunk_id, *columns
    )


def _home_partitions(chunk_ids: np.ndarray, route: Router) -> np.ndarray:
    return hash_bucket(mix64(chunk_ids.astype(np.uint64)), route.destinations)


def _find_repeated_keys(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return the indices of keys that occur at least ``min_count`` times, sorted by key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    in_run = np.zeros(len(keys), bool)
    starts = np.flatnonzero(
        sorted_keys[min_count - 1 :] == sorted_keys[: 1 - min_count]
    )
    for offset in range(min_count):
        in_run[starts + offset] = True
    return order[in_run]


def _count_signature_frequencies(route: Router, part: Inbox) -> Iterator[tuple]:
    """Compute the log-scale document frequency of each signature shared by multiple texts."""
    yield from part.other_than("postings")
    if not (postings := part.columns("postings")):
        return
    keys, _, _, hot_ids, _ = postings
    shared_rows = np.union1d(_find_repeated_keys(keys, 2), np.flatnonzero(hot_ids))
    shared_rows = shared_rows[np.argsort(keys[shared_rows])]
    keys, positions, secondary, hot_ids, counts = (
        column[shared_rows] for column in postings
    )
    starts = find_run_starts(keys)
    lengths = np.diff(starts, append=len(keys))
    doc_freqs = np.add.reduceat(counts, starts, dtype=float)
    log_freqs = np.repeat(np.frexp(doc_freqs - 1)[1], lengths)
    min_positions = np.repeat(np.minimum.reduceat(positions, starts), lengths)
    order = np.lexsort((min_positions, positions))
    columns = [
        column[order]
        for column in (positions, secondary, hot_ids, log_freqs, min_positions)
    ]
    reply_partitions = _home_partitions(positions[order] >> _POSITION_BITS, route)
    yield from route.send("shared", reply_partitions, part.address, *columns)


def _list_shared_signatures(home: Inbox) -> pa.Table:
    """Expand hot keys back to their texts, and count each text's shared signatures.

    Counts are grouped by size band, frequency bucket and minimum position.
    """
    replies = home.columns("shared") or [np.zeros(0, np.int64)] * 5
    chunks = []
    for chunk_id, (nodes, starts, members, members_secondary) in home.open(
        "holders"
    ).items():
        base, in_chunk = (
            chunk_id << _POSITION_BITS,
            replies[0] >> _POSITION_BITS == chunk_id,
        )
        positions, secondary, hot_ids, log_freqs, min_positions = (
            column[in_chunk] for column in replies
        )
        single_rows = np.flatnonzero(hot_ids == 0)
        hot_rows = np.flatnonzero(hot_ids)
        sizes = np.diff(starts, append=len(members))[hot_ids[hot_rows] - 1]
        member_rows = concat_ranges(starts[hot_ids[hot_rows] - 1], sizes)
        node_indices = np.append(positions[single_rows] - base, members[member_rows])
        secondary = np.append(
            secondary[single_rows], members_secondary[member_rows]
        ).astype(bool)
        reply_rows = np.append(single_rows, np.repeat(hot_rows, sizes))
        signature_stats = (
            log_freqs[reply_rows].astype(np.int32),
            min_positions[reply_rows],
        )
        chunks.append(
            (nodes[node_indices], node_indices + base, secondary, *signature_stats)
        )
    table = pa.table(
        concat_pieces(chunks), ["node", "place", "visiting", "commonness", "least"]
    )
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "n"})


def _select_rarest_groups(shared: DataFrame, text_stats: DataFrame) -> DataFrame:
    """Return each node's groups after dropping as many frequent signatures as is safe."""
    band_window = Window.partitionBy("node", "place", "visiting")
    frequency_window = band_window.orderBy(F.desc("commonness"), "least")
    spare_count = F.when(F.col("visiting"), F.col("spare_visiting")).otherwise(
        F.col("spare_at_home")
    )
    return (
        shared.join(text_stats.drop("id").dropDuplicates(["node"]), "node")
        .withColumn("needed", F.sum("n").over(frequency_window) > spare_count)
        .where("needed")
        .select("least", "node", "place", F.col("bytes") + _TEXT_OVERHEAD)
        .toDF("group", "node", "place", "weight")
        .distinct()
    )


def _merge_groups(members: DataFrame) -> DataFrame:
    """Merge each group into the minimum group of the text it is keyed by, and add ``group_weight``.

    Near duplicates share many small groups, and would otherwise be shuffled to each of them.
    """
    targets = members.groupBy(F.col("place").alias("group")).agg(
        F.min("group").alias("home")
    )
    joined = skew_join_summary(members, targets, ["group"], "left")
    merged = joined.select(
        F.least("group", "home").alias("group"), "node", "weight"
    ).distinct()
    weighted = with_group_totals(merged, ["group"], group_weight=F.sum("weight"))
    return weighted.where(F.col("group_weight") > F.col("weight"))
