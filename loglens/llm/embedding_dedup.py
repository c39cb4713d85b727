"""Embedding deduplication using spherical k-means cells and blocked cosine similarity.

A vector's *primary* cell is that of its nearest centroid. Two similar vectors with different
primary cells lie on opposite sides of the cell boundary, so one of them is within half their
distance of it. Each vector is therefore also replicated to every *secondary* cell whose boundary
is that close, so no match is missed.

Identical vectors are collapsed into one ``node``, keyed by a 64-bit hash. Large cells are compared
in tiles, and each tile emits link counts and edges to component roots rather than all pairs.

Candidates are first filtered using int8-quantized *codes*. A full vector is shuffled only to the
cells where its code is close enough to another, allowing for quantization error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loglens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from loglens.llm.columns import limit_arrow_batch_size
from loglens.llm.groups import replicate_to_tiles, with_component, with_component_id
from loglens.llm.sieve import split_by_bloom_filter
from loglens.operators.graphs import connected_components
from loglens.session import materialize, scratch_tables

_ITERATIONS = 10
_ROWS_PER_CENTROID = 16
_ROWS_PER_PRODUCT = 1024
_ROUNDING_TOLERANCE = 1e-7
_INT8_MAX = 127


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Centroids are fitted on a sample of at most ``sample_values`` vector elements. Their number is
    chosen so that the largest label has about ``cell_rows`` rows per cell. Every vector is then
    assigned and compared, so the size settings affect performance but not the result.
    """

    threshold: float = 0.98
    cell_rows: int = 1024
    block_rows: int = 2048
    sample_values: int = 1 << 22
    max_cells: int = 4096

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError("the threshold is a cosine, from -1 to 1")

    def groups(
        self,
        df: DataFrame,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
        label: str | None = "label",
    ) -> DataFrame:
        """Return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

        ``n_links`` counts the other rows linked directly. ``component_id`` is the minimum id in the
        connected component, and rows with that id are kept. If ``label`` is None, all rows are
        compared. A row has no links if its label is null, or if its vector is null, empty, all
        zeros or contains a null or non-finite value. Vectors of different dimensions never link.
        The threshold is inclusive.

        Duplicate rows link to each other and get the same result. A row with a null id links
        normally but is never kept. Other columns are ignored, and empty input gives empty output.
        """
        limit_arrow_batch_size(df.sparkSession)
        df = df.select(vec_id, embedding, label or F.lit(0)).toDF(
            "id", "vector", "label"
        )
        is_valid = F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector"))
        df = df.withColumn("node", F.when(is_valid, F.xxhash64("label", "vector")))
        with scratch_tables(df.sparkSession) as store:
            nodes = store(
                df.filter(is_valid).groupBy("node", "label", "vector").count()
            )
            assigned = store(self._place(nodes))
            candidates = store(
                self._screen_cells(assigned).join(assigned.drop("label"), "node")
            )
            bloom_hits, _ = split_by_bloom_filter(nodes, candidates, "node")
            matches = store(
                self._compare_cells(store(bloom_hits.join(candidates, "node")))
            )
            components = connected_components(
                matches.select("node", "leader").toDF("a", "b")
            )
            counts = matches.select("node", "links").union(
                nodes.select("node", F.col("count") - 1)
            )
            link_counts = counts.groupBy("node").agg(F.sum("links").alias("n_links"))
            linked = materialize(with_component(link_counts, components))
        return with_component_id(
            df.select("id", "node").join(linked, "node", "left")
        ).select(
            F.col("id").alias(vec_id),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "component_id",
            (F.col("id") == F.col("component_id")).eqNullSafe(True).alias("kept"),
        )

    def _fit_centroids(self, nodes: DataFrame) -> np.ndarray:
        aggs = F.count("*").alias("n"), F.max(F.size("vector")).alias("d")
        label_stats = nodes.groupBy("label").agg(*aggs)
        total, max_label_rows, dim = label_stats.agg(
            F.sum("n"), F.max("n"), F.max("d")
        ).first()
        if not total:
            return np.ones((1, 1))
        target_cells = min(math.ceil(max_label_rows / self.cell_rows), self.max_cells)
        sample_size = max(self.sample_values // dim, 1)
        sampled = (
            nodes.filter(F.pmod("node", total) < sample_size)
            .select("vector")
            .limit(sample_size)
        )
        sample_vectors = _normalize_vectors(
            sampled.toArrow()["vector"].combine_chunks(), dim
        )
        num_cells = min(target_cells, len(sample_vectors) // _ROWS_PER_CENTROID)
        return (
            spherical_k_means(sample_vectors, num_cells)
            if num_cells
            else np.eye(1, dim)
        )

    def _place(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` with its ``label``, ``code`` and ``cells``, primary cell first."""
        centroids = self._fit_centroids(nodes)
        margin = math.sqrt(2 - 2 * self.threshold) / 2

        def assign_cells(vectors: pa.Array) -> pa.Array:
            cosines = _normalize_vectors(vectors, centroids.shape[1]) @ centroids.T
            rows = np.arange(len(vectors))
            primary = cosines.argmax(axis=1)
            dists = np.sqrt(np.maximum(2 - 2 * centroids[primary] @ centroids.T, 0))
            is_secondary = (
                cosines[rows, primary, None] - cosines
                <= margin * dists + _ROUNDING_TOLERANCE
            )
            is_secondary[rows, primary] = False
            offsets = lengths_to_offsets(is_secondary.sum(axis=1))
            cells = np.insert(np.nonzero(is_secondary)[1], offsets[:-1], primary)
            return pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), cells.astype(np.int32)
            )

        @F.arrow_udf("code binary, cells array<int>")
        def index_vectors(vectors: pa.Array) -> pa.Array:
            starts = range(0, len(vectors), _ROWS_PER_PRODUCT)
            chunks = [vectors.slice(start, _ROWS_PER_PRODUCT) for start in starts]
            cells = pa.concat_arrays([assign_cells(chunk) for chunk in chunks])
            return pa.StructArray.from_arrays(
                [_quantize_vectors(vectors), cells], ["code", "cells"]
            )

        return nodes.withColumn("place", index_vectors("vector")).select(
            "node", "label", "place.*"
        )

    def _screen_cells(self, assigned: DataFrame) -> DataFrame:
        """Return each ``node`` and ``cell`` where the quantized codes cannot rule out a link."""

        def filter_tile(tile: pa.Table) -> pa.Table:
            return tile.select(["node", "cell"]).take(self._suspects(tile))

        members = assigned.withColumn("cell", F.explode("cells"))
        return (
            self._tiles(members, "code")
            .applyInArrow(filter_tile, "node bigint, cell int")
            .distinct()
        )

    def _suspects(self, tile: pa.Table) -> np.ndarray:
        """Return the indices of candidate rows, whose codes are close enough to another to link."""
        data, _ = flatten_bytes(tile["code"].combine_chunks())
        codes = data.view(np.int8).reshape(len(tile), -1).astype(float)
        norms = np.linalg.norm(codes, axis=1, keepdims=True)
        # Quantization changes each element by at most 0.5, which bounds the angular error.
        max_error = math.asin(min(math.sqrt(codes.shape[1]) / 2 / norms.min(), 1))
        min_cosine = (
            math.cos(min(math.acos(self.threshold) + 2 * max_error, math.pi))
            - _ROUNDING_TOLERANCE
        )
        unit_codes, (left, right) = codes / norms, _split_tile(tile)
        is_close = (unit_codes[left] @ unit_codes[right].T >= min_cosine) & (
            left[:, None] != right
        )
        return np.union1d(left[is_close.any(axis=1)], right[is_close.any(axis=0)])

    def _tiles(self, members: DataFrame, *extra_cols: str) -> GroupedData:
        """Group each ``cell`` into tiles that pair its primary members with all other members."""
        members = members.withColumn(
            "group", F.struct("label", F.length("code"), "cell")
        )
        tiles = replicate_to_tiles(
            members, F.col("cell") == F.col("cells")[0], F.lit(1), self.block_rows
        )
        tile_keys = ["group", "low", "high"]
        return tiles.select(*tile_keys, "block", "node", "cell", *extra_cols).groupBy(
            tile_keys
        )

    def _compare_cells(self, members: DataFrame) -> DataFrame:
        def compare_tile(tile: pa.Table) -> pa.Table:
            adjacency = self._links(tile)
            nodes = tile["node"].to_numpy()
            counts = np.einsum("ij,j->i", adjacency, tile["count"].to_numpy())
            result = pa.table(
                {
                    "node": nodes,
                    "links": counts,
                    "leader": _find_component_roots(adjacency, nodes),
                }
            )
            return result.filter(counts > 0)

        tiles = self._tiles(members, "vector", "count", "cells")
        return tiles.applyInArrow(
            compare_tile, "node bigint, links bigint, leader bigint"
        )

    def _links(self, tile: pa.Table) -> np.ndarray:
        """Return the symmetric adjacency matrix of the links owned exclusively by this tile."""
        vectors, (left, right) = tile["vector"].combine_chunks(), _split_tile(tile)
        unit_vectors = _normalize_vectors(vectors, len(vectors[0]))
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= self.threshold

        # Vectors replicated to each other's cells are compared twice; count only the lower cell.
        cell_lists = tile["cells"].combine_chunks()
        cells = cell_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(cell_lists.value_lengths().to_numpy())
        in_lower_cell = np.zeros((len(tile), cells.max() + 1), bool)
        in_lower_cell[parent_indices(offsets), cells] = cells < tile["cell"][0].as_py()
        is_similar &= ~in_lower_cell[np.ix_(left, cells[offsets[right]])]

        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = is_similar
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T


def spherical_k_means(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit ``k`` unit centroids to unit vectors using Lloyd's algorithm with cosine similarity."""
    centroids = unit_vectors[
        np.random.default_rng(0).choice(len(unit_vectors), k, replace=False)
    ]
    chunks = np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) / _ROWS_PER_PRODUCT)
    )
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return a matrix of L2-normalized vectors, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    indices = concat_ranges(
        np.arange(len(vectors)) * dim, vectors.value_lengths().to_numpy()
    )
    matrix.ravel()[indices] = vectors.flatten().to_numpy()
    # Scale first to avoid overflow or underflow when squaring extreme values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _quantize_vectors(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to int8, scaling its maximum absolute value to the full range."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    offsets = lengths_to_offsets(lengths)
    max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    quantized = np.rint(values / max_abs * _INT8_MAX).astype(np.int8)
    return to_binary_array(quantized, offsets).cast(pa.binary())


def _split_tile(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's low and high blocks."""
    blocks = tile["block"].to_numpy()
    return [np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")]


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's connected component, using breadth-first search."""
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
