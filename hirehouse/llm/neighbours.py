"""Approximate nearest neighbour search (Euclidean) over one-bit codes (see ``bit_codes``).

The index is partitioned into shards and the queries into blocks, and each task scans one shard for
one block. It estimates all distances from the codes, and computes an exact distance only if the
estimate's lower bound does not exceed the query's current k-th smallest distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.llm import arrays
from hirehouse.llm.bit_codes import QuantizedVectors, Quantizer
from hirehouse.llm.cluster import prepare_workers

# Target number of vector components per task, for the index and the queries separately.
# Each task processes them in tiles of TILE_QUERIES x TILE_CODES.
COMPONENTS_PER_TASK = 2**22
TILE_QUERIES = 128
TILE_CODES = 2048
PAIRS_AT_ONCE = 4096
MIN_BITS = 256
FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


@dataclass(frozen=True)
class VectorIndex:
    """``size`` rows of ``[vec_id, embedding, signs, radius, alignment]``, and their quantizer."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, bits: int | None = None, seed: int = 0
) -> VectorIndex:
    """Quantize the valid rows of ``[vec_id, embedding]`` relative to their centroid.

    A row is dropped if its id or vector is null, or if the vector is empty, is all zeros, contains
    a null or non-finite value, or does not have the most common dimension. Duplicate rows are all
    indexed. Other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, size = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimensions
    )
    centroid = np.zeros(dimensions)
    for pos, mean in (
        valid_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .avg("col")
        .collect()
    ):
        centroid[pos] = mean
    quantizer = Quantizer(
        centroid, bits or max(MIN_BITS, 64 * math.ceil(dimensions / 64)), seed
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, radius, alignment = quantizer.encode(
                _to_matrix(batch["embedding"], dimensions)
            )
            packed_signs = arrays.pack_binary(
                signs.ravel(), np.arange(len(batch) + 1) * signs.shape[1]
            )
            names = [*batch.schema.names, *QuantizedVectors._fields]
            yield pa.record_batch(
                [*batch.columns, packed_signs, radius, alignment], names=names
            )

    index_schema = "vec_id long, embedding array<double>, signs binary, radius double, alignment float"
    return VectorIndex(
        valid_vectors.mapInArrow(encode_batches, index_schema), size, quantizer
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, margin: float = 2.5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``[vec_id, embedding]`` query.

    Returns ``[query_id, rank, vec_id, score]``. ``score`` is the exact distance in double
    precision, with ties broken by the smaller id. Rows with the query's own id are excluded.
    ``margin`` is the error bound in standard deviations; a larger value reranks more candidates
    and improves recall.

    Queries that would be invalid as index rows are dropped. Queries are deduplicated by id, keeping
    the lexicographically smallest vector. An empty index or query set returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    quantizer = index.quantizer
    unique_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == len(quantizer.centre))
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("embedding").alias("query"))
    )
    vectors_per_task = max(1, COMPONENTS_PER_TASK // len(quantizer.centre))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, 1 + index.size // vectors_per_task)
    n_blocks = 1 + unique_queries.count() // vectors_per_task

    def scan_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = _scan(shard, block, quantizer, k, margin) if len(shard) else []
        return pa.concat_tables([FOUND.empty_table(), *results])

    index_shards = index.rows.withColumns(
        {"shard": _hash_bucket("vec_id", n_shards), "block": _explode_buckets(n_blocks)}
    )
    query_blocks = unique_queries.withColumns(
        {
            "shard": _explode_buckets(n_shards),
            "block": _hash_bucket("query_id", n_blocks),
        }
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        index_shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(scan_shard, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


class _TopKNeighbours:
    """Running top-``k`` neighbours for a batch of queries. Empty slots have infinite distance."""

    def __init__(self, queries: np.ndarray, k: int):
        self._queries = queries
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def rerank(
        self, candidate_mask: np.ndarray, vectors: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update the top ``k`` with exact distances for the pairs in a queries x vectors mask."""
        n_queries, k = self.ids.shape
        pairs = np.argwhere(candidate_mask)
        for start in range(0, len(pairs), PAIRS_AT_ONCE):
            query_idx, vector_idx = pairs[start : start + PAIRS_AT_ONCE].T
            exact_distances = np.sqrt(
                np.square(self._queries[query_idx] - vectors[vector_idx]).sum(axis=1)
            )
            merged_query_idx = np.concatenate(
                [np.repeat(np.arange(n_queries), k), query_idx]
            )
            merged_distances = np.concatenate([self.distances.ravel(), exact_distances])
            merged_ids = np.concatenate([self.ids.ravel(), ids[vector_idx]])
            order = np.lexsort((merged_ids, merged_distances, merged_query_idx))
            top_k = order[
                arrays.lengths_to_offsets(np.bincount(merged_query_idx))[:-1, None]
                + np.arange(k)
            ]
            self.distances, self.ids = merged_distances[top_k], merged_ids[top_k]


def _scan(
    shard: pa.Table, block: pa.Table, quantizer: Quantizer, k: int, margin: float
) -> Iterator[pa.Table]:
    dimensions = len(quantizer.centre)
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], dimensions)
    signs = arrays.unpack_binary(shard["signs"], np.uint8)[0].reshape(len(shard), -1)
    codes = QuantizedVectors(
        signs, shard["radius"].to_numpy(), shard["alignment"].to_numpy()
    )
    for tile in block.to_batches(TILE_QUERIES):
        query_ids = tile["query_id"].to_numpy()
        queries = _to_matrix(tile["query"], dimensions)
        rotated = quantizer.rotate(queries)
        top_k = _TopKNeighbours(queries, k)
        for start in range(0, len(ids), TILE_CODES):
            code_slice = slice(start, start + TILE_CODES)
            sq_distances, stddev = quantizer.estimate(
                *rotated, QuantizedVectors(*(c[code_slice] for c in codes))
            )
            lower_bounds = np.where(
                query_ids[:, None] == ids[code_slice],
                np.nan,
                sq_distances - margin * stddev,
            )
            # Rerank the k smallest lower bounds first to tighten the pruning threshold.
            priority_mask = np.zeros(lower_bounds.shape, bool)
            priority_idx = np.argpartition(
                lower_bounds, min(k, lower_bounds.shape[1]) - 1, axis=1
            )[:, :k]
            np.put_along_axis(priority_mask, priority_idx, True, axis=1)
            for pass_mask in (priority_mask, ~priority_mask):
                is_candidate = lower_bounds <= top_k.distances[:, -1:] ** 2 * (1 + 1e-9)
                top_k.rerank(
                    pass_mask & is_candidate, vectors[code_slice], ids[code_slice]
                )
        columns = [np.repeat(query_ids, k), top_k.ids.ravel(), top_k.distances.ravel()]
        yield pa.table(columns, schema=FOUND).filter(
            np.isfinite(top_k.distances.ravel())
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return vectors.select(
        F.col("vec_id").cast("long"), vector.cast("array<double>")
    ).filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _hash_bucket(id_column: str, count: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(count)).cast("int")


def _explode_buckets(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
