"""Euclidean nearest neighbour search using one-bit quantisation (RaBitQ: Gao and Long, 2024).

Vectors are centred, randomly rotated and quantised to their sign bits, plus two scalar correction factors. Popcounts
then give an unbiased estimate of the inner product with a query, with a known error bound. Only vectors that the
bound cannot prune are reranked by exact distance.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, size

from ratehouse.llm import arrays
from ratehouse.llm.frames import choose_num_groups, materialize
from ratehouse.llm.vectors import Rotations, to_matrix, filter_usable_vectors

QUERY_BITS = 4
BLOCK_BYTES = 16 << 20
ESTIMATE_BATCH_SIZE = 1 << 16
RERANK_BATCH_SIZE = 1 << 17

# The best `INITIAL_RERANK_FACTOR * k` estimates are reranked first to set the pruning threshold for the rest.
INITIAL_RERANK_FACTOR = 3

CODE_SCHEMA = "bits array<bigint>, radius double, alignment double"
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


class OneBitQuantiser:
    """Encodes vectors relative to a `centre` and estimates distances to the encoded vectors."""

    def __init__(self, centre: np.ndarray, seed: int):
        self.dimension = len(centre)
        self._centre = centre
        self._rotation = Rotations(len(centre), 1, seed)
        self.bits = self._rotation.dimension

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, distance from the centre, and cosine similarity to its sign vector."""
        directions, radius = self._polar(vectors)
        alignment = np.where(
            radius > 0, np.abs(directions).sum(axis=1) / math.sqrt(self.bits), 1
        )
        return _pack_bits(directions > 0), radius, alignment

    def estimate(
        self,
        queries: np.ndarray,
        signs: np.ndarray,
        radius: np.ndarray,
        alignment: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query-code pair's estimated squared distance and an upper bound on the error's standard deviation."""
        directions, query_radius = self._polar(queries)
        min_value = directions.min(axis=1, keepdims=True)
        step = np.maximum(
            np.ptp(directions, axis=1, keepdims=True) / (2**QUERY_BITS - 1),
            np.finfo(float).tiny,
        )
        levels = np.rint((directions - min_value) / step).astype(np.uint8)

        masked_level_sum = np.zeros((len(queries), len(signs)), np.int32)
        for plane in range(QUERY_BITS):
            for query_word, code_word in zip(
                _pack_bits(levels >> plane & 1).T, signs.T
            ):
                masked_level_sum += (
                    np.bitwise_count(query_word[:, None] & code_word).astype(np.int32)
                    << plane
                )
        masked_sum = step * masked_level_sum + min_value * np.bitwise_count(signs).sum(
            axis=1
        )
        total = (step * levels + min_value).sum(axis=1, keepdims=True)
        cosine = (2 * masked_sum - total) / (math.sqrt(self.bits) * alignment)

        code_variance = np.maximum(1 - alignment**2, 0) / (self.bits - 1)
        query_variance = step**2 / 12
        scale = 2 * query_radius[:, None] * radius
        stddev = scale * np.sqrt(code_variance + query_variance) / alignment
        return query_radius[:, None] ** 2 + radius**2 - scale * cosine, stddev

    def _polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rotated = np.ascontiguousarray(
            self._rotation.apply(vectors - self._centre)[:, 0].T
        )
        radius = np.linalg.norm(rotated, axis=1)
        return rotated / np.where(radius > 0, radius, 1)[:, None], radius


class Index(NamedTuple):
    """A materialized table of all usable vectors and their codes. `count` is an upper bound on the row count."""

    rows: DataFrame
    count: int
    quantiser: OneBitQuantiser


def build_index(embeddings: DataFrame, seed: int = 0) -> Index:
    """Build an index by quantising all usable vectors relative to their mean.

    A vector is skipped if it is null or zero, has a null or non-finite component, has a null id or does not have the
    most common dimension. For a duplicate id, the usable vector that sorts first is kept.
    """
    vectors = filter_usable_vectors(embeddings)
    centre = np.zeros(vectors.dimension)
    for component, mean in (
        vectors.rows.selectExpr("posexplode(embedding)")
        .groupBy("pos")
        .avg("col")
        .collect()
    ):
        centre[component] = mean
    quantiser = OneBitQuantiser(centre, seed)

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signs, radius, alignment = quantiser.encode(
                to_matrix(batch["embedding"], quantiser.dimension)
            )
            codes = {
                "bits": arrays.matrix_to_list_array(signs.view(np.int64)),
                "radius": radius,
                "alignment": alignment,
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **codes}
            )

    encoded = vectors.rows.mapInArrow(
        add_codes, f"{vectors.rows.schema.toDDL()}, {CODE_SCHEMA}"
    )
    return Index(materialize(encoded), vectors.count, quantiser)


def nearest_neighbours(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    num_stddevs: float = 2.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's (`vec_id`, `embedding`) `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id`, `score`.

    `score` is the exact distance in double precision, and ties go to the smaller id. A true neighbour is missed only
    if its estimate is too high by more than `num_stddevs` standard deviations; at 2.5, the miss rate is under 1%. The
    row with the query's own id is excluded. Queries that `build_index` would skip return no rows.

    Each pair of query block and index block is processed in one task, which returns `k` rows per query.
    """
    spark = queries.sparkSession
    quantiser = index.quantiser
    usable_queries = filter_usable_vectors(
        queries.where(size("embedding") == quantiser.dimension)
    )
    block_rows = max(block_bytes // (8 * quantiser.dimension), 1)
    index_blocks = choose_num_groups(spark, index.count, block_rows, 1)
    query_blocks = math.ceil(usable_queries.count / block_rows)

    def group_by_block_pair(
        df: DataFrame,
        hash_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        replicated = df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {max(num_blocks, 1)})) AS {hash_col}",
            f"explode(sequence(0, {max(num_replicas, 1) - 1})) AS {replica_col}",
        )
        return replicated.groupBy("index_block", "query_block")

    block_pairs = group_by_block_pair(
        index.rows, "index_block", index_blocks, "query_block", query_blocks
    ).cogroup(
        group_by_block_pair(
            usable_queries.rows,
            "query_block",
            query_blocks,
            "index_block",
            index_blocks,
        )
    )
    matches = block_pairs.applyInArrow(
        lambda index_block, query_block: _search_block(
            index_block, query_block, quantiser, k, num_stddevs
        ),
        MATCH_SCHEMA,
    )
    ranked = matches.selectExpr(
        "query_id",
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank",
        "vec_id",
        "score",
    )
    return ranked.where(col("rank") <= k)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _search_block(
    index_block: pa.Table,
    query_block: pa.Table,
    quantiser: OneBitQuantiser,
    k: int,
    num_stddevs: float,
) -> pa.Table:
    """Return each query's `k` nearest neighbours within one index block."""
    matches = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not len(index_block):
        return matches[0]
    ids = index_block["vec_id"].to_numpy()
    vectors = to_matrix(index_block["embedding"], quantiser.dimension)
    signs = to_matrix(index_block["bits"], quantiser.bits // 64, np.uint64)
    radius = index_block["radius"].to_numpy()
    alignment = index_block["alignment"].to_numpy()
    for batch in filter(
        len, query_block.to_batches(max(ESTIMATE_BATCH_SIZE // len(index_block), 1))
    ):
        query_ids = batch["vec_id"].to_numpy()
        queries = to_matrix(batch["embedding"], quantiser.dimension)
        estimate, stddev = quantiser.estimate(queries, signs, radius, alignment)
        is_self_match = query_ids[:, None] == ids
        estimate[is_self_match] = np.inf

        distances = np.full(estimate.shape, np.inf)
        is_top_candidate = ~is_self_match & (
            estimate <= _kth_smallest(estimate, INITIAL_RERANK_FACTOR * k)
        )
        _rerank(distances, is_top_candidate, queries, vectors)
        is_pruned = estimate - num_stddevs * stddev > _kth_smallest(distances, k) ** 2
        _rerank(
            distances, ~(is_self_match | is_top_candidate | is_pruned), queries, vectors
        )

        query_idx, row_idx = np.nonzero(
            (distances <= _kth_smallest(distances, k)) & ~is_self_match
        )
        order = np.lexsort((ids[row_idx], distances[query_idx, row_idx], query_idx))
        top_k = order[arrays.concat_ranges(0, np.bincount(query_idx)) < k]
        query_idx = query_idx[top_k]
        row_idx = row_idx[top_k]
        matches.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[row_idx],
                    "score": distances[query_idx, row_idx],
                }
            )
        )
    return pa.concat_tables(matches).combine_chunks()


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th smallest value as a column vector, or infinity if there are fewer than `k` values."""
    if values.shape[1] < k:
        return np.full((len(values), 1), np.inf)
    return np.partition(values, k - 1, axis=1)[:, k - 1 : k]


def _rerank(
    distances: np.ndarray, mask: np.ndarray, queries: np.ndarray, vectors: np.ndarray
) -> None:
    """Update `distances` in place with the exact distance of each pair selected by `mask`."""
    pairs = np.argwhere(mask)
    batch_size = max(RERANK_BATCH_SIZE // queries.shape[1], 1)
    for start in range(0, len(pairs), batch_size):
        query_idx, row_idx = pairs[start : start + batch_size].T
        distances[query_idx, row_idx] = np.sqrt(
            np.square(queries[query_idx] - vectors[row_idx]).sum(axis=1)
        )
