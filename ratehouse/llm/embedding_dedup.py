"""Near-duplicate detection for embeddings by cosine similarity, using cross-polytope LSH (Andoni et al., 2015).

Each hash is the signed axis nearest to a randomly rotated vector, and several hashes combine into one table's bucket
key. In each table a vector has a primary bucket and also probes its next-nearest buckets (multi-probe LSH). Candidate
pairs are verified by cosine similarity; tasks emit only link counts and a spanning forest, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from ratehouse.llm import arrays
from ratehouse.llm.frames import StagingTables, choose_num_groups, materialize
from ratehouse.llm.union_find import find_roots, with_roots
from ratehouse.llm.vectors import (
    Rotations,
    to_matrix,
    normalize_rows,
    filter_usable_vectors,
)
from ratehouse.operators.joins import lookup

# Minimum number of buckets per vector in each hash table, so that unrelated vectors rarely collide.
BUCKETS_PER_VECTOR = 256
PROBES = 3
CALIBRATION_PAIRS = 2000
MAX_HASH_TABLES = 1024

ROTATION_BATCH_SIZE = 1 << 17
SLICE_MEMBERS = 512
TASK_BYTES = 16 << 20

LINKS_SCHEMA = "node bigint, n_links bigint, linked_to bigint"


class CrossPolytopeHash:
    """Multi-probe LSH with `tables` hash tables, each keyed by `num_hashes` cross-polytope hashes."""

    def __init__(self, dimension: int, num_hashes: int, tables: int, seed: int):
        self.hashes = num_hashes
        self.tables = tables
        self.keys_per_table = 1 + min(PROBES, num_hashes)
        self._rotations = Rotations(dimension, tables * num_hashes, seed)

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Create a hasher with keys sized for `num_vectors` and enough tables to reach `recall` at `threshold`.

        Under a random rotation only a pair's angle matters, so the per-table collision probability is estimated from
        synthetic pairs.
        """
        padded_dim = Rotations(dimension, 0, seed).dimension
        num_hashes = math.ceil(
            math.log(max(num_vectors, 1) * BUCKETS_PER_VECTOR, 2 * padded_dim)
        )
        base, noise = np.random.default_rng(seed).standard_normal(
            (2, CALIBRATION_PAIRS, padded_dim)
        )
        base = normalize_rows(base)
        orthogonal = normalize_rows(
            noise - base * (noise * base).sum(axis=1, keepdims=True)
        )
        hasher = cls(padded_dim, num_hashes, 1, seed)
        keys = hasher.keys(base)
        other_keys = hasher.keys(
            threshold * base + math.sqrt(1 - threshold**2) * orthogonal
        )
        collision_prob = (_keys_collide(keys[:, 0], other_keys[:, 0]).sum() + 0.5) / (
            CALIBRATION_PAIRS + 1
        )
        num_tables = math.ceil(math.log(1 - recall, 1 - collision_prob))
        if num_tables > MAX_HASH_TABLES:
            raise ValueError(
                f"A recall of {recall} at a cosine of {threshold} would need {num_tables} hash tables."
            )
        return cls(dimension, num_hashes, num_tables, seed)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe.

        Probe 0 is the primary bucket. Each other probe swaps one of the lowest-margin hashes for its second-nearest axis.
        """
        step = max(
            ROTATION_BATCH_SIZE
            // (self._rotations.dimension * self.tables * self.hashes),
            1,
        )
        return np.concatenate(
            [
                self._keys(unit_vectors[i : i + step])
                for i in range(0, len(unit_vectors), step)
            ]
        )

    def _keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = self._rotations.apply(unit_vectors.astype(np.float32)).T.reshape(
            -1, self._rotations.dimension
        )
        magnitudes = np.abs(rotated)
        row_idx = np.arange(len(rotated))
        rotation_offset = (
            row_idx % (self.tables * self.hashes) * 2 * self._rotations.dimension
        )

        def pop_nearest_axis() -> tuple[np.ndarray, np.ndarray]:
            axis = magnitudes.argmax(axis=1)
            magnitude, magnitudes[row_idx, axis] = magnitudes[row_idx, axis], -1
            code = arrays.mix64(
                (rotation_offset + 2 * axis + (rotated[row_idx, axis] < 0) + 1).view(
                    np.uint64
                )
            )
            return code.reshape(-1, self.hashes), magnitude.reshape(-1, self.hashes)

        (best, best_magnitude), (second, second_magnitude) = (
            pop_nearest_axis(),
            pop_nearest_axis(),
        )
        probe_idx = np.argsort(
            best_magnitude - second_magnitude, axis=1, kind="stable"
        )[:, : self.keys_per_table - 1]
        primary_bucket = best.sum(axis=1, keepdims=True)
        keys = np.hstack(
            [
                primary_bucket,
                primary_bucket + np.take_along_axis(second - best, probe_idx, axis=1),
            ]
        )
        return keys.view(np.int64).reshape(
            len(unit_vectors), self.tables, self.keys_per_table
        )


def link_near_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per id with `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept` (true
    only for that id).

    Two vectors are linked if their cosine similarity, in double precision, is at least `threshold`. A pair exactly at
    the threshold is found with probability `recall`, closer pairs with higher probability, and exact duplicates always.

    - Vectors that are null or zero, have a null or non-finite element, or lack the most common length get no links.
    - A duplicate id is reported once, using the smallest of its usable vectors.
    - Rows with a null id collapse into one row with no links, a null component and `kept` false.
    """
    spark = embeddings.sparkSession
    vectors = filter_usable_vectors(embeddings)
    hasher = CrossPolytopeHash.tuned(
        vectors.dimension, vectors.count, threshold, recall, seed
    )
    with StagingTables(spark) as staging:
        by_vector = vectors.rows.groupBy("embedding")
        nodes = staging.hold(
            by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        repartitioned = nodes.repartition(
            choose_num_groups(
                spark, 4 * vectors.dimension * vectors.count, TASK_BYTES, 1
            ),
            "node",
        )
        node_buckets = staging.hold(
            _find_shared_buckets(
                _with_bucket_keys(repartitioned, hasher, vectors.dimension), hasher
            )
        )
        links = staging.hold(
            _verify_tiles(
                repartitioned, node_buckets, hasher, vectors.dimension, threshold
            )
        )
        roots = find_roots(
            staging.hold(links.select("node", "linked_to").distinct()), staging
        )

        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = with_roots(nodes.join(degrees, "node", "left"), roots).selectExpr(
            "embedding", "coalesce(n_links, 0) + copies - 1 AS n_links", "root"
        )
        linked = materialize(
            lookup(vectors.rows, components.where("n_links > 0"), ["embedding"]).drop(
                "embedding"
            )
        )
    all_ids = (
        embeddings.selectExpr("bigint(vec_id) AS vec_id")
        .distinct()
        .join(linked, "vec_id", "left")
    )
    result = all_ids.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
    )
    return result.withColumn("kept", expr("coalesce(vec_id = component_id, false)"))


def _keys_collide(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return, for each pair in one hash table, whether either vector's primary bucket is among the other's buckets."""
    return (keys[:, :1] == other_keys).any(axis=1) | (other_keys[:, :1] == keys).any(
        axis=1
    )


def _with_bucket_keys(
    nodes: DataFrame, hasher: CrossPolytopeHash, dimension: int
) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = hasher.keys(normalize_rows(to_matrix(batch["embedding"], dimension)))
            yield batch.append_column(
                "keys", arrays.matrix_to_list_array(keys.reshape(len(batch), -1))
            )

    return nodes.mapInArrow(add_keys, f"{nodes.schema.toDDL()}, keys array<bigint>")


def _find_shared_buckets(keyed: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Return the buckets in which each node collides with another. Only ids are shuffled, not embeddings."""
    probes = keyed.selectExpr("node", "posexplode(keys) AS (probe, bucket)")
    bucket_stats = probes.groupBy("bucket").agg(
        expr("count(*) AS members"),
        expr(f"bool_or(probe % {hasher.keys_per_table} = 0) AS has_resident"),
    )
    collisions = lookup(
        probes, bucket_stats.where("members > 1 AND has_resident"), ["bucket"]
    )
    table_sql = f"int(probe DIV {hasher.keys_per_table})"
    slices_sql = f"int(ceil(members / {SLICE_MEMBERS}))"
    return collisions.groupBy("node").agg(
        expr(
            f"collect_list(struct(bucket, {table_sql} AS table, {slices_sql} AS slices)) AS places"
        ),
        expr(f"sum({slices_sql}) AS tiles"),
    )


def _verify_tiles(
    nodes: DataFrame,
    node_buckets: DataFrame,
    hasher: CrossPolytopeHash,
    dimension: int,
    threshold: float,
) -> DataFrame:
    """Verify candidate pairs and return each linked node's partial link counts and local component roots.

    Large buckets are split into slices, and each pair of slices forms a tile, so no unit of work needs more than two
    slices of a bucket.
    """
    keyed = _with_bucket_keys(
        nodes.join(node_buckets.drop("tiles"), "node"), hasher, dimension
    )
    sliced = keyed.selectExpr("*", "inline(places)").withColumn(
        "slice", expr("pmod(hash(node, bucket), slices)")
    )
    tiled = sliced.selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS partner"
    ).selectExpr(
        *("node", "copies", "embedding", "keys", "bucket", "table", "slice"),
        "bigint(least(slice, partner)) * slices + greatest(slice, partner) AS tile",
        "slice = partner AS is_diagonal",
    )
    total_bytes = (node_buckets.agg(F.sum("tiles")).first()[0] or 0) * (
        4 * dimension + 8 * hasher.tables * hasher.keys_per_table
    )
    task_id = pmod(
        xxhash64("bucket", "tile"),
        lit(choose_num_groups(nodes.sparkSession, total_bytes, TASK_BYTES)),
    )
    grouped = tiled.withColumn("task", task_id).groupBy("task")
    return grouped.applyInArrow(
        lambda members: _link_tiles(members, hasher, dimension, threshold), LINKS_SCHEMA
    )


def _link_tiles(
    members: pa.Table, hasher: CrossPolytopeHash, dimension: int, threshold: float
) -> pa.Table:
    members = members.sort_by(
        [(name, "ascending") for name in ("bucket", "tile", "node")]
    )
    node, copies, bucket, table_idx, slice_idx, tile, is_diagonal = (
        members[name].to_numpy()
        for name in (
            "node",
            "copies",
            "bucket",
            "table",
            "slice",
            "tile",
            "is_diagonal",
        )
    )
    unit_vectors = normalize_rows(to_matrix(members["embedding"], dimension))
    keys = arrays.flatten_lists(members["keys"]).reshape(
        -1, hasher.tables, hasher.keys_per_table
    )
    n_links = np.zeros(len(node), np.int64)
    linked_to = node.copy()
    for start, end in pairwise(arrays.run_offsets(bucket, tile).tolist()):
        rows = slice(start, end)
        is_match = (unit_vectors[rows] @ unit_vectors[rows].T >= threshold) & (
            node[rows, None] < node[rows]
        )
        left, right = np.nonzero(
            is_match
            if is_diagonal[start]
            else is_match & (slice_idx[rows, None] != slice_idx[rows])
        )
        if len(left):
            left, right = _deduplicate_pairs(
                left, right, keys[rows], table_idx[start], bucket[start]
            )
            np.add.at(n_links[rows], left, copies[rows][right])
            np.add.at(n_links[rows], right, copies[rows][left])
            linked_to[rows] = node[rows][
                _local_connected_components(left, right, end - start)
            ]
    return pa.table({"node": node, "n_links": n_links, "linked_to": linked_to}).filter(
        n_links > 0
    )


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray, keys: np.ndarray, table_idx: int, bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs assigned to this bucket, so that each pair is counted once.

    A pair is assigned to the first hash table in which it collides, preferring the smaller node's primary bucket.
    """
    left_primary = keys[left, table_idx, 0]
    right_primary = keys[right, table_idx, 0]
    is_assigned = left_primary == bucket
    probe_hits = np.flatnonzero(~is_assigned & (right_primary == bucket))
    is_assigned[probe_hits] = (
        left_primary[probe_hits, None] != keys[right[probe_hits], table_idx]
    ).all(axis=1)
    left = left[is_assigned]
    right = right[is_assigned]
    for prev_table_idx in range(table_idx):
        if not len(left):
            break
        is_new = ~_keys_collide(keys[left, prev_table_idx], keys[right, prev_table_idx])
        left, right = left[is_new], right[is_new]
    return left, right


def _local_connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component within a tile."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
