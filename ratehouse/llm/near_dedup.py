"""Grouping documents whose bags of word shingles overlap, counting a shingle as often as it occurs.

Exact copies are collapsed by a digest. Each text gets a BagMinHash signature, texts that agree in a band of it are
candidates, and a candidate pair is linked if its exact weighted Jaccard similarity reaches the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from ratehouse.llm import arrays, bag_minhash
from ratehouse.llm.banding import (
    COMPONENTS_PER_LONG,
    Comparison,
    find_colliding_nodes,
    find_similar_groups,
)
from ratehouse.llm.frames import (
    DOC_ORDER,
    WORD_PATTERN,
    StagingTables,
    materialize,
    sql_let,
    row_struct,
)
from ratehouse.llm.overlap_bounds import BITMAP_LONGS
from ratehouse.llm.union_find import with_roots
from ratehouse.operators.joins import lookup

DIGEST = "substring(unhex(sha2(coalesce(text, ''), 256)), 1, 16) AS node"
BATCH_BYTES = 512 << 10

SIGNATURE_SCHEMA = "doc_id bigint, node binary, buckets array<bigint>, sketch array<bigint>, bitmap array<bigint>, length bigint"


@dataclass(frozen=True)
class BagSimilarity:
    """Texts are linked if their bags of `shingle` consecutive words have at least this weighted Jaccard `threshold`.

    25 bands of five make candidates of all but one in 20,000 pairs at 0.8.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 25
    rows_per_band: int = 5

    @property
    def components(self) -> int:
        return COMPONENTS_PER_LONG * math.ceil(
            self.bands * self.rows_per_band / COMPONENTS_PER_LONG
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: BagSimilarity = BagSimilarity()
) -> DataFrame:
    """Per document: `doc_id`, `group_id`, `group_size`, and whether it is the one that is `kept` of its group.

    A group is connected by links and named after its least `doc_id`, which is the document kept. Words are separated
    by spaces and U+0009 to U+000D, and are compared unchanged.

    - A text with fewer words than a shingle is one shingle. A text without words matches only its exact copies, and
      null counts as empty. Long texts are processed whole.
    - Rows that agree in `doc_id` and `text` are one document, reported once.
    - A null id comes last, and a digest of the text decides between equal ids.
    """
    return _compute_groups(docs, similarity).drop("node")


def drop_near_duplicates(
    docs: DataFrame, similarity: BagSimilarity = BagSimilarity()
) -> DataFrame:
    """One row, with all its columns, of each group that `near_duplicate_groups` finds."""
    kept = _compute_groups(docs, similarity).where("kept").select("node")
    keyed = docs.select(
        row_struct(docs), expr(DIGEST), expr(f"{DOC_ORDER} AS doc_order")
    )
    copies = Window.partitionBy("node").orderBy(
        "doc_order", col("row").dropFields("text").cast("string")
    )
    first = keyed.withColumn("copy", row_number().over(copies)).where("copy = 1")
    return first.join(kept, "node", "left_semi").select("row.*")


def shingle_bags(
    texts: pa.Array, shingle: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes, how often each occurs, and the texts' bounds."""
    words = arrays.Words.of(texts)
    lengths = np.diff(words.text_bounds)
    # Zeros after each text fill up the shingle of a short one.
    padded = np.insert(words.hashes(), np.repeat(words.text_bounds[1:], shingle), 0)
    counts = np.maximum(lengths - shingle + 1, lengths > 0)
    starts = arrays.concat_ranges(
        words.text_bounds[:-1] + shingle * np.arange(len(lengths)), counts
    )
    shingles = arrays.ngram_hashes(padded, shingle)[starts]
    bounds = arrays.lengths_to_offsets(counts)
    for of_one_text in np.split(shingles, bounds[1:-1]):
        of_one_text.sort()
    runs = arrays.run_offsets(shingles, arrays.segment_ids(bounds))
    return shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, bounds)


def weighted_jaccard(texts: pa.Array, others: pa.Array, shingle: int) -> np.ndarray:
    """For each pair of texts, the size of the intersection of their bags over that of the union; 0 if that is empty."""

    def bags(of: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shingles, weights, bounds = shingle_bags(of, shingle)
        return zip(np.split(shingles, bounds[1:-1]), np.split(weights, bounds[1:-1]))

    similarities = []
    for (shingles, weights), (other_shingles, other_weights) in zip(
        bags(texts), bags(others)
    ):
        _, here, there = np.intersect1d(
            shingles, other_shingles, assume_unique=True, return_indices=True
        )
        common = np.minimum(weights[here], other_weights[there]).sum()
        similarities.append(
            common / max(weights.sum() + other_weights.sum() - common, 1)
        )
    return np.array(similarities)


def _compute_groups(docs: DataFrame, similarity: BagSimilarity) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", DIGEST, "text")
    with StagingTables(docs.sparkSession) as stages:
        signed = stages.hold(_compute_signatures(texts, similarity))
        colliding = stages.hold(
            find_colliding_nodes(_deduplicate_texts(signed.select("node", "buckets")))
        )
        sketched = _deduplicate_texts(
            signed.select("node", "sketch", "bitmap", "length")
        ).join(colliding, "node")
        suspects = stages.hold(
            _deduplicate_texts(texts.select("node", "text")).join(sketched, "node")
        )
        roots = find_similar_groups(suspects, _build_comparison(similarity), stages)

        members = with_roots(signed.select("doc_id", "node").distinct(), roots)
        groups = members.groupBy("root").agg(
            expr("min(doc_id) AS group_id"),
            expr("count(*) AS group_size"),
            expr(f"min_by(node, struct({DOC_ORDER}, node)) AS kept_node"),
        )
        is_kept = "doc_id <=> group_id AND node = kept_node AS kept"
        return materialize(
            lookup(members, groups, ["root"]).selectExpr(
                "doc_id", "node", "group_id", "group_size", is_kept
            )
        )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Copies are dropped in each task before the shuffle as well, as for any top-1 window."""
    numbered = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY node ORDER BY node) AS copy"
    )
    return numbered.where("copy = 1").drop("copy")


def _compute_signatures(texts: DataFrame, similarity: BagSimilarity) -> DataFrame:
    """`doc_id` and `node` with the text's band `buckets`, none if it has no word, and what screens its pairs."""
    bands = similarity.bands
    rows = similarity.rows_per_band

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            shingles, weights, bounds = shingle_bags(batch["text"], similarity.shingle)
            times = bag_minhash.compute_signatures(
                shingles, weights, bounds, similarity.components
            )
            hashes = arrays.mix64(
                times.view(np.uint64)
                + arrays.GOLDEN_GAMMA * np.arange(times.shape[1], dtype=np.uint64)
            )
            has_words = times[:, 0] != bag_minhash.EMPTY_SIGNATURE_VALUE
            buckets = (
                hashes[has_words, : bands * rows]
                .reshape(-1, rows)
                .sum(axis=1)
                .view(np.int64)
            )
            low_bits = hashes.astype(np.uint8) & 15
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "node": batch["node"],
                    "buckets": arrays.list_array(
                        buckets, arrays.lengths_to_offsets(bands * has_words)
                    ),
                    "sketch": arrays.matrix_to_list_array(
                        (low_bits[:, ::2] << 4 | low_bits[:, 1::2]).view(np.int64)
                    ),
                    "bitmap": arrays.matrix_to_list_array(
                        _compute_bitmaps(shingles, weights, bounds)
                    ),
                    "length": arrays.segment_sum(weights, bounds),
                }
            )

    return texts.mapInArrow(sign, SIGNATURE_SCHEMA)


def _compute_bitmaps(
    shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """One row per bag. Each occurrence of a shingle flips the bit after that of the occurrence before."""
    bags, bits = len(bounds) - 1, 64 * BITMAP_LONGS
    flipped = (
        arrays.concat_ranges((shingles >> np.uint64(32)).view(np.int64), weights) % bits
    )
    flips = np.bincount(
        np.repeat(arrays.segment_ids(bounds), weights) * bits + flipped,
        minlength=bags * bits,
    )
    return (
        np.packbits(flips.astype(np.uint8) & 1)
        .view(np.int64)
        .reshape(bags, BITMAP_LONGS)
    )


def _build_comparison(similarity: BagSimilarity) -> Comparison:
    starts = f"sequence(1, greatest(size(words) - {similarity.shingle - 1}, 1))"
    shingles = f"transform({starts}, start -> xxhash64(slice(words, start, {similarity.shingle})))"
    bag = sql_let("words", f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)", shingles)
    return Comparison(
        similarity.threshold,
        similarity.components,
        partial(_verify_pairs, similarity=similarity),
        bag,
    )


def _verify_pairs(pairs: DataFrame, similarity: BagSimilarity) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            overlap = weighted_jaccard(
                batch["text"], batch["other_text"], similarity.shingle
            )
            yield batch.select(["node", "other"]).filter(
                overlap >= similarity.threshold
            )

    return pairs.mapInArrow(verify, "node binary, other binary")
