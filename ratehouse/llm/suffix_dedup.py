"""Exact substring deduplication across documents, using a suffix array.

A suffix array over the whole corpus would be many times the corpus size. Suffixes can only share a window-length
prefix if their winnowing anchors match, so the array is built in buckets, one per shared anchor (see `repeats`), and
only for distinct text. Within a bucket, suffixes with a long common prefix sort next to each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratehouse.llm import arrays
from ratehouse.llm.repeats import PartitionLayout, Matcher, Units, remove_repeats
from ratehouse.llm.suffix_sort import rank_suffixes


def remove_copied_bytes(
    docs: DataFrame, min_bytes: int = 50, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that also occurs in a document with a lower `doc_id`.

    The first document keeps all its occurrences, and duplicates are matched against the original input. Returns one
    row per document with `doc_id`, `n_bytes`, the maximal `removed` spans as byte offsets (`start` inclusive, `end`
    exclusive), and the `kept` bytes, which are binary because a removal may split a character. The result is exact.

    - Null text is treated as empty. Long texts are not truncated.
    - Rows with the same `doc_id` and `text` are deduplicated into one output row.
    - Different texts with the same id are not deduplicated against each other. Null ids sort last.
    """
    deduplicated_df = remove_repeats(
        docs, SuffixOrder(min_bytes, gram=min_bytes // 2), layout
    )
    return deduplicated_df.withColumnRenamed("length", "n_bytes")


class SuffixOrder(Matcher):
    """Matcher that sorts suffixes bucketed by anchor and anchor offset. Identical windows get the same rank."""

    def units(self, texts: pa.ChunkedArray) -> Units:
        data, offsets = arrays.text_bytes(texts)
        return Units(data, None, offsets, data)

    def classes(
        self, excerpts: pa.Array, anchors: np.ndarray, anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.text_bytes(excerpts)
        window_counts = np.diff(offsets) - self.window + 1
        starts = arrays.concat_ranges(offsets[:-1], window_counts)
        bucket_keys = arrays.concat_ranges(
            anchors * self.window - anchor_offsets, window_counts
        )
        order = np.argsort(bucket_keys)
        sorted_starts, ranks = rank_suffixes(
            data, starts[order], arrays.run_offsets(bucket_keys[order]), self.window
        )
        rank_by_start = np.empty(len(data), np.int64)
        rank_by_start[sorted_starts] = ranks
        return rank_by_start[starts], window_counts

    def is_removed(self, class_ids: np.ndarray, doc_ranks: np.ndarray) -> np.ndarray:
        return arrays.group_min(doc_ranks, class_ids)[class_ids] < doc_ranks
