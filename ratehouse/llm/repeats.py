"""Distributed detection of duplicate windows in a corpus, without shuffling every window.

Documents are shuffled once, into blocks of a few megabytes. Blocks then send two rounds of requests to anchor buckets:

1. Count the occurrences of each anchor. Only fingerprints are shuffled. Most anchors occur once, which rules out
   duplicates in all the windows they cover.
2. Find the duplicate windows in the excerpts covered by the remaining anchors. Each distinct excerpt is shuffled once
   per block. A `Matcher` compares an anchor's excerpts by content, so hash collisions never cause false matches.

To avoid skew, the excerpts of a very frequent anchor are split into single windows and partitioned by content. Bucket
size therefore does not grow with duplicate count, and no window is skipped. Each message is one Spark row per block
and bucket.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, pmod, xxhash64

from ratehouse.llm import arrays
from ratehouse.llm.frames import MAX_DOC_ID, choose_num_groups
from ratehouse.llm.winnowing import Seeds, winnow

# An excerpt's per-window removal flags are stored as a bitmask in one long.
MAX_WINDOWS_PER_SEED = 63
ALL_WINDOWS = -1

ONCE, SHARED, FREQUENT = 0, 1, 2

MATCH_BATCH_SIZE = 8192
EXCERPT_CODEC = "zstd"

ROUTE_SCHEMA = "block int, bucket int"
ANCHORS_SCHEMA = f"{ROUTE_SCHEMA}, fingerprints array<int>, copies array<int>"
SHARING_SCHEMA = f"{ROUTE_SCHEMA}, sharing array<tinyint>"
EXCERPTS_SCHEMA = f"{ROUTE_SCHEMA}, keys array<int>, owners array<bigint>, leads array<tinyint>, sizes array<int>, packed binary"
VERDICTS_SCHEMA = f"{ROUTE_SCHEMA}, verdicts array<bigint>"
RESULT_SCHEMA = "doc_id bigint, length bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


class PartitionLayout(NamedTuple):
    """Text bytes per block and per bucket, and the frequency at which an anchor is split. Does not affect results."""

    block_bytes: int = 4 << 20
    bucket_bytes: int = 16 << 20
    frequent_copies: int = 50_000


class Units(NamedTuple):
    """Texts as a sequence of units. Unit i is `data[bounds[i]:bounds[i + 1]]`, or byte i if `bounds` is None."""

    data: np.ndarray
    bounds: np.ndarray | None
    text_bounds: np.ndarray
    hashes: np.ndarray

    def offsets(self, unit_indices: np.ndarray) -> np.ndarray:
        return unit_indices if self.bounds is None else self.bounds[unit_indices]


class Matcher(ABC):
    """Strategy for splitting text into units, matching equal windows and choosing which occurrences to remove."""

    def __init__(self, window: int, gram: int):
        if window < 1:
            raise ValueError("A window must have at least one unit.")
        self.window = window
        self.gram = max(gram, 1, window - MAX_WINDOWS_PER_SEED + 1)

    @abstractmethod
    def units(self, texts: pa.ChunkedArray) -> Units:
        """Split one block's texts into units."""

    @abstractmethod
    def classes(
        self, excerpts: pa.Array, anchors: np.ndarray, anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return 0-based window class ids, shared by equal windows of the same anchor, and each excerpt's window count."""

    @abstractmethod
    def is_removed(self, class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the occurrences to remove, given their equivalence class ids and document ids."""


def remove_repeats(
    docs: DataFrame, matcher: Matcher, layout: PartitionLayout
) -> DataFrame:
    """Remove duplicate windows, returning each `doc_id`, its `length` and maximal `removed` spans in units, and `kept` bytes."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    doc_hash = xxhash64("doc_id", "text")
    doc_stats = texts.groupBy(doc_hash).agg(
        F.max(length("text")).alias("size"), count("*").alias("rows")
    )
    total_bytes, max_copies = doc_stats.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(rows), 0)"
    ).first()
    if max_copies > 1:
        texts = texts.distinct()
    block = pmod(
        doc_hash,
        lit(choose_num_groups(docs.sparkSession, total_bytes, layout.block_bytes)),
    ).cast("int")
    exchange = _Exchange(
        matcher,
        choose_num_groups(docs.sparkSession, total_bytes, layout.bucket_bytes),
        layout.frequent_copies,
    )

    def group_by_block() -> GroupedData:
        """Group documents by block. Spark's exchange reuse lets all three passes read the same shuffle files."""
        return texts.withColumn("block", block).groupBy("block")

    def apply_per_bucket(
        requests: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return requests.groupBy("bucket").applyInArrow(lambda rows: step(rows), schema)

    def apply_per_block(
        responses: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return (
            group_by_block()
            .cogroup(responses.groupBy("block"))
            .applyInArrow(lambda block_docs, rows: step(block_docs, rows), schema)
        )

    anchors = group_by_block().applyInArrow(
        lambda block_docs: exchange.send_anchors(block_docs), ANCHORS_SCHEMA
    )
    sharing = apply_per_bucket(anchors, exchange.count_anchors, SHARING_SCHEMA)
    excerpts = apply_per_block(sharing, exchange.send_excerpts, EXCERPTS_SCHEMA)
    removal_masks = apply_per_bucket(excerpts, exchange.judge_excerpts, VERDICTS_SCHEMA)
    return apply_per_block(
        sharing.unionByName(removal_masks, allowMissingColumns=True),
        exchange.cut_documents,
        RESULT_SCHEMA,
    )


class _BucketRouter:
    """Partitions items into buckets by the high bits of their keys. Responses are returned in request order."""

    def __init__(self, keys: np.ndarray, buckets: int):
        bucket_ids = (
            (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).astype(np.min_scalar_type(buckets))
        self.order = np.argsort(bucket_ids, kind="stable")
        self.bounds = arrays.run_offsets(bucket_ids[self.order])
        self._buckets = bucket_ids[self.order[self.bounds[:-1]]].astype(np.int32)

    def questions(self, block: int, **columns: np.ndarray) -> pa.Table:
        list_columns = {
            name: arrays.list_array(values[self.order], self.bounds)
            for name, values in columns.items()
        }
        return pa.table(
            {
                "block": np.full(len(self._buckets), block, np.int32),
                "bucket": self._buckets,
                **list_columns,
            }
        )

    def read_answers(self, responses: pa.Table, column: str) -> np.ndarray:
        flattened = arrays.flatten_lists(
            responses.select(["bucket", column]).drop_null().sort_by("bucket")[column]
        )
        values = np.empty_like(flattened)
        values[self.order] = flattened
        return values


def _build_responses(
    requests: pa.Table, request_col: str, response_col: str, values: np.ndarray
) -> pa.Table:
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(requests[request_col]).to_numpy()
    )
    return requests.select(["block", "bucket"]).append_column(
        response_col, arrays.list_array(values, offsets)
    )


class _Block:
    """One block's documents, sorted so that every pass sees the same order regardless of shuffle order."""

    def __init__(self, docs: pa.Table, matcher: Matcher, buckets: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.units = matcher.units(docs["text"])
        self.seeds = winnow(
            self.units.hashes, self.units.text_bounds, matcher.window, matcher.gram
        )
        encoded = pa.array(self.seeds.anchor).dictionary_encode()
        self.anchors = encoded.dictionary.to_numpy()
        self.anchor_of_seed = encoded.indices.to_numpy()
        self.route = _BucketRouter(self.anchors, buckets)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each unit. Null ids become `MAX_DOC_ID` so that they sort last."""
        return self.doc_ids.fill_null(MAX_DOC_ID).to_numpy()[
            np.searchsorted(self.units.text_bounds, starts, "right") - 1
        ]


class _Excerpts:
    """The text covered by a block's shared anchors. Duplicate excerpts are sent once, from the smallest `doc_id`."""

    def __init__(self, block: _Block, responses: pa.Table, window: int, buckets: int):
        sharing = block.route.read_answers(responses, "sharing")[block.anchor_of_seed]
        units = block.units
        self.seeds = _split_frequent_anchors(
            block.seeds.where(sharing > ONCE),
            sharing[sharing > ONCE] == FREQUENT,
            units,
            window,
        )
        self.owners = block.owners(self.seeds.start)
        starts = self.seeds.start
        ends = self.seeds.start + self.seeds.windows + window - 1
        self.texts, self.text_of_seed = arrays.dictionary_encode(
            *arrays.gather_slices(
                units.data, units.offsets(starts), units.offsets(ends)
            )
        )
        self.sent = _first_occurrence_indices(self.text_of_seed)
        self.route = _BucketRouter(self.seeds.anchor[self.sent], buckets)


def _split_frequent_anchors(
    seeds: Seeds, is_frequent: np.ndarray, units: Units, window: int
) -> Seeds:
    """Split the seeds of frequent anchors into one seed per window, keyed by the hash of the whole window."""
    split_counts = np.where(is_frequent, seeds.windows, 1)
    anchor, start, window_counts, anchor_offsets, is_split = (
        np.repeat(column, split_counts) for column in (*seeds, is_frequent)
    )
    shift = arrays.concat_ranges(0, split_counts)
    positions = (start + shift)[is_split]
    keys = anchor[is_split]
    for unit in range(window):
        keys = keys * arrays.GOLDEN_GAMMA + units.hashes[positions + unit]
    anchor[is_split], window_counts[is_split] = arrays.mix64(keys), 1
    return Seeds(anchor, start + shift, window_counts, anchor_offsets - shift)


def _first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence. Assumes ids were assigned in order of first occurrence."""
    return arrays.run_offsets(np.maximum.accumulate(ids))[:-1]


class _Exchange(NamedTuple):
    """The five steps of the exchange, each of which processes one block or one bucket."""

    matcher: Matcher
    buckets: int
    frequent_copies: int

    def send_anchors(self, docs: pa.Table) -> pa.Table:
        block = _Block(docs, self.matcher, self.buckets)
        counts = np.bincount(block.anchor_of_seed).astype(np.int32)
        return block.route.questions(
            block.number, fingerprints=block.anchors.astype(np.int32), copies=counts
        )

    def count_anchors(self, requests: pa.Table) -> pa.Table:
        """Classify anchors by frequency. Fingerprint collisions count as shared, which only costs an extra comparison."""
        anchor_ids = (
            pa.array(arrays.flatten_lists(requests["fingerprints"]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts = np.bincount(anchor_ids, arrays.flatten_lists(requests["copies"]))[
            anchor_ids
        ]
        sharing = np.select(
            [counts == 1, counts < self.frequent_copies], [ONCE, SHARED], FREQUENT
        )
        return _build_responses(
            requests, "fingerprints", "sharing", sharing.astype(np.int8)
        )

    def send_excerpts(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(docs, self.matcher, self.buckets)
        excerpts = _Excerpts(block, responses, self.matcher.window, self.buckets)
        router = excerpts.route
        sent_seeds = excerpts.seeds.where(excerpts.sent)
        requests = router.questions(
            block.number,
            keys=sent_seeds.anchor.astype(np.int32),
            owners=excerpts.owners[excerpts.sent],
            leads=sent_seeds.lead.astype(np.int8),
            sizes=pc.binary_length(excerpts.texts).to_numpy().astype(np.int32),
        )
        data, offsets = arrays.text_bytes(excerpts.texts.take(router.order))
        codec = pa.Codec(EXCERPT_CODEC)
        bucket_offsets = offsets[router.bounds]
        compressed = [
            codec.compress(data[start:end], asbytes=True)
            for start, end in zip(bucket_offsets, bucket_offsets[1:])
        ]
        return requests.append_column("packed", pa.array(compressed, pa.binary()))

    def judge_excerpts(self, requests: pa.Table) -> pa.Table:
        keys, doc_ids, anchor_offsets, sizes = (
            arrays.flatten_lists(requests[name])
            for name in ("keys", "owners", "leads", "sizes")
        )
        uncompressed_sizes = arrays.segment_sum(
            sizes,
            arrays.lengths_to_offsets(
                pc.list_value_length(requests["sizes"]).to_numpy()
            ),
        )
        data = b"".join(
            map(
                pa.Codec(EXCERPT_CODEC).decompress,
                requests["packed"].to_pylist(),
                uncompressed_sizes.tolist(),
            )
        )
        texts, text_ids = arrays.dictionary_encode(
            np.frombuffer(data, np.uint8), arrays.lengths_to_offsets(sizes)
        )
        first = _first_occurrence_indices(text_ids)
        partial_masks = self._judge_windows(
            texts,
            keys[first],
            anchor_offsets[first].astype(np.int64),
            arrays.group_min(doc_ids, text_ids),
        )
        removal_masks = np.where(
            self.matcher.is_removed(text_ids, doc_ids),
            ALL_WINDOWS,
            partial_masks[text_ids],
        )
        return _build_responses(requests, "keys", "verdicts", removal_masks)

    def _judge_windows(
        self,
        texts: pa.Array,
        keys: np.ndarray,
        anchor_offsets: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a bitmask per distinct excerpt of the windows removed for matching another excerpt with the same key."""
        removal_masks = np.zeros(len(texts), np.int64)
        order = np.argsort(keys)
        key_counts = np.diff(arrays.run_offsets(keys[order]))
        candidates = order[np.repeat(key_counts > 1, key_counts)]
        offsets = arrays.lengths_to_offsets(key_counts[key_counts > 1])
        for first, last in arrays.iter_chunk_ranges(offsets, MATCH_BATCH_SIZE):
            batch = candidates[offsets[first] : offsets[last]]
            anchors = arrays.segment_ids(offsets[first : last + 1])
            class_ids, window_counts = self.matcher.classes(
                texts.take(batch), anchors, anchor_offsets[batch]
            )
            is_removed = self.matcher.is_removed(
                class_ids, np.repeat(doc_ids[batch], window_counts)
            )
            removal_masks[batch] = arrays.segment_sum(
                is_removed << arrays.concat_ranges(0, window_counts),
                arrays.lengths_to_offsets(window_counts),
            )
        return removal_masks

    def cut_documents(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(docs, self.matcher, self.buckets)
        excerpts = _Excerpts(block, responses, self.matcher.window, self.buckets)
        units = block.units
        removal_masks = excerpts.route.read_answers(responses, "verdicts")[
            excerpts.text_of_seed
        ]
        removal_masks[
            self.matcher.is_removed(excerpts.text_of_seed, excerpts.owners)
        ] = ALL_WINDOWS
        starts, ends = _maximal_spans(
            excerpts.seeds, removal_masks, self.matcher.window, units.text_bounds
        )

        span_offsets = np.searchsorted(starts, units.text_bounds)
        doc_starts = np.repeat(units.text_bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        split_points = units.offsets(np.column_stack([starts, ends]).ravel())
        lengths = np.diff(split_points, prepend=0, append=len(units.data))
        kept_bytes = units.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        kept_offsets = (
            units.offsets(units.text_bounds)
            - arrays.lengths_to_offsets(lengths[1::2])[span_offsets]
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "length": np.diff(units.text_bounds),
                "removed": arrays.list_array(spans, span_offsets),
                "kept": arrays.binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
            }
        )


def _maximal_spans(
    seeds: Seeds, removal_masks: np.ndarray, window: int, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge removed windows into maximal spans of units and return their starts and ends. Spans never cross texts."""
    seeds = seeds.where(removal_masks != 0)
    removal_masks = removal_masks[removal_masks != 0]
    shift = arrays.concat_ranges(0, seeds.windows)
    starts = (np.repeat(seeds.start, seeds.windows) + shift)[
        np.repeat(removal_masks, seeds.windows) >> shift & 1 == 1
    ]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) > window
    is_boundary[np.searchsorted(starts, text_offsets)] = True
    boundaries = np.flatnonzero(is_boundary)
    return starts[boundaries[:-1]], starts[boundaries[1:] - 1] + window
