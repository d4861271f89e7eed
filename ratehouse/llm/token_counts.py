"""Count byte-level BPE tokens without materializing them.

Each pre-token starts as a linked list with one symbol per byte. A min-heap orders adjacent pairs by merge rank, and the
lowest-ranked pair is merged repeatedly. The token count is the initial symbol count minus the number of merges.
"""

import json
import string
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from ratehouse.llm import arrays

BATCH_BYTES = 4 << 20
MAX_CACHED_CHUNKS = 1_000_000
MAX_CACHED_CHUNK_LENGTH = 48

IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Possible first bytes of a UTF-8 whitespace character.
MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, without a shuffle.

    `tokenizer_file` is a byte-level BPE tokenizer in the `tokenizers` JSON format and only needs to be readable on the
    driver. Counts match that library with `add_special_tokens=False`; a special token that appears in the text counts
    as one token.

    - Null text is treated as empty (0 bytes, 0 tokens). Long texts and words are not truncated.
    - Every input row produces one output row, including duplicates and rows with a null `doc_id`.
    """
    # Broadcast size is bounded by the vocabulary. Workers reuse their copy across tasks, so the count cache persists.
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (*read_vocabulary(tokenizer_file), {})
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*vocab_broadcast.value)
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = counter.count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return texts_df.mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def read_vocabulary(
    tokenizer_file: str,
) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Load the merge ranks and special tokens. Raises `ValueError` unless the tokenizer is a plain byte-level BPE."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}, special_tokens


def count_bpe_tokens(pre_token: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the symbols left in `pre_token` after applying all BPE merges. Ties go to the leftmost pair."""
    get_rank, size = ranks.get, len(pre_token)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(pre_token)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is a sentinel for both ends, since index -1 also reaches it. It marks deleted symbols too.
    symbols = [*pre_token, ""]
    next_indices = list(range(1, size + 2))
    prev_indices = list(range(-1, size))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return size - n_merges


class TokenCounter:
    """Batch token counter. Splits texts into chunks at token boundaries and runs BPE once per distinct chunk."""

    def __init__(
        self,
        ranks: dict[tuple[str, str], int],
        special_tokens: list[str],
        cache: dict[bytes, int],
    ):
        self._ranks = ranks
        self._specials = special_tokens
        self._remembered = cache
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count(self, texts: pa.Array, special_idx: int = 0) -> np.ndarray:
        """Return the number of tokens in each text."""
        if special_idx < len(self._specials):
            parts = pc.split_pattern(texts, self._specials[special_idx])
            return (
                arrays.segment_sum(
                    self.count(parts.flatten(), special_idx + 1) + 1,
                    parts.offsets.to_numpy(),
                )
                - 1
            )
        data, text_offsets = arrays.text_bytes(texts)
        offsets = _chunk_offsets(data, text_offsets)
        chunks, chunk_indices = arrays.dictionary_encode(data, offsets)
        get_cached = self._remembered.get
        counts = [
            get_cached(chunk) or self._count_chunk(chunk)
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        return arrays.segment_sum(
            np.array(counts, np.int64)[chunk_indices],
            np.searchsorted(offsets, text_offsets),
        )

    def _count_chunk(self, chunk: bytes) -> int:
        count = 0
        for pre_token, _ in self._pieces(chunk.decode(errors="replace")):
            count += count_bpe_tokens(pre_token, self._ranks)
        if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            if len(self._remembered) >= MAX_CACHED_CHUNKS:
                self._remembered.clear()
            self._remembered[chunk] = count
        return count


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return guaranteed pre-token boundaries: the last space before a word, and the end of a run of ASCII letters."""
    is_letter = IS_ASCII_LETTER[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == arrays.SPACE)
    is_boundary[spaces[~MAY_BEGIN_SPACE[data[spaces + 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
