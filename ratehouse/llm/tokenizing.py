"""Tokenize documents and split the token ids into chunks that fit the maximum sequence length."""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ratehouse.llm import arrays

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 2 << 20
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 48
WORDS_PER_CALL = 256

# Synthetic text covering every kind of word boundary, used to check that per-word and full-text encoding match.
PROBE_TEXT = " It's 12 o'clock,\tÁ ́b\n\nΟΔΟΣ  (x)\r\n日本 語\x0b-\x0c. "

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the result into chunks of at most `max_length` tokens.

    Returns one row per chunk with `doc_id`, its `start` offset in the document, `length`, the document's total
    `doc_tokens`, and `ids` as little-endian uint32. `tokenizer_file` is in the `tokenizers` JSON format and only needs
    to be readable on the driver. No other special tokens are added, and nothing is truncated.

    - Null text is treated as empty and produces one chunk containing only `eos_id`.
    - Every row is tokenized, including duplicates and rows with a null `doc_id`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Broadcast size is bounded by the vocabulary. Workers reuse their copy across tasks, so the id cache persists.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer_broadcast.value)
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // max_length)
            row_idx = np.repeat(np.arange(len(batch)), n_chunks)
            start = max_length * arrays.concat_ranges(0, n_chunks)
            length = np.minimum(doc_tokens[row_idx] - start, max_length)
            data = np.insert(ids, offsets[1:], eos_id).view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_idx],
                    "ids": arrays.binary_array(
                        data, ID_TYPE.itemsize * arrays.lengths_to_offsets(length)
                    ).cast(pa.binary()),
                }
            )

    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    ).mapInArrow(tokenize, PIECES_SCHEMA)


class Encoder:
    """Encodes batches of texts. If the tokenizer handles words independently, each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str, cache: dict[bytes, bytes]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._remembered = cache
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = pa.array([PROBE_TEXT.encode()])
        self._by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids with per-text offsets."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), ID_TYPE
        ), arrays.lengths_to_offsets(np.array([*map(len, ids)], np.int64))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.Words.of(texts)
        unique_words, word_indices = arrays.dictionary_encode(words.data, words.bounds)
        unique_words = unique_words.to_numpy(zero_copy_only=False)
        encoded = list(map(self._remembered.get, unique_words))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        if len(self._remembered) + len(cache_misses) > MAX_CACHED_WORDS:
            self._remembered.clear()
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            for idx, word, ids in zip(
                indices,
                unique_words[indices],
                self._encode_words(unique_words[indices]),
            ):
                encoded[idx] = ids
                if len(word) <= MAX_CACHED_WORD_LENGTH:
                    self._remembered[word] = ids
        data, offsets = arrays.text_bytes(
            pa.array(encoded, pa.large_binary()).take(word_indices)
        )
        return data.view(ID_TYPE), offsets[words.text_bounds] // ID_TYPE.itemsize

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        strings = [word[:-1].decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = ID_TYPE.itemsize * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]
