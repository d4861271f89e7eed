"""Test token counting and sequence packing against the tokenizers library."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratehouse.llm import queries
from ratehouse.llm.cutting_stock import solve_cutting_stock
from ratehouse.llm.packing import pack, build_padded_sequences
from ratehouse.llm.token_counts import (
    TokenCounter,
    count_bpe_tokens,
    count_tokens,
    read_vocabulary,
)
from ratehouse.llm.tokenizing import Encoder, tokenize_into_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_rows

COUNTING_TOKENIZER_PATH = queries.tokenizer_path(queries.COUNTING_TOKENIZER)
PACKING_TOKENIZER_PATH = queries.tokenizer_path(queries.PACKING_TOKENIZER)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.-aZ1é́Σ語",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
        "".join
    ),
    max_size=5,
)


@cache
def load_reference_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def expected_token_ids(path: str, text: str | None) -> list[int]:
    return (
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(*read_vocabulary(COUNTING_TOKENIZER_PATH), {})


@pytest.fixture(scope="module")
def encoders() -> dict[str, Encoder]:
    return {
        path: Encoder(Path(path).read_text(encoding="utf-8"), {})
        for path in (COUNTING_TOKENIZER_PATH, PACKING_TOKENIZER_PATH)
    }


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(400)) for _ in range(200)),
    ]
    return [*enumerate(texts), (20, texts[20]), (None, "without an id")]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert count_bpe_tokens("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2


@given(texts=TEXTS)
@examples(deadline=None, database=None, max_examples=400)
def test_token_counts_and_ids_match_reference_tokenizer(counter, encoders, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        len(expected_token_ids(COUNTING_TOKENIZER_PATH, text)) for text in texts
    ]
    for path, encoder in encoders.items():
        ids, offsets = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            expected_token_ids(path, text) for text in texts
        ]


def test_count_tokens_covers_every_row(spark, odd_rows):
    actual = count_tokens(documents(spark, odd_rows), COUNTING_TOKENIZER_PATH).collect()
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(expected_token_ids(COUNTING_TOKENIZER_PATH, text)),
        )
        for doc_id, text in odd_rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER_PATH).collect() == []


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), PACKING_TOKENIZER_PATH)


def test_token_count_query_matches_reference_tokenizer(spark, datasets):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(datasets["small"], "documents")
    }
    counts = {
        doc_id: len(expected_token_ids(COUNTING_TOKENIZER_PATH, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert sorted(
        queries.document_token_counts(spark, datasets["small"]).collect()
    ) == sorted(expected)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
@examples(deadline=None, database=None)
def test_cutting_stock_solution_meets_demand_exactly(demand):
    fulfilled = Counter()
    for pattern, bin_count in solve_cutting_stock(demand, 40).items():
        assert sum(pattern) <= 40
        for size in pattern:
            fulfilled[size] += bin_count
    assert fulfilled == demand


def test_column_generation_beats_first_fit_decreasing():
    # Known worst case for first-fit decreasing: it needs 11,000 bins, while the optimum fills 9,000 exactly.
    assert (
        sum(
            solve_cutting_stock(
                {51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100
            ).values()
        )
        == 9000
    )


@pytest.mark.parametrize("max_length", [2048, 1001])
def test_documents_round_trip_through_packed_sequences(spark, odd_rows, max_length):
    pieces_df = tokenize_into_pieces(
        documents(spark, odd_rows), PACKING_TOKENIZER_PATH, 1, max_length
    )
    packed_df = pack(
        pieces_df.selectExpr(
            "*", "'x' AS row", "'x' AS size", "'x' AS piece", "'x' AS offset"
        ),
        max_length,
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 9, max_length).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else max_length - row.n_tokens
        assert row.n_tokens <= max_length
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * padding

    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids.tolist(), piece.start)
        )
    expected = [
        (doc_id, [*expected_token_ids(PACKING_TOKENIZER_PATH, text), 1])
        for doc_id, text in odd_rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    assert actual.total() == sum(row.n_tokens for row in sequences.values())


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack(
            tokenize_into_pieces(documents(spark, []), PACKING_TOKENIZER_PATH, 1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between"):
        pack(
            spark.createDataFrame(
                [(1, 0, 2049)], "doc_id bigint, start bigint, length bigint"
            )
        )


def test_packing_query_output_is_contiguous_dense_and_deterministic(
    spark, datasets, settings
):
    ids = {
        row["doc_id"]: [*expected_token_ids(PACKING_TOKENIZER_PATH, row["text"]), 1]
        for row in read_rows(datasets["medium"], "documents")
    }
    pieces = (
        queries.packed_pieces(spark, datasets["medium"])
        .orderBy("sequence_id", "offset")
        .collect()
    )
    sequence_lengths = Counter()
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(expected_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(map(len, ids.values()))
        == sequence_lengths.total()
        > 0.99 * 2048 * len(sequence_lengths)
    )
    settings({"spark.sql.shuffle.partitions": 3})
    assert sorted(queries.packed_pieces(spark, datasets["medium"]).collect()) == sorted(
        pieces
    )
