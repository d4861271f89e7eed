"""Test substring and suffix deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ratehouse.llm import arrays, duckdb_sql, queries
from ratehouse.llm.repeats import PartitionLayout
from ratehouse.llm.substring_dedup import remove_repeated_passages
from ratehouse.llm.suffix_dedup import remove_copied_bytes
from ratehouse.llm.suffix_sort import rank_suffixes
from ratehouse.llm.winnowing import winnow
from tests.comparing import assert_same_rows, run_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    read_rows,
    split_words,
)

LAYOUTS = [
    PartitionLayout(),
    PartitionLayout(block_bytes=1000, bucket_bytes=1500, frequent_copies=3),
]
NULLS_LAST_KEY = float("inf")


def mask_to_spans(is_removed: list[bool]) -> tuple[tuple[int, int], ...]:
    runs = [
        list(run)
        for removed, run in groupby(range(len(is_removed)), is_removed.__getitem__)
        if removed
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


def remove_repeated_windows(
    tokens, window: int, is_duplicate
) -> tuple[int, tuple, list]:
    is_removed = [False] * len(tokens)
    for start in range(len(tokens) - window + 1):
        if is_duplicate(tokens[start : start + window]):
            is_removed[start : start + window] = [True] * window
    return (
        len(tokens),
        mask_to_spans(is_removed),
        [token for token, removed in zip(tokens, is_removed) if not removed],
    )


def expected_passage_dedup(rows, window: int) -> Counter:
    docs = [
        (doc_id, tuple(split_words(text)))
        for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}
    ]
    passage_counts = Counter(
        words[i : i + window]
        for _, words in docs
        for i in range(len(words) - window + 1)
    )
    results = (
        (
            doc_id,
            *remove_repeated_windows(
                words, window, lambda passage: passage_counts[passage] > 1
            ),
        )
        for doc_id, words in docs
    )
    return Counter(
        (*fields, " ".join(retained_words)) for *fields, retained_words in results
    )


def expected_byte_dedup(rows, window: int) -> Counter:
    docs = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    first_doc_ids = {}
    results = Counter()
    for doc_id, data in sorted(
        docs, key=lambda doc: NULLS_LAST_KEY if doc[0] is None else doc[0]
    ):
        *fields, retained_bytes = remove_repeated_windows(
            data,
            window,
            lambda ngram, current_id=doc_id: first_doc_ids.setdefault(ngram, current_id)
            != current_id,
        )
        results[doc_id, *fields, bytes(retained_bytes)] += 1
    return results


def collect_results(df) -> Counter:
    return Counter(
        (doc_id, size, tuple(map(tuple, removed_spans)), retained)
        for doc_id, size, removed_spans, retained in df.collect()
    )


@pytest.fixture(scope="module")
def tangled_rows() -> list[tuple]:
    """Return documents with exact duplicates, near duplicates and shared passages near the length thresholds.

    Includes repeats within a single document, and edge-case IDs and texts.
    """
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(30)] + [
        generate_text(rng, 300, vocabulary=2) for _ in range(8)
    ]
    original = generate_text(rng, 200)
    texts += [original] * 4 + [
        mutate_text(rng, original, rng.randrange(1, 6)) for _ in range(40)
    ]
    for word_count in (7, 8, 9, 34, 35, 36, 60):
        passage = generate_text(rng, word_count)
        texts += [
            f"{generate_text(rng, rng.randrange(3))} {passage}\n{generate_text(rng, rng.randrange(30))}"
            for _ in range(3)
        ]
    repeated_passage = generate_text(rng, 40)
    texts += [
        f"{repeated_passage} between {repeated_passage}",
        original.replace(" ", " \t"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    unique_text = generate_text(rng, 80)
    shared_text = generate_text(rng, 80)
    edge_case_rows = [
        (None, original),
        (None, unique_text[::-1]),
        (-5, unique_text),
        (-5, unique_text),
        (2**62, shared_text),
        (2**62, f"{shared_text} more"),
    ]
    return [*enumerate(texts), *edge_case_rows]


@pytest.mark.parametrize(
    ("window", "layout"),
    [(35, LAYOUTS[0]), (35, LAYOUTS[1]), (9, LAYOUTS[0]), (120, LAYOUTS[0])],
)
def test_remove_repeated_passages_matches_brute_force(
    spark, tangled_rows, window, layout
):
    actual_df = remove_repeated_passages(documents(spark, tangled_rows), window, layout)
    assert collect_results(actual_df) == expected_passage_dedup(tangled_rows, window)


@pytest.mark.parametrize(
    ("window", "layout"),
    [(50, LAYOUTS[0]), (50, LAYOUTS[1]), (1, LAYOUTS[0]), (300, LAYOUTS[0])],
)
def test_remove_copied_bytes_matches_brute_force(spark, tangled_rows, window, layout):
    actual_df = remove_copied_bytes(documents(spark, tangled_rows), window, layout)
    assert collect_results(actual_df) == expected_byte_dedup(tangled_rows, window)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "one short text"), (2, "")]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, rows):
    assert collect_results(
        remove_repeated_passages(documents(spark, rows))
    ) == expected_passage_dedup(rows, 35)
    assert collect_results(
        remove_copied_bytes(documents(spark, rows))
    ) == expected_byte_dedup(rows, 50)


def test_detects_duplicate_at_end_of_long_text(spark):
    rng = random.Random(2)
    suffix = generate_text(rng, 40)
    rows = [(1, suffix), (2, f"{generate_text(rng, 100_000)} {suffix}")]
    assert collect_results(
        remove_repeated_passages(documents(spark, rows))
    ) == expected_passage_dedup(rows, 35)
    assert collect_results(
        remove_copied_bytes(documents(spark, rows))
    ) == expected_byte_dedup(rows, 50)


def test_repeated_passages_query_matches_duckdb_and_scans_input_once(spark, datasets):
    actual_df = queries.repeated_passages(spark, datasets["small"])
    assert_same_rows(
        actual_df, run_duckdb(duckdb_sql.REPEATED_PASSAGES, datasets["small"])
    )
    final_plan = (
        actual_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_copied_bytes_query_matches_brute_force(spark, datasets):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(datasets["small"], "documents")
    ]
    assert set(queries.copied_bytes(spark, datasets["small"]).collect()) == {
        (
            doc_id,
            size,
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in expected_byte_dedup(rows, 50)
    }


@given(st.lists(st.none() | st.text("ab é\t\n\x0c\x1c\x00", max_size=30), max_size=6))
@examples(deadline=None, database=None)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = arrays.Words.of(pa.array(texts, pa.string()))
    actual = [
        word.decode()[:-1]
        for word in arrays.binary_array(words.data, words.bounds).to_pylist()
    ]
    assert [
        actual[start:end]
        for start, end in zip(words.text_bounds, words.text_bounds[1:])
    ] == [*map(split_words, texts)]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_winnowing_seeds_are_sparse_and_cover_each_window_once():
    data = np.random.default_rng(0).integers(0, 256, 100_000, np.uint8)
    offsets = np.array([0, 10, 10, 70_000, 100_000])
    seeds = winnow(data, offsets, window=50, gram=25)
    assert arrays.concat_ranges(seeds.start, seeds.windows).tolist() == [
        *range(10, 69_951),
        *range(70_000, 99_951),
    ]
    assert len(seeds.start) < len(data) / 12


@given(
    st.lists(st.integers(1, 90), min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(0, 999),
)
@examples(deadline=None, database=None, max_examples=50)
def test_suffixes_are_sorted_within_groups(sizes, depth, seed):
    rng = np.random.default_rng(seed)
    offsets = arrays.lengths_to_offsets(np.array(sizes))
    data = rng.integers(0, 2, sum(sizes) + depth, np.uint8)
    starts = rng.permutation(sum(sizes))
    sorted_starts, ranks = rank_suffixes(data, starts, offsets, depth)

    def get_sort_keys(suffixes: np.ndarray) -> list[tuple]:
        return [
            (group, bytes(data[start : start + depth]))
            for group, start in zip(arrays.segment_ids(offsets), suffixes)
        ]

    assert get_sort_keys(sorted_starts) == sorted(get_sort_keys(starts))
    assert ranks.tolist() == [
        sorted(set(get_sort_keys(starts))).index(key)
        for key in get_sort_keys(sorted_starts)
    ]


def test_rank_suffixes_retries_with_next_base_on_hash_collision():
    data = np.random.default_rng(0).integers(0, 2, 300, np.uint8)
    starts = np.arange(280)
    offsets = np.array([0, 280])
    # With base 1 the hash is a plain sum, so all anagrams collide.
    with pytest.raises(ArithmeticError):
        rank_suffixes(data, starts, offsets, 16, bases=[1])
    sorted_starts, _ = rank_suffixes(data, starts, offsets, 16, bases=[1, 1_000_003])
    assert [bytes(data[i : i + 16]) for i in sorted_starts] == sorted(
        bytes(data[i : i + 16]) for i in starts
    )
