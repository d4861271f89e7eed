"""Test union-find, LSH banding, line deduplication and near-duplicate detection against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ratehouse.llm import bag_minhash, banding, line_dedup, queries
from ratehouse.llm.arrays import GOLDEN_GAMMA
from ratehouse.llm.banding import Comparison, find_colliding_nodes, find_similar_groups
from ratehouse.llm.frames import SHUFFLE_CLEANUP_CONF, StagingTables
from ratehouse.llm.line_dedup import LineSimilarity, dedup_lines
from ratehouse.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from ratehouse.llm.overlap_bounds import BITMAP_LONGS, bitmap_filter_sql
from ratehouse.llm.union_find import find_roots
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    mutate_text,
    generate_text,
    read_rows,
    split_words,
)

PREFILTER_BYPASS_COLUMNS = (
    "array(0L) AS sketch",
    f"array_repeat(0L, {BITMAP_LONGS}) AS bitmap",
    "1 AS length",
)


def bag(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def count_shingles(line: str) -> Counter:
    return Counter({line[i : i + 8] for i in range(max(len(line) - 7, 1))})


def find_similarity_components(bags: dict[str, Counter]) -> dict[str, str]:
    """Map each text to its connected component's root, comparing every pair that shares a shingle."""
    inverted_index = {}
    for text, shingles in bags.items():
        for shingle in shingles:
            inverted_index.setdefault(shingle, []).append(text)
    overlap_counts = Counter(
        pair for texts in inverted_index.values() for pair in combinations(texts, 2)
    )
    sizes = {text: shingles.total() for text, shingles in bags.items()}

    def is_similar(left: str, right: str) -> bool:
        max_overlap = overlap_counts[left, right] + sizes[left] - len(bags[left])
        threshold = 4 * (sizes[left] + sizes[right])
        return (
            9 * max_overlap >= threshold
            and 9 * (bags[left] & bags[right]).total() >= threshold
        )

    return components(bags, (pair for pair in overlap_counts if is_similar(*pair)))


def expected_groups(rows: list[tuple]) -> Counter:
    docs = {(doc_id, text or "") for doc_id, text in rows}
    roots = find_similarity_components({text: bag(text) for _, text in docs})
    members = {}
    for doc_id, text in docs:
        members.setdefault(roots[text], []).append(doc_id)
    groups = [
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
        for ids in members.values()
    ]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups
        for rank, doc_id in enumerate(ids)
    )


def expected_lines(rows: list[tuple]) -> Counter:
    lines = {
        line.strip(" \t\r") for _, text in rows for line in (text or "").split("\n")
    } - {""}
    roots = find_similarity_components({line: count_shingles(line) for line in lines})
    seen = set()
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        doc_lines = [] if text is None else text.split("\n")
        retained = []
        for line in doc_lines:
            root = roots.get(line.strip(" \t\r"))
            if root is None or root not in seen:
                retained.append(line)
                seen.add(root)
        results[doc_id, text] = (
            doc_id,
            len(doc_lines),
            len(doc_lines) - len(retained),
            None if text is None else "\n".join(retained),
        )
    return Counter(results[row] for row in rows)


@pytest.fixture
def small_crowds(monkeypatch):
    """Lower the size threshold so that buckets with a few dozen members take the large-bucket code path."""
    monkeypatch.setattr(banding, "CROWDED_MEMBERS", 32)


def test_union_find_handles_chains_stars_and_duplicate_edges(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled),
        *((600, leaf) for leaf in range(300, 700)),
        (5, 4),
        (5, 4),
    ]
    with StagingTables(spark) as staging:
        actual = find_roots(
            staging.hold(spark.createDataFrame(edges)), staging
        ).collect()
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_finds_all_matches_when_bucket_centre_has_no_match(spark):
    rng = random.Random(3)
    nodes = [
        (node, [0, rng.randrange(1, 30)], str(rng.randrange(700)))
        for node in range(300)
    ]
    nodes_df = spark.createDataFrame(
        nodes, "node bigint, buckets array<bigint>, text string"
    )
    with StagingTables(spark) as staging:
        texts_df = nodes_df.selectExpr("node", "text", *PREFILTER_BYPASS_COLUMNS)
        comparison = Comparison(
            0.8,
            16,
            lambda pairs_df: pairs_df.where("abs(int(text) - int(other_text)) <= 1"),
        )
        candidates_df = staging.hold(
            find_colliding_nodes(nodes_df).join(texts_df, "node")
        )
        roots = dict(find_similar_groups(candidates_df, comparison, staging).collect())
    edges = [
        (a[0], b[0])
        for a, b in combinations(nodes, 2)
        if abs(int(a[2]) - int(b[2])) <= 1
    ]
    assert {node: roots.get(node, node) for node in range(300)} == components(
        range(300), edges
    )


def test_comparison_count_is_linear_in_group_size(spark):
    nodes_df = spark.range(5000).selectExpr(
        "id AS node", "array(0L, 1 + id % 3) AS buckets"
    )
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    with StagingTables(spark) as staging:
        candidates_df = staging.hold(
            find_colliding_nodes(nodes_df).selectExpr(
                "*", "'' AS text", *PREFILTER_BYPASS_COLUMNS
            )
        )
        roots_df = find_similar_groups(
            candidates_df, Comparison(0.8, 16, verify), staging
        )
        assert roots_df.groupBy("root").count().collect() == [(0, 4999)]
    assert sum(pair_counts) <= 2 * 5000


def test_bitmap_filter_compares_full_bitmaps_within_jit_method_limit(spark, capsys):
    jit_method_limit = 8000
    rows = [
        (
            bits,
            [0] * BITMAP_LONGS,
            [0] * (BITMAP_LONGS - bits) + [-(2**63)] * bits,
            90,
            90,
        )
        for bits in range(40)
    ]
    schema = "bits int, bitmap array<bigint>, other_bitmap array<bigint>, length bigint, other_length bigint"
    filtered_df = (
        spark.createDataFrame(rows, schema).where(bitmap_filter_sql(0.8)).select("bits")
    )
    assert sorted(row.bits for row in filtered_df.collect()) == list(range(21))
    filtered_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= jit_method_limit


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 50, [1] * 40 + [0] * 10),
        ([3, 1, 0], [1, 2, 5]),
        ([1000], [700]),
        ([5, 100_000], [9, 30_000]),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard_similarity(first, second):
    trials, num_hashes = 60, 128
    elements = np.random.default_rng(0).integers(
        0, 2**64, (trials, len(first)), np.uint64
    )

    def build_signatures(weights: list[int]) -> np.ndarray:
        nonzero = np.flatnonzero(weights)
        offsets = np.arange(trials + 1) * len(nonzero)
        return bag_minhash.compute_signatures(
            elements[:, nonzero].ravel(),
            np.tile(np.take(weights, nonzero), trials),
            offsets,
            num_hashes,
        )

    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    agreement = (build_signatures(first) == build_signatures(second)).mean(axis=1)
    assert agreement.mean() == pytest.approx(similarity, abs=0.02)
    assert agreement.std() == pytest.approx(
        np.sqrt(similarity * (1 - similarity) / num_hashes), rel=0.3
    )


def test_signature_is_independent_of_other_bags_in_batch():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**64, 50_000, np.uint64)
    weights = rng.geometric(0.5, 50_000)
    batch_signatures = bag_minhash.compute_signatures(
        elements, weights, np.array([0, 7, 7, 50_000]), 128
    )
    assert np.array_equal(
        batch_signatures[:1],
        bag_minhash.compute_signatures(
            elements[:7], weights[:7], np.array([0, 7]), 128
        ),
    )
    assert (batch_signatures[1] == bag_minhash.EMPTY_SIGNATURE_VALUE).all()


@pytest.fixture(scope="module")
def copied_rows() -> list[tuple]:
    """Return documents with near duplicates above and below the similarity threshold.

    Includes a transitive chain, templated texts, texts that differ only in shingle counts, and edge-case rows.
    """
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randrange(1, 300)) for _ in range(40)]
    for _ in range(12):
        original = generate_text(rng, 150)
        texts += [original] * rng.randrange(1, 3) + [
            mutate_text(rng, original, rng.randrange(1, 7)) for _ in range(8)
        ]
    for _ in range(10):
        texts.append(mutate_text(rng, texts[-1], 2))
    template = generate_text(rng, 100)
    texts += [
        f"{template} {generate_text(rng, rng.randrange(8, 40))}" for _ in range(300)
    ]
    texts += [f"{text} more" for text in texts[-20:]]
    texts += [
        "a b c d e " * 100,
        "a b c d e " * 90,
        "a b c d e " * 20,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    long_text = generate_text(rng, 60_000)
    texts += [long_text, mutate_text(rng, long_text, 100)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[5]),
        (None, "without an id"),
        (7, "same id, other text"),
    ]


def test_near_duplicate_groups_match_brute_force(spark, copied_rows, small_crowds):
    actual = near_duplicate_groups(documents(spark, copied_rows)).collect()
    assert Counter(map(tuple, actual)) == expected_groups(copied_rows)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, copied_rows):
    docs_df = documents(spark, copied_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = Counter(
        doc_id
        for doc_id, *_, is_kept in expected_groups(copied_rows).elements()
        if is_kept
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_near_duplicate_query_matches_brute_force(spark, datasets):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(datasets["small"], "documents")
    ]
    actual = queries.near_duplicate_documents(spark, datasets["small"]).collect()
    assert Counter(map(tuple, actual)) == expected_groups(rows)


def collect_deduplicated_lines(
    docs_df, similarity: LineSimilarity = LineSimilarity()
) -> Counter:
    deduplicated_df = dedup_lines(docs_df, similarity).select(
        "row.doc_id", "n_lines", "n_removed", "text"
    )
    return Counter(map(tuple, deduplicated_df.collect()))


def test_fuzzy_line_dedup_matches_brute_force(spark, small_crowds):
    rng = random.Random(5)
    originals = [generate_text(rng, 40) for _ in range(10)] + [
        "é" + "語の" * 5 + generate_text(rng, 20),
        generate_text(rng, 20_000),
    ]
    lines = [
        mutate_text(rng, line, rng.randrange(4)) for line in originals for _ in range(6)
    ]
    # Add large clusters of variants near the similarity threshold.
    lines += [
        mutate_text(rng, line, rng.randint(1, 3))
        for line in (generate_text(rng, 23), generate_text(rng, 45))
        for _ in range(150)
    ]
    lines += [generate_text(rng, 10) for _ in range(60)] + [
        "",
        " \r",
        "short",
        " short\r",
        "shorter",
        "Short",
    ] * 4
    rng.shuffle(lines)
    texts = (
        ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (None, f"{texts[0]}\nonly without an id"),
        (4, "same id, other text"),
    ]
    # Use few rows per band to avoid false negatives at the similarity threshold.
    assert collect_deduplicated_lines(
        documents(spark, rows), LineSimilarity(bands=16, rows_per_band=2)
    ) == expected_lines(rows)


def test_line_dedup_ignores_leading_and_trailing_spaces_tabs_and_carriage_returns(
    spark,
):
    padded = [
        line
        for whitespace in " \t\r"
        for line in (f"{whitespace}été", f"été{whitespace}")
    ]
    text = "\n".join(["été", *padded, "\t \r", "été\x0b"])
    assert collect_deduplicated_lines(documents(spark, [(1, text)])) == {
        (1, 9, 6, "été\n\t \r\nété\x0b"): 1
    }


def test_default_bands_have_high_recall_just_above_threshold(spark):
    rng = random.Random(6)
    pairs = [
        (line, mutate_text(rng, line, 1))
        for line in (generate_text(rng, rng.randrange(18, 27)) for _ in range(600))
    ]
    shingle_sets = [
        (count_shingles(left).keys(), count_shingles(right).keys())
        for left, right in pairs
    ]
    similar_ids = {
        doc_id
        for doc_id, (left, right) in enumerate(shingle_sets)
        if len(left & right) / len(left | right) >= 0.8
    }
    docs_df = documents(spark, enumerate(map("\n".join, pairs)))
    detected_ids = {
        doc_id
        for doc_id, _, n_removed, _ in collect_deduplicated_lines(docs_df)
        if n_removed
    }
    assert detected_ids <= similar_ids
    assert 300 < 0.98 * len(similar_ids) <= len(detected_ids) < 600


def test_repetitive_lines_match_regardless_of_length(spark):
    rng = random.Random(7)
    # Synthetic separator lines and spam.
    patterns = [
        *"=-*_#~",
        "-=",
        "+--",
        "buy now ",
        *(f"{generate_text(rng, rng.randrange(1, 5))} " for _ in range(41)),
    ]
    rows = list(
        enumerate(
            "\n".join(pattern * repeats for repeats in (10, 25, 60, 150, 400))
            for pattern in patterns
        )
    )
    actual = collect_deduplicated_lines(documents(spark, rows))
    assert sum(n_removed for _, _, n_removed, _ in actual) == 4 * len(patterns)
    assert actual == expected_lines(rows)


@pytest.mark.parametrize(
    ("shorter", "longer", "recall"),
    [
        (12, 13, 0.985),
        (15, 17, 0.975),
        (16, 17, 0.998),
        (23, 27, 0.975),
        (34, 40, 0.98),
    ],
)
def test_default_bands_have_high_recall_on_short_lines(spark, shorter, longer, recall):
    rng = random.Random(8)
    lines = ["".join(rng.choices(ascii_lowercase, k=longer)) for _ in range(2000)]
    rows = list(enumerate(f"{line}\n{line[:shorter]}" for line in lines))
    similar_ids = {
        doc_id for doc_id, _, n_removed, _ in expected_lines(rows) if n_removed
    }
    detected_ids = {
        doc_id
        for doc_id, _, n_removed, _ in collect_deduplicated_lines(
            documents(spark, rows)
        )
        if n_removed
    }
    assert len(similar_ids) == len(rows)
    assert len(detected_ids) >= recall * len(similar_ids)


def test_band_buckets_match_reference_minhash_for_all_line_lengths(
    spark, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("abcdefgé語", k=length)) for length in (*range(1, 80), 5000)
    ] + ["-" * 40 + "the end"]
    lines_df = spark.createDataFrame(list(enumerate(texts)), "node bigint, text string")
    shingles_df = lines_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(text) - 7, 1))) AS start"
    ).selectExpr(
        "node", "xxhash64(encode(substring(text, start, 8), 'UTF-16LE')) AS shingle"
    )
    minhash_exprs = [
        f"min(xxhash64(shingle ^ {n * int(GOLDEN_GAMMA) % 2**64 - 2**63}L))"
        for n in range(1, 33)
    ]
    bands_sql = ", ".join(
        f"xxhash64({band}, {', '.join(minhash_exprs[band::8])})" for band in range(8)
    )
    actual_df = line_dedup._band_buckets(lines_df, LineSimilarity())
    assert dict(actual_df.collect()) == dict(
        shingles_df.groupBy("node").agg(expr(f"array({bands_sql})")).collect()
    )
    actual_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_lines_with_one_candidate_per_bucket_are_verified_without_prefilters(spark):
    rng = random.Random(10)
    pair_text = generate_text(rng, 30)
    cluster_text = generate_text(rng, 30)
    texts = [
        pair_text,
        f"{pair_text}!",
        generate_text(rng, 30),
        cluster_text,
        f"{cluster_text}!",
        f"{cluster_text}?",
        f"{cluster_text}.",
    ]
    buckets = [[0], [0, 1], [1], [2], [2], [2, 3], [3]]
    lines_df = spark.createDataFrame(
        zip(range(7), buckets, texts), "node bigint, buckets array<bigint>, text string"
    )
    with StagingTables(spark) as staging:
        colliding_df = find_colliding_nodes(lines_df).join(
            lines_df.select("node", "text"), "node"
        )
        candidates_df = staging.hold(
            line_dedup._with_prefilter_columns(colliding_df, LineSimilarity())
        )
        assert sorted(
            row.node for row in candidates_df.where("bitmap IS NOT NULL").collect()
        ) == [3, 4, 5]
        roots_df = find_similar_groups(
            candidates_df, line_dedup._build_comparison(LineSimilarity()), staging
        )
        assert dict(roots_df.collect()) == {1: 0, 4: 3, 5: 3, 6: 3}


def test_empty_corpus_has_no_groups_or_lines(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert not collect_deduplicated_lines(documents(spark, []))


def test_repeated_lines_query_covers_every_document_and_line(spark, datasets):
    rows = read_rows(datasets["small"], "documents")
    lines = [line for row in rows for line in row["text"].split("\n")]
    actual = queries.repeated_lines(spark, datasets["small"]).toPandas()
    assert (len(actual), actual.n_lines.sum()) == (len(rows), len(lines))
    exact_duplicates = sum(
        count - 1 for line, count in Counter(lines).items() if line.strip()
    )
    assert exact_duplicates <= actual.n_removed.sum() <= 1.3 * exact_duplicates
