"""Find each series' most correlated peer with the same base currency, based on each month's returns.

Series in each (base, month) group are sorted by random-hyperplane LSH signature (Charikar, 2002), which places
correlated series close together, and then split into small blocks. Each block is compared with a single matrix
product inside a task. Groups with more blocks use more independent orderings.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.operators import series
from ratehouse.operators.joins import lookup
from ratehouse.operators.keys import with_group_row_number
from ratehouse.operators.series import SERIES_KEY
from ratehouse.scratch import materialize
from ratehouse.star import StarSchema

MONTH_KEY = ["base_currency", "month_start"]
MATCH_SCHEMA = "base_currency string, currency_id bigint, month_start date, similar_currency_id bigint, correlation double"

BLOCK_SIZE = 128

# Use enough orderings that a pair at STRONG_CORRELATION has at most MISS_PROBABILITY of never sharing a block.
STRONG_CORRELATION = 0.9
MISS_PROBABILITY = 0.03

HASH_BITS = 62
MAX_DAYS_IN_MONTH = 31


def most_similar(
    star: StarSchema, min_days: int = 15, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each candidate's `similar_currency_id` and the exact Pearson `correlation` of their returns per month.

    A (base, month) group qualifies if it has returns on at least `min_days` dates. Candidates are the series whose
    returns cover all of the group's dates and are not constant.
    """
    monthly_returns = materialize(
        series.compute_log_returns(series.get_points(star))
        .groupBy(*SERIES_KEY, expr("trunc(date, 'month') AS month_start"))
        .agg(
            expr("bit_or(shiftleft(1L, day(date))) AS days"),
            expr(
                "sort_array(collect_list(struct(date, log_return))).log_return AS moves"
            ),
        )
    )
    has_variance = "array_min(moves) < array_max(moves)"
    day_masks = monthly_returns.groupBy(*MONTH_KEY, "days").agg(
        expr(f"count_if({has_variance}) AS peers")
    )
    # If any series covers all of the month's dates, its bitmask is also the largest, so max_by selects it.
    full_coverage = day_masks.groupBy(*MONTH_KEY).agg(
        expr("bit_or(days) AS days"), expr("max_by(peers, days) AS peers")
    )
    groups = materialize(
        full_coverage.where(f"bit_count(days) >= {min_days} AND peers > 1")
    )
    return _search_by_hashing(
        lookup(monthly_returns.where(has_variance), groups, [*MONTH_KEY, "days"]),
        block_size,
    )


def _search_by_hashing(candidates: DataFrame, block_size: int) -> DataFrame:
    # Two series share a block if they agree on the bits that identify it, plus up to two more for block boundaries.
    bit_match_probability = 1 - math.acos(STRONG_CORRELATION) / math.pi
    miss_probability_sql = (
        f"1 - pow({bit_match_probability}, log2(blocks) + least(blocks - 1, 2))"
    )
    num_orderings_sql = (
        f"int(greatest(ceil(ln({MISS_PROBABILITY}) / ln({miss_probability_sql})), 1))"
    )
    replicated = candidates.selectExpr(
        "*", f"ceil(peers / {block_size}) AS blocks"
    ).selectExpr(
        "*", f"explode(sequence(1, {num_orderings_sql})) AS ordering", "0L AS signature"
    )
    hashed = replicated.mapInArrow(_compute_signatures, replicated.schema)
    ranked = with_group_row_number(
        hashed, [*MONTH_KEY, "ordering"], ["signature", "currency_id"], "place"
    )
    # Size the blocks evenly so that the last one never holds a single series.
    blocks = ranked.selectExpr("*", "(place - 1) * blocks DIV peers AS block")
    matches = blocks.groupBy(*MONTH_KEY, "ordering", "block").applyInArrow(
        _best_matches_in_block, MATCH_SCHEMA
    )
    return matches.groupBy(*SERIES_KEY, "month_start").agg(
        expr(
            "max_by(similar_currency_id, struct(correlation, similar_currency_id)) AS similar_currency_id"
        ),
        expr("max(correlation) AS correlation"),
    )


def _compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Populate `signature` with one bit per hyperplane of the ordering, indicating which side the series is on."""
    for batch in batches:
        vectors = _unit_vectors(batch["moves"])
        ordering = batch["ordering"].to_numpy()
        signature = np.zeros(batch.num_rows, np.int64)
        for seed in np.unique(ordering):
            planes = np.random.default_rng(seed).standard_normal(
                (MAX_DAYS_IN_MONTH, HASH_BITS)
            )
            signature[ordering == seed] = (vectors[ordering == seed] @ planes > 0) @ (
                1 << np.arange(HASH_BITS)
            )
        yield batch.drop_columns("signature").append_column(
            "signature", pa.array(signature)
        )


def _best_matches_in_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("currency_id")
    vectors = _unit_vectors(block["moves"].combine_chunks())
    correlations = vectors @ vectors.T
    np.fill_diagonal(correlations, -np.inf)
    matches = block.select([*SERIES_KEY, "month_start"])
    matches = matches.append_column(
        "similar_currency_id", block["currency_id"].take(correlations.argmax(axis=1))
    )
    return matches.append_column(
        "correlation", pa.array(correlations.max(axis=1).clip(-1, 1))
    )


def _unit_vectors(log_returns: pa.ListArray) -> np.ndarray:
    """Mean-centre, L2-normalise and zero-pad each list so that dot products equal correlations."""
    lengths = log_returns.value_lengths().to_numpy()[:, None]
    is_filled = np.arange(MAX_DAYS_IN_MONTH) < lengths
    vectors = np.zeros(is_filled.shape)
    vectors[is_filled] = log_returns.flatten().to_numpy()
    centred = (vectors - vectors.sum(axis=1, keepdims=True) / lengths) * is_filled
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
