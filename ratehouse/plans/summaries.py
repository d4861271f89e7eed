"""Small aggregate tables that serve queries over the full history without rescanning it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from ratehouse.functions.dates import grain
from ratehouse.functions.rates import is_finite
from ratehouse.operators.series import SERIES_KEY
from ratehouse.schemas import Table
from ratehouse.sources.store import Store
from ratehouse.star import StarSchema

# A sketch has 2^14 registers: at most 16 KiB, with a standard error of 0.8 percent.
HLL_PRECISION = 14

RATE_RANGES = Table(
    "rate_ranges",
    {
        "base_currency": "string",
        "currency_id": "bigint",
        "fact_count": "bigint",
        "min_rate": "double",
        "max_rate": "double",
        "rate_variance": "double",
    },
    key=tuple(SERIES_KEY),
)

MONTHLY_PAIRS = Table(
    "monthly_pairs",
    {"year": "int", "month": "int", "fact_count": "bigint", "sketch": "binary"},
    key=("year", "month"),
)


def merge_rate_ranges(store: Store, facts: DataFrame, delivery: str) -> None:
    """Merge a batch of facts into `RATE_RANGES`, using `delivery` as an idempotency key to skip repeated batches."""
    finite_rate = when(is_finite("rate"), col("rate"))
    per_fact_ranges = facts.dropna(subset=SERIES_KEY).select(
        *SERIES_KEY,
        expr("1L AS fact_count"),
        finite_rate.alias("min_rate"),
        finite_rate.alias("max_rate"),
    )
    with store.change() as change:
        if change.claim(f"{RATE_RANGES.name}/{delivery}"):
            change.merge(
                RATE_RANGES,
                _aggregate_ranges(per_fact_ranges),
                lambda existing, incoming: _aggregate_ranges(
                    existing.unionByName(incoming)
                ),
            )


def write_pair_sketches(store: Store, star: StarSchema) -> None:
    """Upsert a HyperLogLog sketch of the quoted (base, currency) pairs for each month that has facts in `star`.

    Existing rows for other months are left unchanged.
    """
    by_month = (
        star.dated_facts().where("base_currency IS NOT NULL").groupBy("year", "month")
    )
    sketch_expr = f"hll_sketch_agg(xxhash64(base_currency, currency_id), {HLL_PRECISION}) AS sketch"
    with store.change() as change:
        change.upsert(
            MONTHLY_PAIRS,
            by_month.agg(expr("count(*) AS fact_count"), expr(sketch_expr)),
        )


def estimate_pairs(store: Store) -> DataFrame:
    """Roll up `MONTHLY_PAIRS` into exact fact counts and approximate distinct pairs per month, per year and overall."""
    totals = (
        store.read(MONTHLY_PAIRS)
        .rollup("year", "month")
        .agg(
            expr("sum(fact_count) AS fact_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS pairs"),
        )
    )
    return totals.select(grain(), "*")


def _aggregate_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*SERIES_KEY).agg(
        expr("sum(fact_count) AS fact_count"),
        expr("min(min_rate) AS min_rate"),
        expr("max(max_rate) AS max_rate"),
        expr("max(max_rate) - min(min_rate) AS rate_variance"),
    )
