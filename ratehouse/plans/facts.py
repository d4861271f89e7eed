"""Jobs that append to, correct and deduplicate the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.concurrency import together
from ratehouse.operators.joins import (
    broadcast_calendar,
    lookup,
    matching,
    split_by_bloom_filter,
    prune_history,
)
from ratehouse.operators.keys import get_max_key
from ratehouse.operators.quotes import (
    FACT_GRAIN,
    get_latest_corrections,
    find_duplicate_quotes,
    with_fact_id,
)
from ratehouse.operators.shapes import union_by_name
from ratehouse.schemas import FACTS, STAGED_FACTS, Table
from ratehouse.scratch import materialize_as_table
from ratehouse.sources.warehouse import Warehouse
from ratehouse.star import StarSchema

# Every row of each rejected batch; `fault` is null for rows that are themselves valid.
REJECTED_FACTS = Table(
    "refused_facts",
    {**STAGED_FACTS.columns, "fault": "string"},
    key=tuple(STAGED_FACTS.columns),
)


def with_faults(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Add a `fault` column with the first constraint each staged fact violates, or null if it is valid."""
    id_counts = staged.groupBy("fact_id").count()
    existing_ids = matching(
        prune_history(star.facts, staged, "fact_id").select("fact_id"),
        id_counts,
        ["fact_id"],
    )
    conflicting_ids = (
        existing_ids.union(id_counts.where("count > 1").select("fact_id"))
        .selectExpr("fact_id", "true AS clashes")
        .distinct()
    )
    currencies = star.currencies.selectExpr("currency_id", "true AS has_currency")
    dates = star.dates.selectExpr("date_id", "true AS has_date")
    flagged = lookup(staged, conflicting_ids, ["fact_id"], "left")
    flagged = lookup(flagged, currencies, ["currency_id"], "left").join(
        broadcast_calendar(dates), "date_id", "left"
    )
    return flagged.selectExpr(
        *staged.columns,
        """CASE WHEN fact_id IS NULL OR clashes THEN 'primary_key'
                WHEN date_id IS NULL OR currency_id IS NULL THEN 'not_null'
                WHEN has_date IS NULL OR has_currency IS NULL THEN 'foreign_key'
           END AS fault""",
    )


def append_batches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Append each batch of keyed facts, or write the whole batch to `REJECTED_FACTS` if any row violates a constraint.

    Returns one row per batch with its `offered_rows`, `bad_rows` and `appended_rows`, the last of which is counted
    from the written files.
    """
    with warehouse.change() as change:
        validated = materialize_as_table(with_faults(staged, StarSchema(change.read)))
        rejected_batches = (
            validated.where("fault IS NOT NULL").select("batch_id").distinct()
        )
        accepted = lookup(validated, rejected_batches, ["batch_id"], "left_anti")
        written, _ = together(
            change.spark,
            lambda: change.append(FACTS, accepted),
            lambda: change.append_new(
                REJECTED_FACTS,
                lookup(validated, rejected_batches, ["batch_id"], "left_semi"),
            ),
        )
    load_results = lookup(
        validated,
        written.selectExpr("fact_id", "true AS appended"),
        ["fact_id"],
        "left",
    )
    return load_results.groupBy("batch_id").agg(
        expr("count(*) AS offered_rows"),
        expr("count(fault) AS bad_rows"),
        expr("count(appended) AS appended_rows"),
    )


def merge_corrections(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert revised and late-arriving quotes for existing dates into the fact table.

    The latest published quote per base, date and currency updates the rate and timestamp of every matching fact,
    preserving its id; unmatched quotes are inserted. Only files containing a changed fact are rewritten. Facts are
    pruned and Bloom-filtered first, so the shuffle is mostly limited to the corrected (base, date) pairs.
    """
    with warehouse.change() as change:
        star = StarSchema(change.read)
        corrections = change.scratch.hold(
            get_latest_corrections(staged, star.dates, star.currencies)
        )
        pruned_facts = prune_history(star.facts, corrections, "date_id")
        candidates, _ = split_by_bloom_filter(
            pruned_facts, corrections, ["base_currency", "date_id"]
        )
        existing = candidates.selectExpr(
            *FACT_GRAIN, "fact_id", "struct(rate, timestamp) AS stored_value"
        )
        matched = change.scratch.hold(lookup(existing, corrections, FACT_GRAIN))
        updates = matched.where("stored_value IS DISTINCT FROM struct(rate, timestamp)")
        unmatched = corrections.join(
            matched.select(*FACT_GRAIN).distinct(), FACT_GRAIN, "left_anti"
        )
        inserts = with_fact_id(
            unmatched, get_max_key(star.facts, "fact_id"), within_day="currency_id"
        )
        change.upsert(
            FACTS, union_by_name(df.select(*FACTS.columns) for df in (updates, inserts))
        )


def remove_duplicate_facts(warehouse: Warehouse) -> None:
    """Deduplicate facts by base, date and currency, keeping the lowest `fact_id` regardless of its rate.

    Facts with a null base currency are all kept.
    """
    with warehouse.change() as change:
        facts = change.read(FACTS)
        duplicates = change.scratch.hold(find_duplicate_quotes(facts))
        change.delete(
            FACTS, lookup(facts, duplicates, FACT_GRAIN).where("fact_id > first_id")
        )
