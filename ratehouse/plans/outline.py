"""A persisted summary of the fact table that lets daily loads avoid a full table scan.

A load needs the (base, date) pairs already loaded, the latest date per base currency, and the maximum fact id.
One summary row per base and date provides all three.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.concurrency import together
from ratehouse.schemas import FACTS, Table
from ratehouse.sources.store import Change
from ratehouse.star import StarSchema

# `fact_id` is the maximum per base and date. A (base, date) pair loaded across several writes has several rows.
FACT_SUMMARY = Table(
    "fact_outline",
    {"base_currency": "string", "date_id": "bigint", "fact_id": "bigint"},
)


def get_summary_star(change: Change) -> StarSchema:
    """Refresh the fact summary and return a star schema that uses it in place of the fact table."""
    _refresh_fact_summary(change)
    return StarSchema(
        lambda table: change.read(FACT_SUMMARY if table is FACTS else table)
    )


def append_facts(change: Change, facts: DataFrame) -> None:
    """Append facts and their summary rows concurrently."""
    _refresh_fact_summary(change)
    together(
        change.spark,
        lambda: change.append(FACTS, facts),
        lambda: change.append(FACT_SUMMARY, _summarise_facts(facts)),
    )
    change.notes[FACT_SUMMARY.name] = change.paths(FACTS)


@contextmanager
def preserve_fact_summary(change: Change) -> Iterator[None]:
    """Keep an up-to-date summary valid across a block that rewrites fact files. The block must not change any facts."""
    was_current = change.notes.get(FACT_SUMMARY.name) == change.paths(FACTS)
    yield
    if was_current:
        change.notes[FACT_SUMMARY.name] = change.paths(FACTS)


def _refresh_fact_summary(change: Change) -> None:
    """Incrementally summarise facts appended by other jobs, or rebuild the summary if they rewrote existing files.

    The summary tracks which paths it covers, so those jobs do not need to know about it.
    """
    current_paths = set(change.paths(FACTS))
    summarised_paths = set(change.notes.get(FACT_SUMMARY.name, []))
    if current_paths == summarised_paths:
        return
    if summarised_paths < current_paths:
        change.append(
            FACT_SUMMARY,
            _summarise_facts(change.read(FACTS, current_paths - summarised_paths)),
        )
    else:
        change.replace(FACT_SUMMARY, _summarise_facts(change.read(FACTS)))
    change.notes[FACT_SUMMARY.name] = change.paths(FACTS)


def _summarise_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("base_currency", "date_id").agg(
        expr("max(fact_id) AS fact_id")
    )
