"""Tests for the jobs that repair, summarise and export the fact table."""

import math
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from ratehouse.operators import joins
from ratehouse.plans import facts, summaries, upkeep
from ratehouse.schemas import DIM_DATE, FACTS, STAGED_FACTS, STAGED_QUOTES
from ratehouse.sources.files import Folder
from tests.building import day, make_df, make_quote, make_star, collect_sorted

EXISTING_ROWS = [
    (1, 1, 2, 1.0, "USD", 50),
    (2, 1, 2, 2.0, "USD", 50),
    (5, 1, 2, 3.0, None, 50),
    (6, 1, 2, 4.0, None, 50),
]


@pytest.fixture
def filled(spark, warehouse):
    """Return a warehouse with two pairs of duplicate facts on one date, one file per fact."""
    with warehouse.change() as change:
        change.append(DIM_DATE, make_df(spark, DIM_DATE, [(1, day(1), 1996, 1, 1)]))
        change.append(
            FACTS,
            make_df(spark, FACTS, EXISTING_ROWS).repartitionByRange(
                len(EXISTING_ROWS), "fact_id"
            ),
        )
    return warehouse


def test_batch_is_appended_or_quarantined_atomically(spark, filled):
    staged_rows = [
        (1, 10, 1, 1),
        (1, 11, 1, 3),
        (2, 12, 1, 1),
        (2, 1, 1, 1),
        (3, 13, None, 1),
        (4, 14, 1, 99),
        (5, 15, 1, 1),
        (6, 15, 1, 1),
    ]
    result_df = facts.append_batches(filled, make_df(spark, STAGED_FACTS, staged_rows))
    assert collect_sorted(result_df) == [
        (1, 2, 0, 2),
        (2, 2, 1, 0),
        (3, 1, 1, 0),
        (4, 1, 1, 0),
        (5, 1, 1, 0),
        (6, 1, 1, 0),
    ]
    assert [row[0] for row in collect_sorted(filled.read(FACTS))] == [
        1,
        2,
        5,
        6,
        10,
        11,
    ]
    assert collect_sorted(filled.read(facts.REJECTED_FACTS), "batch_id", "fault") == [
        (2, None),
        (2, "primary_key"),
        (3, "not_null"),
        (4, "foreign_key"),
        (5, "primary_key"),
        (6, "primary_key"),
    ]


def test_merge_corrections_preserves_keys_and_is_idempotent(spark, filled):
    corrections = [
        make_quote(1, 0, "EUR", None, timestamp=200),
        make_quote(2, 0, "EUR", 8.0),
        make_quote(2, 1, "GBP", math.nan),
        make_quote(3, 0, "JPY", 1.0, number=2),
    ]
    facts.merge_corrections(filled, make_df(spark, STAGED_QUOTES, corrections))
    version = filled.version()
    facts.merge_corrections(filled, make_df(spark, STAGED_QUOTES, corrections))
    assert filled.version() == version
    *existing, inserted = collect_sorted(filled.read(FACTS))
    assert existing == [
        (1, 1, 2, None, "USD", 200),
        (2, 1, 2, None, "USD", 200),
        *EXISTING_ROWS[2:],
    ]
    assert inserted == pytest.approx((7, 1, 3, math.nan, "USD", 100), nan_ok=True)


def test_deduplication_is_idempotent(filled):
    facts.remove_duplicate_facts(filled)
    version = filled.version()
    facts.remove_duplicate_facts(filled)
    assert filled.version() == version
    assert collect_sorted(filled.read(FACTS)) == [EXISTING_ROWS[0], *EXISTING_ROWS[2:]]


@pytest.mark.parametrize("job", [facts.remove_duplicate_facts])
def test_rewrite_interrupted_before_commit_leaves_facts_unchanged(
    filled, monkeypatch, job
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Folder, "publish_text", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        job(filled)
    assert collect_sorted(filled.read(FACTS)) == EXISTING_ROWS


def test_export_writes_parquet_partitioned_by_year_and_overwrites_previous(
    spark, tmp_path
):
    target = tmp_path / "flat rates"
    upkeep.export_flat_rates(
        make_star(spark, [(-1, "USD", "EUR", 1.0), (1, "USD", "EUR", 1.0)]), str(target)
    )
    star = make_star(spark, [(1, "USD", "EUR", 2.0), (400, None, "EUR", None)])
    upkeep.export_flat_rates(star, str(target))
    assert sorted(partition_dir.name for partition_dir in target.glob("year=*")) == [
        "year=1996",
        "year=1997",
    ]
    assert collect_sorted(spark.read.parquet(str(target)), "year", "rate") == [
        (1996, 2.0),
        (1997, None),
    ]

    star.facts = star.facts.repartition(2).withColumn(
        "rate", expr("if(fact_id = 2, raise_error('stop'), 3D)")
    )
    with pytest.raises(Exception, match="stop"):
        upkeep.export_flat_rates(star, str(target))
    assert collect_sorted(spark.read.parquet(str(target)), "year", "rate") == [
        (1996, 2.0),
        (1997, None),
    ]


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(FileExistsError):
        upkeep.export_flat_rates(make_star(spark, []), str(tmp_path))


def test_merge_rate_ranges_applies_each_batch_once(spark, store):
    summaries.merge_rate_ranges(store, make_df(spark, FACTS, EXISTING_ROWS), "history")
    batch_df = make_df(
        spark,
        FACTS,
        [
            (7, 1, 2, -1.0, "USD"),
            (8, 1, 2, math.inf, "USD"),
            (9, 1, 3, math.nan, "USD"),
        ],
    )
    for _ in range(2):
        summaries.merge_rate_ranges(store, batch_df, "monday")
    assert collect_sorted(store.read(summaries.RATE_RANGES)) == [
        ("USD", 2, 4, -1.0, 2.0, 3.0),
        ("USD", 3, 1, None, None, None),
    ]


def test_merge_corrections_prefilters_facts_before_shuffle_joins(
    spark, filled, monkeypatch
):
    join_input_counts = []

    def spy_join(join, df, *args):
        join_input_counts.append(df.count())
        return join(df, *args)

    other_facts_df = (
        spark.range(100, 20_100)
        .selectExpr("id", "1L", "2L", "1D", "concat('B', id)", "50L")
        .toDF(*FACTS.columns)
    )
    with filled.change() as change:
        change.append(FACTS, other_facts_df.coalesce(1))
    for module, name in (
        ("plans.facts", "lookup"),
        ("sources.store", "matching"),
        ("sources.store", "not_matching"),
    ):
        monkeypatch.setattr(
            f"ratehouse.{module}.{name}", partial(spy_join, getattr(joins, name))
        )
    corrections = [
        make_quote(1, 0, "EUR", 8.0, base_currency="B100"),
        make_quote(1, 1, "GBP", 9.0, base_currency="B100"),
    ]
    facts.merge_corrections(filled, make_df(spark, STAGED_QUOTES, corrections))
    assert join_input_counts == [1, 1, 1]
    updated = (100, 1, 2, 8.0, "B100", 100)
    inserted = (20_100, 1, 3, 9.0, "B100", 100)
    assert collect_sorted(filled.read(FACTS)) == [
        *EXISTING_ROWS,
        updated,
        *collect_sorted(other_facts_df)[1:],
        inserted,
    ]


def test_merge_corrections_is_exact_despite_prefilter_false_positives(
    spark, filled, monkeypatch
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    late_quotes = [
        make_quote(n, 0, "EUR", 9.0, base_currency=f"B{n}") for n in range(100, 400)
    ]
    facts.merge_corrections(
        filled,
        make_df(spark, STAGED_QUOTES, [make_quote(1, 0, "EUR", 8.0), *late_quotes]),
    )
    updated = [(n, 1, 2, 8.0, "USD", 100) for n in (1, 2)]
    inserted = [(7 + n, 1, 2, 9.0, f"B{100 + n}", 100) for n in range(300)]
    assert collect_sorted(filled.read(FACTS)) == updated + EXISTING_ROWS[2:] + inserted


def test_exports_and_appends_use_concurrent_writers_instead_of_sorting(
    spark, warehouse, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(*args, **kwargs):
        writer_limits.append(spark.conf.get(conf_key))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    # A single task writes more year partitions than the concurrent writer limit.
    star = make_star(spark, [(1 + n % 20 * 366, "USD", "EUR", 1.0) for n in range(100)])
    star.facts = star.facts.coalesce(1)
    with warehouse.change() as change:
        assert collect_sorted(change.append(FACTS, star.facts)) == collect_sorted(
            star.facts
        )
    assert collect_sorted(
        upkeep.export_flat_rates(star, str(tmp_path / "flat"))
    ) == collect_sorted(upkeep.denormalise_rates(star))
    assert len(list(tmp_path.glob("flat/year=*"))) == 20
    assert writer_limits == ["16", "16"] and spark.conf.get(conf_key) == "0"
