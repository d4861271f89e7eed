"""End-to-end load tests: surrogate keys, reruns, interruptions and missing dates."""

import os

import pytest
from ratehouse.clock import Clock
from ratehouse.plans import fetching, refresh
from ratehouse.plans.outline import get_summary_star
from ratehouse.schemas import DIM_CURRENCY, DIM_DATE, FACTS
from ratehouse.sources.landing import DocumentFolder
from ratehouse.sources.warehouse import Warehouse
from tests.building import (
    CLOCK,
    day,
    make_df,
    make_page,
    make_pages_df,
    make_responses_df,
    make_snapshot,
    make_standard_page,
    collect_sorted,
)

FIVE_DAY_SNAPSHOTS = [
    make_snapshot(
        1,
        {"USD": 1, "EUR": 0.75, "ZZZ": 9, "GBP": 0.5, "JPY": 100},
        timestamp=820454400,
    ),
    make_snapshot(2, []),
    make_snapshot(3, {"JPY": 108, "EUR": 1.0, "GBP": 0.625, "USD": 1}),
    make_snapshot(4, {}),
    make_snapshot(5, {"EUR": 0.875, "GBP": None, "USD": 1}, timestamp=0),
]


def run_refresh(warehouse: Warehouse, rows: list[dict], clock: Clock = CLOCK):
    spark = warehouse.spark
    return refresh.refresh(
        spark,
        make_responses_df(spark, *rows),
        make_pages_df(spark, make_standard_page()),
        warehouse.location,
        clock,
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Return a new warehouse with the five daily snapshots loaded in a single run."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("five_days")))
    run_refresh(warehouse, FIVE_DAY_SNAPSHOTS)
    return warehouse


def test_initial_load_assigns_contiguous_date_and_fact_keys(loaded):
    source_timestamp = 820454400
    now = CLOCK.epoch_seconds
    assert collect_sorted(loaded.read(DIM_DATE)) == [
        (1, day(1), 1996, 1, 1),
        (2, day(3), 1996, 1, 3),
        (3, day(5), 1996, 1, 5),
    ]
    assert collect_sorted(loaded.read(FACTS)) == [
        (1, 1, 1, 1.0, "USD", source_timestamp),
        (2, 1, 2, 0.75, "USD", source_timestamp),
        (3, 1, 3, 0.5, "USD", source_timestamp),
        (4, 1, 4, 100.0, "USD", source_timestamp),
        (5, 2, 4, 108.0, "USD", now),
        (6, 2, 2, 1.0, "USD", now),
        (7, 2, 3, 0.625, "USD", now),
        (8, 2, 1, 1.0, "USD", now),
        (9, 3, 2, 0.875, "USD", now),
        (10, 3, 3, None, "USD", now),
        (11, 3, 1, 1.0, "USD", now),
    ]


@pytest.mark.parametrize(("precision", "stored"), [("2", 2), ("two", None)])
def test_initial_load_tolerates_mismatched_attribute_types(
    spark, empty_warehouse, precision, stored
):
    catalog_df = make_pages_df(
        spark,
        make_page({"id": 2, "short_code": "EUR", "code": 978, "precision": precision}),
    )
    assert (
        refresh.refresh(
            spark,
            make_responses_df(spark, *FIVE_DAY_SNAPSHOTS),
            catalog_df,
            empty_warehouse.location,
            CLOCK,
        ).count()
        == 3
    )
    assert collect_sorted(empty_warehouse.read(DIM_CURRENCY), "code", "precision") == [
        ("978", stored)
    ]


def test_backfill_selects_earliest_document_and_breaks_ties_by_filename(
    spark, warehouse, tmp_path
):
    for day_number in range(1, 6):
        partition_dir = (
            tmp_path
            / f"saved/snapshots/requested_base=USD/requested_date={day(day_number)}"
        )
        partition_dir.mkdir(parents=True)
        for name, mtime, rate in (("a", 2000, 3), ("b", 1000, 1), ("c", 1000, 2)):
            (partition_dir / f"{name}.json").write_text(
                make_snapshot(day_number, {"EUR": rate})["body"]
            )
            os.utime(partition_dir / f"{name}.json", (mtime, mtime))
    snapshots_df = DocumentFolder(spark, str(tmp_path / "saved")).snapshots()
    assert (
        collect_sorted(refresh.backfill(warehouse, snapshots_df, day(3), CLOCK), "rate")
        == [(1.0,)] * 3
    )
    assert (
        collect_sorted(refresh.backfill(warehouse, snapshots_df, day(1), CLOCK), "rate")
        == [(1.0,)] * 2
    )


def test_summary_star_reflects_appends_and_rewrites_by_other_jobs(spark, warehouse):
    with warehouse.change() as change:
        change.append(
            FACTS, make_df(spark, FACTS, [(1, 1, 1, 1.0, "USD"), (2, 1, 2, 1.0, "USD")])
        )
        initial_files = get_summary_star(change).facts.inputFiles()
        change.append(FACTS, make_df(spark, FACTS, [(7, 2, 1, 1.0, None)]))
        summary_df = get_summary_star(change).facts
        assert collect_sorted(summary_df) == [(None, 2, 7), ("USD", 1, 2)]
        assert set(initial_files) < set(summary_df.inputFiles())
        change.delete(FACTS, make_df(spark, FACTS, [(2,), (7,)]))
        assert collect_sorted(get_summary_star(change).facts) == [("USD", 1, 1)]


def test_quarantine_records_rejected_and_missing_days_once(spark, loaded):
    later_clock = Clock.at("1996-01-09")
    responses_df = make_responses_df(
        spark,
        *FIVE_DAY_SNAPSHOTS,
        {**make_snapshot(7, {}), "body": None, "error": "timeout"},
        make_snapshot(5, {"EUR": 9}),
    )
    refresh.quarantine(loaded, responses_df, later_clock)
    assert collect_sorted(
        refresh.quarantine(loaded, responses_df, later_clock),
        "requested_date",
        "reason",
        "responses",
    ) == [
        (day(2), "no_rates", 1),
        (day(4), "no_rates", 1),
        (day(5), "duplicate_date", 1),
        (day(6), "fetch_failed", 0),
        (day(7), "fetch_failed", 1),
        (day(8), "fetch_failed", 0),
    ]


def test_pending_days_start_after_each_high_water_mark(spark, loaded):
    bases_df = fetching.get_known_bases(
        loaded.star(), make_responses_df(spark), ["EUR"]
    )
    assert collect_sorted(
        fetching.find_pending_days(bases_df, Clock.at("1996-01-07"), start=day(5))
    ) == [
        ("EUR", day(5), "1996-01-05", None),
        ("EUR", day(6), "1996-01-06", None),
        ("USD", day(6), "1996-01-06", day(5)),
    ]


def test_finds_missing_days_for_up_to_date_base_currency(spark, loaded):
    bases_df = fetching.get_known_bases(loaded.star(), make_responses_df(spark))
    assert fetching.find_pending_days(bases_df, CLOCK).isEmpty()
    assert collect_sorted(
        fetching.find_missing_days(bases_df, loaded.star(), CLOCK)
    ) == [("USD", day(2)), ("USD", day(4))]
    bases_with_eur_df = fetching.get_known_bases(
        loaded.star(), make_responses_df(spark), ["EUR"]
    )
    assert collect_sorted(
        fetching.find_missing_days(
            bases_with_eur_df, loaded.star(), CLOCK, start=day(5)
        )
    ) == [("EUR", day(5))]
