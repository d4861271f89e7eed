"""Tests that commits are atomic and rewrite as few files as possible."""

import shutil

import pytest

from ratehouse.schemas import DIM_CURRENCY, FACTS, Table
from ratehouse.sources.store import Change, Store
from ratehouse.sources.warehouse import Warehouse
from tests.building import make_df, collect_sorted

NOTES_TABLE = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
OTHERS_TABLE = Table("others", NOTES_TABLE.columns, key=("id",))


def append(store: Store, *rows: tuple) -> None:
    with store.change() as change:
        change.append(NOTES_TABLE, make_df(store.spark, NOTES_TABLE, rows).coalesce(1))


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    append(store, (1, "kept"))
    with pytest.raises(ZeroDivisionError), store.change() as change:
        change.append(OTHERS_TABLE, make_df(spark, OTHERS_TABLE, [(2, "lost")]))
        change.replace(NOTES_TABLE, make_df(spark, NOTES_TABLE, [(3, "lost")]))
        assert collect_sorted(change.read(NOTES_TABLE)) == [(3, "lost")]
        raise ZeroDivisionError
    assert collect_sorted(store.read(NOTES_TABLE)) == [(1, "kept")]
    assert collect_sorted(store.read(OTHERS_TABLE)) == []


def test_rejects_second_concurrent_commit(store):
    first, second = Change(store), Change(store)
    first.create(NOTES_TABLE)
    second.create(OTHERS_TABLE)
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert store.version() == 1


def test_version_returns_latest_commit(store):
    for version in range(1, 20):
        with store.change() as change:
            assert change.claim(f"input {version}")
            assert not change.claim("input 1")
        assert store.version() == version


def test_empty_append_creates_no_commit(store):
    append(store, (1, "only"))
    append(store)
    assert store.version() == 1


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path / "100% odd name"))
    append(store, (1, "a"), (2, "b"))
    unaffected_files = set(store.read(NOTES_TABLE).inputFiles())
    append(store, (3, "c"), (None, "d"), (4, "e"))
    before_df = store.read(NOTES_TABLE)
    with store.change() as change:
        change.upsert(
            NOTES_TABLE,
            make_df(spark, NOTES_TABLE, [(3, None), (None, "D"), (5, "f")]).select(
                "text", "id"
            ),
        )
    assert collect_sorted(store.read(NOTES_TABLE)) == [
        (None, "D"),
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "e"),
        (5, "f"),
    ]
    assert (
        set(store.read(NOTES_TABLE).inputFiles()) & set(before_df.inputFiles())
        == unaffected_files
    )
    assert (3, "c") in collect_sorted(before_df)


def test_store_is_relocatable(spark, store, tmp_path):
    append(store, (1, "a"))
    append(store, (2, "b"), (3, "c"))
    with store.change() as change:
        change.delete(NOTES_TABLE, make_df(spark, NOTES_TABLE, [(2,), (2,), (9,)]))
    relocated_df = Store(
        spark, shutil.copytree(tmp_path / "store", str(tmp_path / "elsewhere"))
    ).read(NOTES_TABLE)
    assert collect_sorted(relocated_df) == [(1, "a"), (3, "c")]
    assert all("elsewhere" in file for file in relocated_df.inputFiles())


def test_new_session_can_query_warehouse_tables_by_name(spark, warehouse):
    new_session = spark.newSession()
    version = warehouse.version()
    Warehouse.open(new_session, warehouse.location)
    counts_df = new_session.sql(
        "SELECT count(*), count(fact_id) FROM dim_currency LEFT JOIN fact_exchange_rate USING (currency_id)"
    )
    assert collect_sorted(counts_df) == [(5, 0)]
    assert warehouse.version() == version


def test_table_names_resolve_only_to_open_warehouse(spark, warehouse, tmp_path):
    for location, fact_id in ((warehouse.location, 1), (str(tmp_path / "other"), 2)):
        with Warehouse(spark, location).change() as change:
            change.append(FACTS, make_df(spark, FACTS, [(fact_id, 1, 1)]))
        assert collect_sorted(spark.sql("SELECT fact_id FROM fact_exchange_rate")) == [
            (1,)
        ]


def test_modifying_copy_leaves_original_unchanged(spark, datasets, tmp_path):
    warehouse_copy = Warehouse.copy_of(spark, datasets["odd"], str(tmp_path / "copy"))
    original_rows = collect_sorted(warehouse_copy.read(DIM_CURRENCY))
    with warehouse_copy.change() as change:
        change.delete(DIM_CURRENCY, change.read(DIM_CURRENCY))
    assert warehouse_copy.read(DIM_CURRENCY).isEmpty()
    assert (
        collect_sorted(
            Warehouse.copy_of(spark, datasets["odd"], str(tmp_path / "again")).read(
                DIM_CURRENCY
            )
        )
        == original_rows
    )
