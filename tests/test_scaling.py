"""Tests for the physical plan properties that scalability depends on."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame

from ratehouse.analytics import trends
from ratehouse.operators import snapshots
from ratehouse.operators.joins import lookup, not_matching
from ratehouse.queries import conversions, loads, series
from ratehouse.scratch import ScratchTables, get_scratch_root
from ratehouse.sources.landing import LandingZone
from tests.building import (
    day,
    make_responses_df,
    make_snapshot,
    make_star,
    collect_sorted,
)

# Simulate cluster-scale data: treat a few megabytes as a skewed partition and disable automatic broadcast joins.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("join", [lookup, not_matching])
def test_skew_join_applies_when_right_side_is_aggregated(
    spark, settings, plan_of, join
):
    settings(LARGE_SCALE_SPARK_CONF)
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )
    joined_df = join(
        skewed_df, spark.range(1000).toDF("key").groupBy("key").count(), ["key"]
    )
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        series.base_strength_index,
        series.correlation_with_eur,
        conversions.cross_rate_matrix,
        conversions.triangular_rate_check,
        conversions.format_converted_amounts,
    ],
)
def test_queries_broadcast_only_date_dimension_and_avoid_python_udfs(
    spark, datasets, settings, plan_of, query
):
    settings(LARGE_SCALE_SPARK_CONF)
    plan = plan_of(query(spark, datasets["small"]))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {"date_id"}
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


def test_series_scan_facts_once_with_predicate_pushdown_and_column_pruning(
    spark, datasets, plan_of, jobs
):
    plan = plan_of(series.daily_rate_changes(spark, datasets["small"]))
    assert jobs() == 0 and plan.count("fact_exchange_rate") == 1
    assert "GreaterThan(rate,0.0)" in plan and "timestamp" not in plan


def test_skewed_duplicates_are_partially_aggregated_before_first_shuffle(
    spark, plan_of
):
    duplicates = [(2, "USD", "EUR", 3.0 + n) for n in range(20_000)]
    changes_df = trends.daily_changes(
        make_star(spark, [(1, "USD", "EUR", 2.0), *duplicates])
    )
    plan = plan_of(changes_df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("partial_min_by") > plan.rindex("Exchange hashpartitioning")
    assert collect_sorted(changes_df, "date", "relative_change") == [
        (day(1), None),
        (day(2), 0.5),
    ]


@pytest.mark.parametrize("query", [series.top_daily_movers])
def test_top_n_limit_is_applied_before_shuffle(spark, datasets, plan_of, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(query(spark, datasets["small"]))
    )


def test_order_conversion_avoids_shuffle(spark, datasets, settings, plan_of):
    settings(LARGE_SCALE_SPARK_CONF)
    assert "hashpartitioning" not in plan_of(
        conversions.convert_orders_asof(spark, datasets["small"])
    )


def test_documents_are_validated_once_and_parsed_once(spark, datasets, plan_of):
    assert (
        plan_of(loads.transform_snapshots(spark, datasets["small"])).count("from_json")
        == 2
    )


def test_only_duplicate_response_bodies_are_shuffled(spark, tmp_path, plan_of):
    rows = [
        {**make_snapshot(n, {"EUR": n}), "response_id": n} for n in [*range(100), 7, 7]
    ]
    make_responses_df(spark, *rows).repartition(
        spark.sparkContext.defaultParallelism
    ).write.parquet(str(tmp_path / "landed"))
    fields_df = snapshots.extract_fields(spark.read.parquet(str(tmp_path / "landed")))
    plan = plan_of(fields_df)
    assert re.findall(r"Exchange hashpartitioning\(([a-z_]+)#\d+L, \d+\)", plan) == [
        "response_id"
    ]
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    assert collect_sorted(fields_df, "response_id") == [(n,) for n in range(100)]


def test_cross_rate_from_snapshots_does_not_materialise_bodies(
    spark, datasets, plan_of
):
    assert "body" not in plan_of(
        conversions.cross_rate_from_snapshots(spark, datasets["small"])
    )


def test_date_range_prunes_landing_zone_partitions(spark, tmp_path, plan_of):
    landing = LandingZone(spark, str(tmp_path))
    landing.add_snapshots(
        make_responses_df(spark, make_snapshot(1, {}), make_snapshot(400, {}))
    )
    plan = plan_of(landing.snapshots(day(390), day(410)))
    assert re.search(r"PartitionFilters: \[[^]]*>= 1997", plan)
    assert "GreaterThanOrEqual(requested_date" in plan


def test_scratch_tables_use_shared_directory_and_are_cleaned_up(spark):
    tables = ScratchTables(spark)
    first_df = tables.advance(spark.range(3))
    second_df = tables.advance(first_df.selectExpr("id + 1 AS id"))
    old_path, new_path = (
        Path(urlsplit(df.inputFiles()[0]).path) for df in (first_df, second_df)
    )
    assert new_path.is_relative_to(urlsplit(get_scratch_root(spark)).path)
    assert new_path.exists() and not old_path.exists()
    tables.release()
    assert not new_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
