"""End-to-end CLI tests, from ingesting provider files to generating reports."""

import json
from pathlib import Path

import pytest

from ratehouse.cli import main
from ratehouse.sources.landing import DocumentFolder, LandingZone
from tests.building import day, make_snapshot, make_standard_page, collect_sorted

NOW_ARGS = ["--now", "1996-01-04T12:00"]


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([str(tmp_path / "warehouse"), *map(str, args)])


def save(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_fetch_stream_and_report(spark, run, tmp_path):
    service_dir = tmp_path / "service"
    landing_args = ["--landing", tmp_path / "landing"]
    url_args = [
        "--snapshot-url",
        service_dir.as_uri() + "/{base}/{date}",
        "--catalog-url",
        service_dir.as_uri() + "/catalog",
    ]
    save(service_dir / "catalog", make_standard_page()["body"])
    for day_number in (1, 2, 3):
        save(
            service_dir / "USD" / str(day(day_number)),
            make_snapshot(day_number, {"EUR": day_number, "GBP": 2})["body"],
        )

    assert run("fetch", *landing_args, *url_args, *NOW_ARGS) == 0
    assert run("stream", *landing_args, "--progress", tmp_path / "progress") == 0
    assert run("report", "cross", "--output", tmp_path / "cross") == 0

    ratios = collect_sorted(
        spark.read.parquet(str(tmp_path / "cross")), "date", "exchange_rate_ratio"
    )
    assert ratios == [(day(1), 0.5), (day(2), 1.0), (day(3), 1.5)]


def test_refresh_from_documents_and_query_them(run, tmp_path, capsys):
    documents_dir = tmp_path / "documents"
    save(
        documents_dir / "snapshots/requested_base=USD/requested_date=1996-01-02/a.json",
        '{\n"rates": {\n"JPY": 123.5\n}\n}',
    )
    assert run("refresh", "--documents", documents_dir, *NOW_ARGS) == 1

    save(
        documents_dir / "catalog/fetch_date=1996-01-04/a.json",
        make_standard_page()["body"],
    )
    assert run("refresh", "--documents", documents_dir, *NOW_ARGS) == 0
    assert (
        run(
            "sql",
            "SELECT date, rate FROM fact_exchange_rate JOIN dim_date USING (date_id)",
        )
        == 0
    )
    assert "|1996-01-02|123.5|" in capsys.readouterr().out


def test_refresh_with_explicit_bases_prunes_completed_year_partitions(
    spark, run, tmp_path
):
    documents_dir = tmp_path / "documents"
    landing = LandingZone(spark, str(tmp_path / "landing"))
    save(
        documents_dir / "catalog/fetch_date=1996-01-04/a.json",
        make_standard_page()["body"],
    )
    for base, day_number in (("USD", 400), ("USD", 401), ("GBP", 401)):
        body = json.dumps({"base": base, "rates": {"EUR": day_number}})
        save(
            documents_dir
            / f"snapshots/requested_base={base}/requested_date={day(day_number)}/a.json",
            body,
        )
    source = DocumentFolder(spark, str(documents_dir))
    landing.add_catalog(source.catalog())
    landing.add_snapshots(source.snapshots())
    args = ["refresh", "--landing", tmp_path / "landing", "--bases", "USD", "--now"]
    assert run(*args, f"{day(401)}T12:00") == 0

    # Inject a corrupt file so that any scan that reads this partition fails.
    save(
        tmp_path / "landing/snapshot_responses/requested_year=1996/part-0.parquet",
        "not Parquet",
    )
    assert run(*args, f"{day(402)}T12:00") == 0
    assert collect_sorted(
        spark.table("fact_exchange_rate"), "base_currency", "rate"
    ) == [("USD", 400.0), ("USD", 401.0)]


def test_maintenance_commands_succeed_with_empty_fact_table(run, warehouse, tmp_path):
    documents_args = ["--documents", tmp_path / "documents"]
    assert run("currencies", *documents_args) == 0
    assert run("quarantine", *documents_args, *NOW_ARGS) == 0
    assert run("compact", "--resort") == 0
    assert run("export", tmp_path / "export") == 0
    assert run("deduplicate") == run("unused") == run("report", "audit") == 0
