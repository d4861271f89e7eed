"""Load, maintain and query an exchange-rate warehouse."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ratehouse.analytics import monitoring, reports
from ratehouse.clock import HISTORY_START, Clock
from ratehouse.operators.constraints import IntegrityError
from ratehouse.plans import (
    compaction,
    currencies,
    facts,
    fetching,
    loading,
    refresh,
    upkeep,
)
from ratehouse.plans.outline import get_summary_star
from ratehouse.schemas import FACTS, SNAPSHOT_RESPONSES
from ratehouse.session import start_session
from ratehouse.sources.landing import DocumentFolder, LandingZone
from ratehouse.sources.provider import Provider, ProviderError
from ratehouse.sources.store import Change
from ratehouse.sources.warehouse import Warehouse
from ratehouse.star import StarSchema
from ratehouse.streaming.feed import Feed
from ratehouse.streaming.snapshots import load_snapshots

log = logging.getLogger(__name__)

# Read from the environment because command-line arguments are visible to every user on the machine.
ACCESS_KEY_VARIABLE = "RATEHOUSE_ACCESS_KEY"

REPORTS: dict[str, Callable[[StarSchema, argparse.Namespace], DataFrame]] = {
    "counts": lambda star, args: reports.table_counts(star),
    "latest": lambda star, args: reports.latest_rates(star),
    "trend": lambda star, args: reports.currency_trend(star, args.code),
    "cross": lambda star, args: reports.cross_rate(star, args.code, args.against),
    "ranges": lambda star, args: reports.widest_ranges(star, args.top),
    "progress": lambda star, args: monitoring.get_load_progress(star, args.now),
    "gaps": lambda star, args: monitoring.find_missing_date_ranges(star),
    "audit": lambda star, args: monitoring.audit(star),
    "coverage": lambda star, args: monitoring.currency_coverage(star),
}


def run_fetch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Request the catalogue and every pending day from the provider, and land the answers."""
    provider = Provider(
        args.snapshot_url,
        args.catalog_url,
        access_key=os.environ.get(ACCESS_KEY_VARIABLE, ""),
        requests_per_second=args.requests_per_second,
        connections=args.connections,
    )
    landing = LandingZone(warehouse.spark, args.landing)
    # This change is never committed, so fetching can run concurrently with a stream that writes to the warehouse.
    star = get_summary_star(Change(warehouse))
    bases_df = fetching.get_known_bases(star, landing.snapshots(), args.bases)
    if args.gaps:
        requests_df = fetching.find_missing_days(bases_df, star, args.now, args.start)
    else:
        requests_df = fetching.find_pending_days(bases_df, args.now, args.start)
    responses_df = fetching.fetch(requests_df, provider, landing, args.now)
    log.info(
        "Landed %d responses, %d of them errors.",
        *responses_df.selectExpr("count(*)", "count(error)").first(),
    )


def run_refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load each base's landed days after its last stored one; the first run also loads the catalogue."""
    source = _get_source(warehouse, args)
    if args.bases:
        with warehouse.change() as change:
            resume_date = fetching.get_earliest_resume_date(
                get_summary_star(change), args.bases, args.start
            )
        recent_df = source.snapshots(resume_date)
        responses_df = recent_df.where(recent_df["requested_base"].isin(args.bases))
    else:
        responses_df = source.snapshots()
    new_facts_df = refresh.refresh(
        warehouse.spark,
        responses_df,
        source.catalog(),
        warehouse.location,
        args.now,
        args.start,
    )
    log.info("Loaded %d facts.", new_facts_df.count())


def run_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load every landed day since the start that a base lacks, gaps included."""
    new_facts_df = refresh.backfill(
        warehouse, _get_source(warehouse, args).snapshots(), args.start, args.now
    )
    log.info("Loaded %d facts.", new_facts_df.count())


def run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load responses as they land, late days included, resuming from saved progress."""
    landing = LandingZone(warehouse.spark, args.landing)
    currencies.prepare_currencies(warehouse, landing.catalog())
    load_snapshots(
        Feed(landing.path(SNAPSHOT_RESPONSES), args.progress, args.interval), warehouse
    ).awaitTermination()


def run_currencies(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh the currency dimension from the latest catalogue, and load the dropped quotes that it explains."""
    if not currencies.refresh_currencies(
        warehouse, _get_source(warehouse, args).catalog()
    ):
        raise IntegrityError(warehouse.read(currencies.CURRENCY_VIOLATIONS))
    log.info("Recovered %d facts.", loading.load_unmatched(warehouse).count())


def run_quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Record and list the requested days that cannot be loaded, with their reasons."""
    _write_or_show(
        refresh.quarantine(
            warehouse, _get_source(warehouse, args).snapshots(), args.now, args.start
        ),
        args,
    )


def run_deduplicate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Restore one fact per base, day and currency."""
    facts.remove_duplicate_facts(warehouse)


def run_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the small files that daily loads leave."""
    if args.resort:
        compaction.compact(warehouse, FACTS, everything=True)
    compaction.compact_all(warehouse)


def run_unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the files that no table uses any more. Nothing is removed."""
    _write_or_show(compaction.unused_files(warehouse), args)


def run_export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish all rates as one flat data set in folders by year."""
    log.info(
        "Exported %d rates.",
        upkeep.export_flat_rates(warehouse.star(), args.target).count(),
    )


def run_report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run one of the standard reports."""
    _write_or_show(REPORTS[args.name](warehouse.star(), args), args)


def run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL over dim_currency, dim_date and fact_exchange_rate."""
    _write_or_show(warehouse.spark.sql(args.statement), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per `run_` function, using its docstring as the help text."""
    time_parser, source_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    time_parser.add_argument(
        "--now",
        type=Clock.at,
        default=Clock.now(),
        help="an ISO time to use as the present",
    )
    time_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=HISTORY_START,
        help="the first day of history",
    )
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="a folder that `fetch` filled")
    source_group.add_argument(
        "--documents", help="a folder of JSON documents, one per file"
    )
    output_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    output_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print if there is no --output",
    )

    parser = argparse.ArgumentParser(prog="ratehouse", description=__doc__)
    parser.add_argument(
        "warehouse", help="the warehouse's folder; it is created if absent"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    fetch_parser = add_command("fetch", run_fetch, time_parser)
    fetch_parser.epilog = (
        f"The access key is taken from the environment variable {ACCESS_KEY_VARIABLE}."
    )
    fetch_parser.add_argument(
        "--landing", required=True, help="the folder to land responses in"
    )
    fetch_parser.add_argument(
        "--snapshot-url", required=True, help="a template with {base}, {date} and {key}"
    )
    fetch_parser.add_argument(
        "--catalog-url", required=True, help="a template with {key} and perhaps {page}"
    )
    fetch_parser.add_argument(
        "--bases",
        nargs="+",
        default=fetching.DEFAULT_BASES,
        help="bases to add to the known ones",
    )
    fetch_parser.add_argument(
        "--gaps",
        action="store_true",
        help="also request the earlier days that a backfill needs",
    )
    fetch_parser.add_argument(
        "--requests-per-second", type=float, default=Provider.requests_per_second
    )
    fetch_parser.add_argument("--connections", type=int, default=Provider.connections)
    refresh_parser = add_command("refresh", run_refresh, source_parser, time_parser)
    refresh_parser.add_argument(
        "--bases",
        nargs="+",
        help="load only these bases, and skip the folders that all are past",
    )
    add_command("backfill", run_backfill, source_parser, time_parser)
    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument(
        "--landing", required=True, help="a folder that `fetch` fills"
    )
    stream_parser.add_argument(
        "--progress",
        required=True,
        help="the folder in which the stream saves its progress",
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for input this often, such as "1 minute"',
    )
    add_command("currencies", run_currencies, source_parser)
    add_command("quarantine", run_quarantine, source_parser, time_parser, output_parser)
    add_command("deduplicate", run_deduplicate)
    add_command("compact", run_compact).add_argument(
        "--resort", action="store_true", help="also sort all facts anew"
    )
    add_command("unused", run_unused, output_parser)
    add_command("export", run_export).add_argument(
        "target", help="the folder to publish in"
    )
    report_parser = add_command("report", run_report, time_parser, output_parser)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--code",
        default="EUR",
        help="the currency of `trend`, and the first of `cross`",
    )
    report_parser.add_argument(
        "--against", default="GBP", help="the second currency of `cross`"
    )
    report_parser.add_argument(
        "--top", type=int, default=5, help="how many currencies `ranges` lists per base"
    )
    add_command("sql", run_sql, output_parser).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 on a provider or input error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(Warehouse.open(start_session(), args.warehouse), args)
    except (ProviderError, IntegrityError, currencies.NoCurrenciesError) as error:
        log.error("%s", error)
        return 1
    return 0


def _get_source(
    warehouse: Warehouse, args: argparse.Namespace
) -> LandingZone | DocumentFolder:
    return (
        LandingZone(warehouse.spark, args.landing)
        if args.landing
        else DocumentFolder(warehouse.spark, args.documents)
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
