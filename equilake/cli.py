"""Load, follow and report on landed equity-market feeds."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from equilake import catalog
from equilake.analytics import stored
from equilake.jobs import daily_bars
from equilake.jobs.ingest import QuoteFiles
from equilake.plans import nightly, publish, watchlist
from equilake.session import build_session
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import TABLES
from equilake.sources.warehouse import Warehouse
from equilake.streaming import members, quotes, reports, valuation

STREAMS = {
    "daily_bars": quotes.DailyBars,
    "dedupe_quotes": quotes.DedupedQuotes,
    "latest_quotes": quotes.LatestQuotes,
    "weekly_market_totals": quotes.WeeklyMarketTotals,
    "financials": reports.Financials,
    "latest_forecasts": reports.LatestForecasts,
    "index_members": members.IndexMembers,
    "valuation_scores": valuation.ValuationScores,
}


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _refresh(args: argparse.Namespace) -> None:
    """Run all nine loads for a day."""
    spark = build_session()
    nightly.refresh(
        spark, args.feeds, args.tables, args.as_of, args.landed_by, args.rerun
    )
    nightly.collect_table_stats(Warehouse(spark, args.tables)).show()


def _load(args: argparse.Namespace) -> None:
    """Run one load for a day."""
    spark = build_session()
    nightly.JOBS[args.job].run(
        Feeds(spark, args.feeds), Warehouse(spark, args.tables), args.as_of
    )


def _backfill(args: argparse.Namespace) -> None:
    """Load a long history of daily bars in batches that survive a stop."""
    spark = build_session()
    feeds = Feeds(spark, args.feeds)
    warehouse = Warehouse(spark, args.tables)
    daily_bars.backfill(feeds, warehouse, args.as_of, args.batches)


def _watchlist(args: argparse.Namespace) -> None:
    """Bring only the named securities up to date."""
    watchlist.refresh_by_codes(
        build_session(), args.code, args.feeds, args.tables, args.as_of
    )


def _ingest(args: argparse.Namespace) -> None:
    """Take a delivery of CSV quote files into a typed table and its quarantine."""
    QuoteFiles(build_session(), f"{args.tables}/ingested").ingest(
        args.files, args.label
    )


def _publish(args: argparse.Namespace) -> None:
    """Copy stored tables to the database that the Spark settings name."""
    spark = build_session()
    database = publish.configured_database(spark)
    if database is None:
        raise SystemExit(
            f"Set {publish.DATABASE_URL} to the JDBC address of the database"
        )
    for name in args.table:
        publish.publish_table(Warehouse(spark, args.tables), name, database)


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current as feed files arrive."""
    job = STREAMS[args.job](build_session(), f"{args.tables}/streams/{args.job}")
    job.start(args.feeds, args.every, args.files_per_batch).awaitTermination()
    _write_or_show(job.read(), args.output)


def _compact(args: argparse.Namespace) -> None:
    """Rewrite the tables of a stopped stream in one piece, so that they stay quick to read."""
    STREAMS[args.job](build_session(), f"{args.tables}/streams/{args.job}").compact()


def _overview(args: argparse.Namespace) -> None:
    """Sum up each security from the stored tables."""
    _write_or_show(
        stored.overview(Warehouse(build_session(), args.tables), args.as_of),
        args.output,
    )


def _screen(args: argparse.Namespace) -> None:
    """List the cheapest profitable securities from the stored tables."""
    warehouse = Warehouse(build_session(), args.tables)
    _write_or_show(stored.screen_securities(warehouse, args.as_of), args.output)


def _show(args: argparse.Namespace) -> None:
    """Show or export a stored table."""
    _write_or_show(
        Warehouse(build_session(), args.tables).read(args.table), args.output
    )


def _list(args: argparse.Namespace) -> None:
    """List the reports."""
    for name, report in catalog.discover_reports().items():
        print(f"{name:32}{catalog.summary(report)}")


def _report(args: argparse.Namespace) -> None:
    """Compute one report from the feeds."""
    report = catalog.discover_reports().get(args.name)
    if report is None:
        raise SystemExit(
            f"There is no report named {args.name!r}; see the list command"
        )
    given = {
        name: getattr(args, name) for name in ("as_of", "earlier", "start", "codes")
    }
    options = {name: value for name, value in given.items() if value is not None}
    for name in given:
        flag = f"--{name.replace('_', '-')}"
        if name in options and name not in inspect.signature(report).parameters:
            raise SystemExit(f"{args.name} takes no {flag}")
        if name not in options and name in catalog.get_required_date_params(report):
            raise SystemExit(f"{args.name} needs {flag}")
    _write_or_show(report(build_session(), args.feeds, **options), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="equilake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    shared = {
        "--feeds": {
            "required": True,
            "help": "folder with one <feed>.parquet per feed",
        },
        "--tables": {"required": True, "help": "folder of the stored tables"},
        "--as-of": {"required": True, "help": "the day to load or report up to", **day},
        "--output": {
            "help": "new folder for the whole result as Parquet, instead of a preview"
        },
    }

    def command(action, *options: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        about = action.__doc__
        added = commands.add_parser(name, help=about, description=about)
        added.set_defaults(action=action)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    loading = ("--feeds", "--tables", "--as-of")
    refresh = command(_refresh, *loading)
    refresh.add_argument(
        "--landed-by", help="ignore rows that landed after this day", **day
    )
    refresh.add_argument(
        "--rerun", action="store_true", help="repeat jobs that already ran"
    )
    command(_load, *loading).add_argument("job", choices=nightly.JOBS)
    command(_backfill, *loading).add_argument("--batches", type=int, default=8)
    command(_watchlist, *loading).add_argument("code", nargs="+")

    ingest = command(_ingest, "--tables")
    ingest.add_argument("files", help="folder of CSV files")
    ingest.add_argument(
        "--label", required=True, help="name of the delivery; each is taken once"
    )
    command(_publish, "--tables").add_argument("table", choices=TABLES, nargs="+")

    stream = command(_stream, "--feeds", "--tables", "--output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running and look for files this often: '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    command(_compact, "--tables").add_argument("job", choices=STREAMS)

    command(_overview, "--tables", "--as-of", "--output")
    command(_screen, "--tables", "--as-of", "--output")
    command(_show, "--tables", "--output").add_argument("table", choices=TABLES)
    command(_list)
    report = command(_report, "--feeds", "--output")
    report.add_argument("name")
    report.add_argument("--as-of", help="the day to report up to", **day)
    report.add_argument("--earlier", help="the day of the first run of a replay", **day)
    report.add_argument("--start", help="the first day that a scan reads", **day)
    report.add_argument("--codes", nargs="+", help="the securities that a scan reads")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line. Cluster and Spark settings come from ``spark-submit``."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("equilake").setLevel(logging.INFO)
    args = _build_parser().parse_args(arguments)
    args.action(args)
