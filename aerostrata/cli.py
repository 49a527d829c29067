"""Command-line interface for loading, maintaining and inspecting a warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerostrata.functions.times import utc_now
from aerostrata.jobs.closing import close_period, reopen_period
from aerostrata.jobs.compaction import compact_log
from aerostrata.jobs.detail import rebuild_detail_layer
from aerostrata.jobs.directory import backfill_stations, rekey_detail_layer
from aerostrata.jobs.lineage import write_fact_lineage
from aerostrata.jobs.mart import (
    delete_withdrawn_facts,
    load_mart,
    refresh_daily_summary,
)
from aerostrata.jobs.rollback import take_back_file, take_back_load
from aerostrata.jobs.runner import run_warehouse
from aerostrata.jobs.shared_mart import register_contributor
from aerostrata.jobs.status import file_verdicts, quarantine_counts, table_counts
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.plans.departures import OWN_AUTHOR
from aerostrata.schema import CONTRIBUTORS
from aerostrata.session import build_session
from aerostrata.sources.csv import DAY_FIRST, FEEDS, TIME_FORMATS, Delivery

_FEEDS = {feed.name: feed for feed in FEEDS}


def _read_airports(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.parquet(args.airports)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV files through all layers into the mart and refresh its daily summary."""
    run_warehouse(
        warehouse.spark,
        warehouse.location,
        _read_airports(warehouse, args),
        args.flights,
        Delivery(args.weather, station=args.station),
        author=args.author,
        time_formats=[TIME_FORMATS[name] for name in args.time_formats],
        full_refresh=args.full_refresh,
        republish=args.republish,
        database=warehouse.database,
        by_day=warehouse.by_day,
    )
    refresh_daily_summary(warehouse, args.full_refresh or args.republish)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill quarantined observations whose stations are now in the airport directory."""
    backfill_stations(
        warehouse, _read_airports(warehouse, args), utc_now(), args.author
    )
    refresh_daily_summary(warehouse)


def _rollback(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll back one raw load or one source file across all layers."""
    feed = _FEEDS[args.feed]
    airports = _read_airports(warehouse, args)
    if args.file:
        take_back_file(
            warehouse, feed, args.file, airports, utc_now(), args.author, args.loaded_at
        )
    else:
        take_back_load(
            warehouse, feed, args.loaded_at, airports, utc_now(), args.author
        )
    refresh_daily_summary(warehouse, full_refresh=True)


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the detail layer from staging and delete the author's facts for flights withdrawn from staging."""
    airports = _read_airports(warehouse, args)
    now = utc_now()
    rekey_detail_layer(warehouse, airports, now, args.author)
    rebuild_detail_layer(warehouse, airports, now)
    load_mart(warehouse, now, args.author, full_refresh=True)
    delete_withdrawn_facts(warehouse, airports, args.author)
    refresh_daily_summary(warehouse, full_refresh=True)


def _close(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Archive the author's facts before a cutoff and purge that period from the live layers."""
    close_period(warehouse, _read_airports(warehouse, args), args.before, args.author)


def _reopen(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Restore a closed period to the live layers and apply its deferred corrections."""
    raw_logs = [warehouse.read(feed.raw) for feed in FEEDS]
    reopen_period(
        warehouse,
        *raw_logs,
        _read_airports(warehouse, args),
        utc_now(),
        args.since,
        args.author,
    )
    refresh_daily_summary(warehouse)


def _trace(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the source file and line number of each of the author's facts to the fact_lineage table."""
    write_fact_lineage(warehouse, _read_airports(warehouse, args), args.author)


def _register(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the author's entry in the contributor register."""
    register_contributor(warehouse.table(CONTRIBUTORS), args.author, args.members)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Delete old superseded rows from the raw logs."""
    for feed in FEEDS:
        compact_log(warehouse.table(feed.raw), feed.staging, args.before)


def _status(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show table and quarantine row counts, and the most recently rejected files."""
    table_counts(warehouse).show(truncate=False)
    quarantine_counts(warehouse).orderBy("table_name", "reason").show(truncate=False)
    file_verdicts(warehouse).filter("NOT accepted").orderBy(
        "loaded_ts", ascending=False
    ).show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("location", help="the warehouse's folder")
    common.add_argument(
        "--database",
        help="its catalog database (default: a name derived from the folder)",
    )
    common.add_argument(
        "--mart-location", help="the folder of a mart shared with others; needed once"
    )
    common.add_argument(
        "--register-location",
        help="the folder of the shared contributor register; needed once",
    )
    common.add_argument(
        "--by-month",
        action="store_true",
        help="partition new tables by month, for little data",
    )
    common.add_argument(
        "--author",
        type=int,
        default=OWN_AUTHOR,
        help="our contributor id (default: %(default)s)",
    )
    common.add_argument(
        "--local-cores", type=int, help="run on this machine rather than on a cluster"
    )

    parser = argparse.ArgumentParser(prog="aerostrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    actions_with_airports = (
        _load,
        _backfill,
        _rollback,
        _rebuild,
        _close,
        _reopen,
        _trace,
    )
    add_arg = {}
    for action in (*actions_with_airports, _register, _compact, _status):
        subparser = subparsers.add_parser(
            action.__name__.lstrip("_"), parents=[common], help=action.__doc__
        )
        subparser.set_defaults(action=action)
        add_arg[action] = subparser.add_argument
    for action in actions_with_airports:
        add_arg[action](
            "--airports", required=True, help="the airport directory, as Parquet"
        )
    add_arg[_load](
        "--flights", nargs="*", default=[], help="flight files, folders or globs"
    )
    add_arg[_load](
        "--weather", nargs="*", default=[], help="weather files, folders or globs"
    )
    add_arg[_load]("--station", help="the station of the weather files (default: LNK)")
    add_arg[_load](
        "--time-formats",
        nargs="+",
        choices=TIME_FORMATS,
        default=[DAY_FIRST.name],
        help="of the weather",
    )
    add_arg[_load](
        "--full-refresh",
        action="store_true",
        help="carry a changed directory through all stored rows",
    )
    add_arg[_load](
        "--republish", action="store_true", help="write all our facts to the mart again"
    )
    add_arg[_rollback]("--feed", required=True, choices=_FEEDS)
    add_arg[_rollback](
        "--loaded-at", type=datetime.fromisoformat, help="the load's loaded_ts"
    )
    add_arg[_rollback](
        "--file",
        help="a file's name in the file log; with --loaded-at, only that delivery of it",
    )
    add_arg[_reopen](
        "--since",
        type=datetime.fromisoformat,
        help="the new cutoff (default: reopen everything)",
    )
    add_arg[_close](
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="the cutoff scheduled time",
    )
    add_arg[_register]("--members", required=True, help="the text of the entry")
    add_arg[_compact](
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="the cutoff load time",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.action is _rollback and not (args.loaded_at or args.file):
        parser.error("rollback needs --loaded-at or --file")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse(
        spark or build_session(local_cores=args.local_cores),
        args.location,
        args.database,
        mart_location=args.mart_location,
        register_location=args.register_location,
        by_day=not args.by_month,
    )
    args.action(warehouse, args)
