"""The command line. It ends with status 1 when a refresh is refused or an audit finds a fault."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits import integrity, repair
from forecourt.incremental import daily, load_log, staging
from forecourt.plans.refresh import REJECTED_ROWS, refresh, refresh_with_quarantine
from forecourt.queries import all_queries
from forecourt.reports.standard import REPORT_YEAR, USA_PREFIX, all_reports
from forecourt.rules import warehouse_rules
from forecourt.schemas import ARRIVALS, CUSTOMERS, STAGING
from forecourt.session import build_session
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_path
from forecourt.streaming import monitors, normalize, prices
from forecourt.streaming.inbox import BATCH_BYTES, read_inbox
from forecourt.streaming.staging import CURRENT_ROWS, REJECTED_MESSAGES, upsert_staging
from forecourt.streaming.store import StreamJob, StreamStore
from forecourt.warehouse import Warehouse

OK, FAILED = 0, 1
STREAM_JOBS = ("staging", "normalize", "prices", "health", "alerts")

# The other tables that streams keep, by the name that `show` knows them by.
STREAM_RESULTS = {
    "staging": ("staging", CURRENT_ROWS),
    "prices": ("prices", prices.BRAND_YEAR_PRICES),
    "health": ("health", monitors.DAILY_HEALTH),
    "alerts": ("alerts", monitors.PHONE_ALERTS),
    "rejected": ("normalize", REJECTED_MESSAGES),
}


def _get_target_namespace(spark: SparkSession, args: argparse.Namespace) -> Namespace:
    return Namespace(spark, args.namespace, args.location)


def _get_stream_store(
    spark: SparkSession, args: argparse.Namespace, job: str
) -> StreamStore:
    return StreamStore(spark, f"{args.location}/streams/{job}")


def _should_read_stream(
    args: argparse.Namespace, store: StreamStore, loaded: DataFrame
) -> bool:
    """A stream's tables are read on request, or where nothing has been loaded in another way."""
    return args.streamed or (bool(store.releases.published()) and loaded.isEmpty())


def _read_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    loaded = Warehouse.in_namespace(_get_target_namespace(spark, args))
    store = _get_stream_store(spark, args, "normalize")
    return (
        normalize.read_warehouse(store)
        if _should_read_stream(args, store, loaded.sales)
        else loaded
    )


def _read_staging(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    target = _get_target_namespace(spark, args)
    store = _get_stream_store(spark, args, "staging")
    target.create(STAGING)
    if _should_read_stream(args, store, target.read(STAGING)):
        return STAGING.conform(store.read(CURRENT_ROWS))
    return target.read(STAGING)


def _write_or_show(
    rows: DataFrame, args: argparse.Namespace, subfolder: str = ""
) -> None:
    if args.output:
        rows.write.parquet(f"{args.output}/{subfolder}")
    else:
        rows.show(args.show, truncate=60)


def _import(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append a folder of CSV feed files to the staging table."""
    target = _get_target_namespace(spark, args)
    staging.import_files(args.folder, target)
    _write_or_show(target.read(staging.REJECTED_LINES).groupBy("reason").count(), args)
    return OK


def _upsert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge a Parquet table of new and corrected feed messages into the staging table."""
    target = _get_target_namespace(spark, args)
    target.create(STAGING)
    merged = staging.upsert(
        target.read(STAGING), read_path(spark, args.arrivals, ARRIVALS), target
    )
    _write_or_show(merged.groupBy("outcome").count(), args)
    return OK


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the five tables from the staging table, or from --source."""
    target = _get_target_namespace(spark, args)
    if args.source:
        feed = read_path(spark, args.source, STAGING, args.format)
    else:
        feed = _read_staging(spark, args)
    if args.quarantine:
        refresh_with_quarantine(feed, target, args.today)
        _write_or_show(target.read(REJECTED_ROWS).groupBy("reason").count(), args)
        return OK
    result = refresh(feed, target, args.today, args.require_origin)
    _write_or_show(
        result.summary() if result.published else result.broken_rules(spark), args
    )
    return OK if result.published else FAILED


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add a Parquet table of feed messages to the five tables, without a full refresh."""
    arrivals = read_path(spark, args.arrivals, ARRIVALS)
    _write_or_show(
        daily.load_arrivals(arrivals, _get_target_namespace(spark, args), args.today),
        args,
    )
    return OK


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the six standard reports on the five tables."""
    options = args.discounted, args.year, args.prefix, args.cars_per_row
    for name, rows in all_reports(_read_warehouse(spark, args), *options).items():
        print(name)
        _write_or_show(rows, args, name)
    return OK


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the five tables against every rule."""
    rules = warehouse_rules(args.today, args.require_origin)
    scores = materialize(integrity.summary(_read_warehouse(spark, args), rules))
    _write_or_show(scores.orderBy("passed", "table_name", "rule_name"), args)
    return OK if scores.filter("NOT passed").isEmpty() else FAILED


def _repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take over a folder's five tables, merging duplicates and quarantining faulty rows."""
    target = _get_target_namespace(spark, args)
    repair.repair(
        Warehouse.in_folder(spark, args.data_dir), warehouse_rules(args.today), target
    )
    _write_or_show(
        repair.read_repair_outcomes(target).groupBy("table_name", "outcome").count(),
        args,
    )
    return OK


def _get_stream_job(target: Namespace, args: argparse.Namespace) -> StreamJob:
    if args.job == "alerts":
        target.create(CUSTOMERS)
        customers = monitors.cluster_by_phone(target.read(CUSTOMERS))
        return partial(monitors.alert_phone_conflicts, customers=customers)
    return {
        "staging": upsert_staging,
        "normalize": partial(normalize.normalize_feed, today=args.today),
        "prices": prices.update_prices,
        "health": monitors.update_health,
    }[args.job]


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Start or resume a stream over an inbox. Its tables lie in <location>/streams/<job>."""
    job = _get_stream_job(_get_target_namespace(spark, args), args)
    store = _get_stream_store(spark, args, args.job)
    messages = read_inbox(spark, args.inbox, args.batch_bytes)
    store.start(job, messages, args.every).awaitTermination()
    return OK


def _show(spark: SparkSession, args: argparse.Namespace) -> int:
    """Give a table that a stream keeps, as of its last finished batch."""
    job, table = STREAM_RESULTS[args.table]
    _write_or_show(_get_stream_store(spark, args, job).read(table), args)
    return OK


def _superseded(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the folders that newer ones have replaced. Nothing is deleted."""
    target = _get_target_namespace(spark, args)
    streams = (_get_stream_store(spark, args, job) for job in STREAM_JOBS)
    for store in (target, load_log.get_load_log(target), *streams):
        for folder in store.superseded_folders():
            print(folder)
    return OK


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)
    return OK


def _build_parser() -> argparse.ArgumentParser:
    place = argparse.ArgumentParser(add_help=False)
    place.add_argument("--location", required=True, help="folder that holds the tables")
    place.add_argument(
        "--namespace", default="forecourt", help="their namespace in the catalog"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    day = argparse.ArgumentParser(add_help=False)
    day.add_argument(
        "--today", type=date.fromisoformat, help="last day that a sale may have"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--streamed", action="store_true", help="read what a stream has stored"
    )

    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_import, place, output).add_argument("folder")
    command(_upsert, place, output).add_argument("arrivals")
    command(_load, place, output, day).add_argument("arrivals")
    command(_repair, place, output, day).add_argument("data_dir")

    options = command(_refresh, place, output, day, source)
    options.add_argument("--source", help="file or folder with the nine feed columns")
    options.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json"]
    )
    mode = options.add_mutually_exclusive_group()
    mode.add_argument(
        "--require-origin", action="store_true", help="skip brands without origin"
    )
    mode.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside and go on"
    )

    options = command(_report, place, output, source)
    options.add_argument(
        "--cars-per-row", type=int, help="list a buyer's cars in numbered parts"
    )
    options.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="year of the monthly means"
    )
    options.add_argument("--prefix", default=USA_PREFIX, help="phone prefix to count")
    options.add_argument(
        "--discounted", action="store_true", help="take discounts off the prices"
    )

    options = command(_audit, place, output, day, source)
    options.add_argument(
        "--require-origin", action="store_true", help="refuse a blank origin"
    )

    options = command(_stream, place, day)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "inbox", help="folder that Parquet files of messages are delivered to"
    )
    options.add_argument(
        "--every", help="interval such as '5 minutes'; else catch up and end"
    )
    options.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)

    command(_show, place, output).add_argument("table", choices=STREAM_RESULTS)
    command(_superseded, place)

    options = command(_query, output)
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Runs one command and returns its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return args.run(build_session(), args)
