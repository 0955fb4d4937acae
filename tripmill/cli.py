"""The command line. Each command is one job, for a person or a scheduler to start.

The exit status is 0 on success, 2 for wrong arguments, and 3 if the data was refused: a file is
missing or damaged, or a gate or a verification failed. Trying again will not help then, unlike
after any other error.
"""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics.demand import top_demand
from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.months import as_month, format_month, trip_file_name
from tripmill.named_queries import get_named_queries
from tripmill.plans import fact_marts, monthly, withdrawal
from tripmill.quality import verification
from tripmill.quality.rejections import quality_for_file
from tripmill.session import build_session, scratch_space
from tripmill.sources import compaction, filesystem, ledger, loader, tables, zone_lists
from tripmill.sources.csv_lines import read_lines
from tripmill.sources.files import Inbox
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming import intake, live_tables
from tripmill.streaming.arrivals import read_raw_stream

log = logging.getLogger(__name__)

DONE, REFUSED = 0, 3

_SETTING_TYPES = {
    "max_trip_distance_miles": float,
    "max_trip_duration_min": float,
    "max_rejected_pct": float,
    "min_day_share": float,
    "calendar_start": date.fromisoformat,
    "calendar_end": date.fromisoformat,
}

_STREAMS = {
    "raw": lambda raw, warehouse, _, interval: intake.load_raw(
        raw, warehouse, interval
    ),
    "quarantine": intake.flag_and_quarantine,
    "alerts": intake.watch_rejections,
    "facts": live_tables.upsert_facts,
    "revenue": live_tables.track_daily_revenue,
    "demand": live_tables.track_zone_demand,
    "spells": live_tables.track_busy_spells,
}

_DATED_TABLES = {
    table.name: table
    for table in (
        tables.FLAGGED,
        tables.ENRICHED,
        tables.FACTS,
        intake.ACCEPTED,
        intake.QUARANTINE,
    )
}


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    archives = {tables.RAW_TRIPS: args.raw_archive} if args.raw_archive else None
    return Warehouse(spark, args.warehouse, args.name, archives)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(**{name: getattr(args, name) for name in _SETTING_TYPES})


def _show_rows(rows: DataFrame) -> int:
    rows.show(50, truncate=60)
    return DONE


def _report_results(results: Iterable[monthly.MonthResult]) -> int:
    status = DONE
    for result in results:
        figures = (f"{name}={value}" for name, value in result.figures.items())
        print(format_month(result.month), result.outcome, *figures)
        status = status if result.published else REFUSED
    return status


def load_zones(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load zone lists from CSV files and merge them into the zones."""
    if absent := [path for path in args.files if not filesystem.exists(spark, path)]:
        raise FileNotFoundError(f"no such file: {', '.join(absent)}")
    warehouse = _build_warehouse(spark, args)
    entries = zone_lists.load_zone_lists(warehouse, read_lines(spark, args.files))
    zone_lists.upsert_zones(warehouse)
    _show_rows(entries.select("file_name", "status", "row_count", "first_error"))
    return (
        DONE if entries.filter(entries.status == ledger.FAILED).isEmpty() else REFUSED
    )


def load_month(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one month's trip file, unless it is loaded already."""
    warehouse = _build_warehouse(spark, args)
    file_name = trip_file_name(args.month)
    report = loader.load_month(warehouse, Inbox(args.inbox), args.month)
    held = loader.read_load_metrics(warehouse, file_name).first().file_rows
    print(f"{file_name} {report.outcome}: {report.rows_added} rows added, {held} held")
    return DONE


def load_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load trip files of any name, such as late ones, all or nothing. Replay their months next."""
    deliveries = [Inbox(args.inbox).delivery(name) for name in args.names]
    report = loader.load_new_files(_build_warehouse(spark, args), deliveries)
    print(f"{report.rows_added} rows added, {len(report.skipped)} file(s) skipped")
    return DONE


def run_month(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load, check, clean and publish one month."""
    warehouse = _build_warehouse(spark, args)
    return _report_results(
        [
            monthly.run_month(
                warehouse, Inbox(args.inbox), args.month, _build_settings(args)
            )
        ]
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check, clean and publish a range of loaded months."""
    warehouse = _build_warehouse(spark, args)
    return _report_results(
        monthly.backfill_months(warehouse, args.first, args.last, _build_settings(args))
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Process a loaded month again, and show the tables before and after."""
    result, comparison = monthly.replay_month(
        _build_warehouse(spark, args), args.month, _build_settings(args)
    )
    _show_rows(comparison)
    return _report_results([result])


def import_history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take over a Parquet table of raw trips, and derive every layer from it without gates."""
    warehouse = _build_warehouse(spark, args)
    loader.import_raw(warehouse, spark.read.parquet(args.path))
    monthly.rebuild_without_gates(warehouse, _build_settings(args))
    return DONE


def withdraw(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take wrongly loaded trip files back out of every layer."""
    changes = withdrawal.withdraw_files(_build_warehouse(spark, args), args.names)
    if args.output:
        changes.write.parquet(args.output)
    return _show_rows(changes.groupBy("file_before", "change_type").count())


def verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count each stored layer against the one before, and show the latest loads."""
    warehouse = _build_warehouse(spark, args)
    _show_rows(verification.read_load_history(warehouse))
    if args.file:
        _show_rows(quality_for_file(warehouse.read(tables.DATA_QUALITY), args.file))
    checks = sorted(verification.verify_warehouse(warehouse).collect())
    failed = [check for check in checks if not check.passed]
    for name, scope, expected, found, _ in failed:
        print(f"{name} {scope} failed: expected {expected}, found {found}")
    print(f"{len(checks) - len(failed)} of {len(checks)} checks passed")
    return REFUSED if failed else DONE


def refresh_marts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring the marts up to date with the stored facts, such as those that a stream added."""
    fact_marts.refresh_marts(_build_warehouse(spark, args))
    return DONE


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the small files of a stored table."""
    table = _DATED_TABLES[args.table]
    target_bytes = args.target_mib << 20
    rewritten = compaction.compact_table(
        _build_warehouse(spark, args), table, target_bytes
    )
    print(f"{len(rewritten)} partition(s) rewritten")
    return DONE


def show_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show where and when demand is highest, from the stored facts of the calendar's months."""
    warehouse = _build_warehouse(spark, args)
    facts = warehouse.read(tables.FACTS, _build_settings(args).calendar_months)
    return _show_rows(top_demand(facts, warehouse.read(tables.DIM_ZONE)))


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the raw trips that arrive in a folder."""
    arriving = read_raw_stream(spark, args.folder)
    warehouse = _build_warehouse(spark, args)
    settings = _build_settings(args)
    _STREAMS[args.stream](
        arriving, warehouse, settings, args.interval
    ).awaitTermination()
    return DONE


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query on a folder of input tables."""
    rows = get_named_queries()[args.query](spark, args.data_dir)
    if args.output is None:
        return _show_rows(rows)
    rows.write.parquet(args.output)
    return DONE


def _build_parser() -> argparse.ArgumentParser:
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    storage.add_argument("--name", help="the prefix of the warehouse's databases")
    storage.add_argument(
        "--raw-archive", help="raw trips stored earlier, to be read in place"
    )
    settings = argparse.ArgumentParser(add_help=False)
    for name, kind in _SETTING_TYPES.items():
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_SETTINGS, name)
        settings.add_argument(
            option, type=kind, default=default, help=f"default: {default}"
        )
    month = argparse.ArgumentParser(add_help=False)
    month.add_argument("month", type=as_month, help="YYYY-MM")
    inbox = argparse.ArgumentParser(add_help=False)
    inbox.add_argument(
        "--inbox", required=True, help="the folder that trip files are delivered to"
    )

    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        return options

    command(load_zones, storage).add_argument("files", nargs="+")
    command(load_month, month, inbox, storage)
    command(load_files, inbox, storage).add_argument("names", nargs="+")
    command(run_month, month, inbox, storage, settings)
    months = command(backfill, storage, settings)
    months.add_argument("first", type=as_month, help="YYYY-MM")
    months.add_argument("last", type=as_month, help="YYYY-MM, included")
    command(replay, month, storage, settings)
    command(import_history, storage, settings).add_argument("path")
    withdrawn = command(withdraw, storage)
    withdrawn.add_argument("names", nargs="+")
    withdrawn.add_argument(
        "--output", help="a new folder for the list of changed facts"
    )
    command(verify, storage).add_argument(
        "--file", help="also show this file's stored quality"
    )
    command(refresh_marts, storage)
    compacted = command(compact, storage)
    compacted.add_argument("table", choices=list(_DATED_TABLES))
    compacted.add_argument(
        "--target-mib", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )
    command(show_report, storage, settings)
    streams = command(stream, storage, settings)
    streams.add_argument("stream", choices=list(_STREAMS))
    streams.add_argument(
        "folder", help="where Parquet files with the raw trip columns arrive"
    )
    streams.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    named = command(query)
    named.add_argument(
        "query", choices=list(get_named_queries()), metavar="query", help="%(choices)s"
    )
    named.add_argument(
        "data_dir", help="the folder that holds each table as <name>.parquet"
    )
    named.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        with scratch_space():
            return args.job(build_session(), args)
    except (FileNotFoundError, loader.LoadAborted) as refusal:
        log.error("%s", refusal)
        return REFUSED
