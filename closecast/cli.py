"""Command-line interface, run as ``python -m closecast <command>`` or via ``spark-submit``."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from closecast import catalog
from closecast.jobs import (
    daily,
    freshness,
    outpatient,
    pharmacy,
    recovery,
    rezoning,
    stages,
)
from closecast.jobs.line import Line, RunContext
from closecast.runtime import build_session
from closecast.sinks.backup import IncompleteBackupError
from closecast.sinks.folder import NotWrittenError
from closecast.sinks.stage import ExcessiveRowLossError, UnstableInputError
from closecast.sinks.store import DESTINATIONS, EXPORT, SERVING, Store
from closecast.sources import loading
from closecast.sources.files import read_sheet
from closecast.sources.rejects import TooManyRejectsError
from closecast.sources.schemas import SCHEMAS
from closecast.sources.sheets import SHEETS
from closecast.sources.warehouse import Warehouse
from closecast.streaming.orphans import start_orphan_alerts
from closecast.streaming.outpatient import start_daily_actuals, start_staging
from closecast.streaming.pharmacy import start_breach_alerts, start_deduplication
from closecast.streaming.stream import StreamConfig
from closecast.streaming.supply import start_run_rates

log = logging.getLogger(__name__)

PIPELINES = daily.LINES | {outpatient.PROJECTION_LINE.name: outpatient.PROJECTION_LINE}
DATED_PIPELINES = {"outpatient": outpatient, "pharmacy": pharmacy}
STEPS = {"all": Line.run, "stage": Line.stage, "publish": Line.publish}
STREAMS = {
    "stage_outpatient": start_staging,
    "daily_actuals": start_daily_actuals,
    "dedup_pharmacy": start_deduplication,
    "target_breach": start_breach_alerts,
    "supply_run_rate": start_run_rates,
    "orphan_alerts": start_orphan_alerts,
}

# These errors have actionable messages, so they are logged without a traceback.
HANDLED_ERRORS = (
    NotWrittenError,
    UnstableInputError,
    ExcessiveRowLossError,
    IncompleteBackupError,
    TooManyRejectsError,
    loading.InvalidSheet,
)


def share(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("a share lies between 0 and 1")
    return float(text)


SHARED_OPTIONS = {
    "--data": {"required": True, "help": "folder with the input tables"},
    "--store": {
        "required": True,
        "help": "folder with the stages and the published results",
    },
    "--run-date": {"type": date.fromisoformat, "help": "yyyy-mm-dd; today if left out"},
    "--append-late": {
        "action": "store_true",
        "help": "extend days and months that gained rows",
    },
    "--max-loss": {
        "type": share,
        "default": 1.0,
        "help": "share of rows that a load may withdraw",
    },
}


def ingest(options: argparse.Namespace) -> None:
    """Overwrite a table in the data directory with exported report files."""
    load_args = _build_warehouse(options), options.table, options.path
    if options.rejects:
        loading.salvage_extract(
            *load_args, options.rejects, options.format, options.max_rejected
        )
    else:
        loading.load_extract(*load_args, options.format)


def load_sheet(options: argparse.Namespace) -> None:
    """Overwrite a manually maintained sheet in the data directory with a CSV file."""
    loading.load_sheet(_build_warehouse(options), options.name, options.path)


def check_sheet(options: argparse.Namespace) -> int:
    """Print the raw value of every unparseable number in a manually maintained CSV sheet."""
    invalid_df = loading.unreadable_cells(build_session(), options.name, options.path)
    if invalid_df.isEmpty():
        return 0
    _print_csv(invalid_df.orderBy("row_no", "period"))
    return 1


def rezone(options: argparse.Namespace) -> None:
    """Remap the data directory and the store's staging tables to each subzone's current zone."""
    run = _build_run_context(options)
    rezoning.rezone_store(
        run, read_sheet(run.spark, options.path), rezoning.ZONED_TABLES
    )


def run_lines(options: argparse.Namespace) -> int:
    """Stage and publish the selected pipelines, or all six by default."""
    run = replace(
        _build_run_context(options),
        complete_sync=options.complete_sync,
        skip=options.skip,
    )
    pipelines = [PIPELINES[name] for name in options.line or daily.LINES]
    return (
        1
        if daily.run_pipelines(run, pipelines, STEPS[options.step], options.resume)
        else 0
    )


def sync(options: argparse.Namespace) -> None:
    """Reload the last six months of staged daily facts, or run a full refresh."""
    DATED_PIPELINES[options.line].sync(
        replace(_build_run_context(options), complete_sync=options.complete)
    )


def backfill(options: argparse.Namespace) -> None:
    """Reload a range of periods into a staging table, resuming any interrupted backfill."""
    DATED_PIPELINES[options.line].backfill(
        _build_run_context(options), options.first, options.last
    )


def list_changes(options: argparse.Namespace) -> None:
    """Print the day or month partitions changed by a staging table's latest load."""
    store = Store(build_session(), options.store)
    changes_df = stages.FACTS[options.stage].stage(store).last_changes()
    _print_csv(
        changes_df.filter("changed").drop("changed").orderBy(changes_df.columns[0])
    )


def audit(options: argparse.Namespace) -> int:
    """Scan the staging tables and print the partitions whose files fail the integrity check."""
    partitions_df = stages.audit(Store(build_session(), options.store), options.stage)
    return _print_findings(partitions_df, "damaged")


def drift(options: argparse.Namespace) -> int:
    """Print the staged partitions that differ from the current warehouse data."""
    return _print_findings(
        stages.drift(_build_run_context(options), options.stage), "stale"
    )


def write_drifted_rows(options: argparse.Namespace) -> None:
    """Write the rows that a complete sync would add to a stage or withdraw from it, as Parquet."""
    stages.drifted_rows(_build_run_context(options), options.stage).write.parquet(
        options.out
    )


def gather(options: argparse.Namespace) -> None:
    """Compact partitions that late-arriving rows have fragmented into many small files."""
    stages.gather(
        Store(build_session(), options.store), options.stage, options.min_folders
    )


def repair(options: argparse.Namespace) -> None:
    """Reload corrupt staging partitions from the warehouse."""
    stages.repair(_build_run_context(options), options.stage)


def back_up(options: argparse.Namespace) -> None:
    """Back up all snapshots, history tables and the zone mapping to another directory."""
    Store(build_session(), options.store).back_up(options.to)


def restore(options: argparse.Namespace) -> None:
    """Validate a backup and restore any data missing from the store."""
    Store(build_session(), options.store).restore(options.backup)


def catch_up(options: argparse.Namespace) -> int:
    """Rebuild the staging tables and run every missed day through the run date."""
    pipelines = [PIPELINES[name] for name in options.line or daily.LINES]
    return (
        1
        if daily.run_pipelines(
            _build_run_context(options), pipelines, recovery.catch_up
        )
        else 0
    )


def list_files(options: argparse.Namespace) -> None:
    """Print the current data files of a published report, for consumers outside Spark."""
    store = Store(build_session(), options.store)
    if options.destination == EXPORT:
        paths = store.export(options.report).files()
    else:
        paths = sorted(store.read(options.destination, options.report).inputFiles())
    print(*paths, sep="\n")


def list_superseded(options: argparse.Namespace) -> None:
    """Print the directories superseded by later writes, for a retention job."""
    for path in Store(build_session(), options.store).superseded(options.grace):
        print(path)


def expire(options: argparse.Namespace) -> None:
    """Expire superseded versions past the grace period and print each one's outcome and size."""
    result = Store(build_session(), options.store).expire(options.grace)
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(["outcome", "bytes", "path"])
    for outcome, versions in vars(result).items():
        writer.writerows((outcome, version.size, version.path) for version in versions)


def check_freshness(options: argparse.Namespace) -> None:
    """Report when the upstream loads last finished."""
    freshness.warehouse_freshness(
        build_session(), options.data, options.processes, options.datasets
    )


def list_reports(_: argparse.Namespace) -> None:
    """Print the name and summary of every report."""
    for name, report in catalog.reports().items():
        print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def make_report(options: argparse.Namespace) -> None:
    """Compute one report, and write it as Parquet or show its first rows."""
    report = catalog.reports().get(options.name)
    if report is None:
        raise SystemExit(
            f"There is no report {options.name!r}. The command 'reports' lists them."
        )
    accepts_as_of = "as_of" in inspect.signature(report).parameters
    kwargs = {"as_of": _get_run_date(options)} if accepts_as_of else {}
    df = report(build_session(), options.data, **kwargs)
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(truncate=False)


def follow(options: argparse.Namespace) -> None:
    """Run a streaming query over newly landed files, once or on a trigger interval."""
    config = StreamConfig(
        _build_warehouse(options),
        options.landing,
        options.output,
        interval=options.interval,
        state_partitions=options.state_partitions,
        expire_after=options.expire_after,
    )
    STREAMS[options.name](config).awaitTermination()


def _print_findings(partitions_df: DataFrame, flag_col: str) -> int:
    flagged_df = partitions_df.filter(flag_col).drop(flag_col)
    if flagged_df.isEmpty():
        return 0
    _print_csv(flagged_df.orderBy("stage", "slice"))
    return 1


def _print_csv(df: DataFrame) -> None:
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.data)


def _get_run_date(options: argparse.Namespace) -> date:
    return getattr(options, "run_date", None) or date.today()


def _build_run_context(options: argparse.Namespace) -> RunContext:
    run = RunContext.over(
        build_session(), options.data, _get_run_date(options), options.store
    )
    store = replace(run.store, max_loss=getattr(options, "max_loss", 1.0))
    return replace(run, store=store, append_late=getattr(options, "append_late", False))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closecast")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *shared_options: str) -> Callable:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in shared_options:
            command.add_argument(option, **SHARED_OPTIONS[option])
        return command.add_argument

    add_arg = add_command("ingest", ingest, "--data")
    add_arg("table", choices=SCHEMAS)
    add_arg("path", help="a file or a folder of files")
    add_arg("--format", choices=["csv", "json", "orc", "parquet"], default="csv")
    add_arg(
        "--rejects",
        help="new folder for CSV or JSON records that do not fit; else they fail",
    )
    add_arg(
        "--max-rejected",
        type=share,
        default=loading.MAX_REJECTED,
        help="share of all lines",
    )

    add_arg = add_command("load-sheet", load_sheet, "--data")
    add_arg("name", choices=loading.SHEET_LAYOUTS)
    add_arg("path", help="a CSV file whose first line names the columns")

    add_arg = add_command("check-sheet", check_sheet)
    add_arg("name", choices=SHEETS)
    add_arg("path", help="a CSV file whose first line names the columns")

    add_arg = add_command("rezone", rezone, "--data", "--store")
    add_arg("path", help="a CSV file with the columns subzone and zone")

    add_arg = add_command("run", run_lines, *SHARED_OPTIONS)
    add_arg("--line", action="append", choices=PIPELINES, help="may be repeated")
    add_arg("--step", choices=STEPS, default="all")
    add_arg(
        "--complete-sync",
        action="store_true",
        help="load all history, as a first run must",
    )
    add_arg("--skip", action="append", choices=[EXPORT, SERVING], default=[])
    add_arg(
        "--resume",
        action="store_true",
        help="leave out lines that finished for this date",
    )

    add_arg = add_command("sync", sync, *SHARED_OPTIONS)
    add_arg("line", choices=DATED_PIPELINES)
    add_arg("--complete", action="store_true", help="replace the whole stage")

    add_arg = add_command("backfill", backfill, "--data", "--store", "--max-loss")
    add_arg("line", choices=DATED_PIPELINES)
    add_arg("first", help="yyyyMM")
    add_arg("last", help="yyyyMM, included")

    add_arg = add_command("files", list_files, "--store")
    add_arg("destination", choices=DESTINATIONS)
    add_arg("report")

    add_command("changes", list_changes, "--store")("stage", choices=stages.FACTS)
    stage_kwargs = {
        "action": "append",
        "choices": stages.FACTS,
        "help": "may be repeated",
    }
    add_command("audit", audit, "--store")("--stage", **stage_kwargs)
    add_command("repair", repair, "--data", "--store")("--stage", **stage_kwargs)
    add_command("drift", drift, "--data", "--store")("--stage", **stage_kwargs)

    add_arg = add_command("drifted-rows", write_drifted_rows, "--data", "--store")
    add_arg("stage", choices=stages.FACTS)
    add_arg("--out", required=True, help="new folder for the rows")

    add_arg = add_command("gather", gather, "--store")
    add_arg("--stage", **stage_kwargs)
    add_arg(
        "--min-folders",
        type=int,
        default=2,
        help="leave slices with fewer folders alone",
    )

    add_command("backup", back_up, "--store")(
        "--to", required=True, help="folder of the backup"
    )
    add_command("restore", restore, "--store")("backup", help="folder of the backup")
    add_arg = add_command("catch-up", catch_up, "--data", "--store", "--run-date")
    add_arg("--line", action="append", choices=PIPELINES, help="may be repeated")

    add_arg = add_command("superseded", list_superseded, "--store")
    add_arg(
        "--grace",
        type=_parse_hours,
        default="0",
        metavar="HOURS",
        help="leave out more recent ones",
    )
    add_arg = add_command("expire", expire, "--store")
    add_arg(
        "--grace",
        type=_parse_hours,
        required=True,
        metavar="HOURS",
        help="keep more recent ones",
    )

    add_arg = add_command("freshness", check_freshness, "--data")
    add_arg(
        "--processes", nargs="*", default=freshness.MONITORED_PROCESSES, metavar="ID"
    )
    add_arg("--datasets", nargs="*", default=freshness.MONITORED_DATASETS, metavar="ID")

    add_command("reports", list_reports)
    add_arg = add_command("report", make_report, "--data", "--run-date")
    add_arg("name")
    add_arg("--out", help="new folder for the result")

    add_arg = add_command("stream", follow, "--data")
    add_arg("name", choices=STREAMS)
    add_arg(
        "--landing",
        required=True,
        help="folder with a subfolder of new files per table",
    )
    add_arg(
        "--output", required=True, help="folder for the stream's tables and progress"
    )
    add_arg(
        "--interval", help="such as '5 minutes'; without it the stream ends when idle"
    )
    add_arg("--state-partitions", type=int, help="about one per core if left out")
    add_arg(
        "--expire-after",
        type=_parse_hours,
        metavar="HOURS",
        help="remove its own replaced copies",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closecast").setLevel(logging.INFO)
    try:
        return options.action(options) or 0
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
