"""Build, check and query a star-schema warehouse of listening logs. @FILE reads further arguments, one per line."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playmart.errors import RejectedRowsError, SourceError
from playmart.incremental.star import merge_delivery
from playmart.ingest.compaction import COMPACTED_SONGS, UNCOMPACTED_FILES, compact
from playmart.plans.erasure import erase_accounts, find_residual_copies
from playmart.plans.inserts import load_history
from playmart.plans.load import LoadPipeline, refresh
from playmart.plans.star import Star
from playmart.quality import validation
from playmart.registry import all_jobs
from playmart.session import build_session
from playmart.sources.delivery import (
    LOG_FORMATS,
    SONG_FORMATS,
    Delivery,
    is_archive,
    song_source,
)
from playmart.sources.files import Prefix
from playmart.sources.mapping import read_mapping
from playmart.streaming.sync import sync
from playmart.warehouse import Warehouse, admin, maintenance
from playmart.warehouse.schema import SONGPLAYS, SONGPLAYS_BY_MONTH, STAR_TABLES

# The options of `run` that are passed on to jobs, by the name of the job's parameter.
_JOB_OPTIONS = {
    "warehouse_dir": "--warehouse",
    "strict": "--strict",
    "cutoff": "--cutoff",
    "buckets": "--buckets",
    "prefixes": "--prefix",
    "root": "--root",
    "every": "--every",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except (RejectedRowsError, SourceError, FileNotFoundError) as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1


def _reset(args: argparse.Namespace) -> None:
    """Drop and recreate the two staging tables and the five star tables."""
    warehouse = _build_warehouse(args)
    admin.reset(warehouse, SONGPLAYS_BY_MONTH if args.by_month else SONGPLAYS)
    _show(admin.describe(warehouse))


def _load(args: argparse.Namespace) -> None:
    """Append raw JSON to staging, and all of staging to the star."""
    load = LoadPipeline(
        _build_warehouse(args), _delivery(args), args.load_id, args.strict
    )
    load.run()
    _show(load.progress().orderBy("step_no"))


def _seed(args: argparse.Namespace) -> None:
    """Append the history of a data folder, which is typed already, to all seven tables."""
    warehouse = _build_warehouse(args)
    load_history(warehouse, Star.of_history(warehouse.spark, args.data))
    _show(validation.count_table_rows(warehouse).orderBy("table_no"))


def _validate(args: argparse.Namespace) -> int:
    """Report table sizes and the most repeated keys."""
    warehouse = _build_warehouse(args)
    _show(validation.count_table_rows(warehouse).orderBy("table_no"))
    duplicates = validation.find_duplicate_keys(warehouse)
    _show(duplicates.worst_keys.orderBy("table_name", "place"))
    print(f"tables with duplicate keys: {duplicates.n_tables}")
    return 1 if duplicates.n_tables and args.fail_on_duplicates else 0


def _refresh(args: argparse.Namespace) -> None:
    """Reset, load and validate in one run."""
    _show(refresh(_build_warehouse(args), _delivery(args), args.strict))


def _merge(args: argparse.Namespace) -> None:
    """Add to the star only those rows of a delivery that it doesn't hold yet."""
    warehouse = _build_warehouse(args)
    merge_delivery(warehouse, _delivery(args), args.strict)
    _show(validation.count_table_rows(warehouse, STAR_TABLES).orderBy("table_no"))


def _sync(args: argparse.Namespace) -> None:
    """Load the raw files that no earlier sync has loaded, and bring the star up to date."""
    if any(map(is_archive, (args.logs, args.mapping, args.songs))):
        raise argparse.ArgumentError(
            None, "sync reads JSON files; use load or merge for archives"
        )
    _require_files(args, args.logs, args.mapping, args.songs)
    warehouse = _build_warehouse(args)
    logs, songs = (
        Prefix.of(warehouse.spark, location) for location in (args.logs, args.songs)
    )
    sync(
        warehouse,
        logs,
        read_mapping(warehouse.spark, args.mapping),
        songs,
        args.song_format,
        args.log_format,
    )
    _show(validation.count_table_rows(warehouse).orderBy("table_no"))


def _compact(args: argparse.Namespace) -> None:
    """Pack one-song files into a few large ones, which load much faster."""
    _require_files(args, args.songs)
    warehouse = _build_warehouse(args)
    compact(warehouse, song_source(warehouse.spark, args.songs).raw.rows)
    print(
        f"files left out and listed in {UNCOMPACTED_FILES.name}: {warehouse.read(UNCOMPACTED_FILES).count()}"
    )
    print(
        f"load the others with: --song-format compacted --songs {warehouse.open(COMPACTED_SONGS).folder.uri}/"
    )


def _audit(args: argparse.Namespace) -> None:
    """Compare the star, row by row, with what the staging tables give."""
    warehouse = _build_warehouse(args)
    _show(validation.audit(warehouse, Star.of_staging(warehouse)))


def _vacuum(args: argparse.Namespace) -> None:
    """Rewrite the star tables without repeated rows and small files."""
    _show(maintenance.vacuum(_build_warehouse(args)))


def _erase(args: argparse.Namespace) -> int:
    """Remove accounts from all tables. Exits with 1 while folders that you must delete may still hold their rows."""
    warehouse = _build_warehouse(args)
    counts = erase_accounts(warehouse, warehouse.spark.read.parquet(args.users))
    _show(
        counts.groupBy("table_name")
        .sum("rows_before", "rows_after")
        .orderBy("table_name")
    )
    copies = find_residual_copies(warehouse)
    for folder in copies:
        print(f"still to delete: {folder}")
    return 1 if copies else 0


def _storage(args: argparse.Namespace) -> None:
    """Report each table's files, and list the folders that no table uses any more."""
    warehouse = _build_warehouse(args)
    _show(maintenance.storage_report(warehouse).orderBy("table_name"))
    for folder in warehouse.unused_folders():
        print(f"unused: {folder}")


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the stored tables."""
    _write_or_show(_build_warehouse(args).sql(args.query), args.output)


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs that `run` accepts, or describe one."""
    if args.job:
        job = _get_job(args.job)
        options = [
            flag
            for name, flag in _JOB_OPTIONS.items()
            if name in inspect.signature(job).parameters
        ]
        print(
            f"{inspect.getdoc(job)}\n\nOptions: {' '.join(['--data', '--output', *options])}"
        )
        return
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run one job on a data folder."""
    job = _get_job(args.job)
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    if unknown := [
        _JOB_OPTIONS[name]
        for name in options
        if name not in inspect.signature(job).parameters
    ]:
        raise argparse.ArgumentError(
            None, f"{args.job} doesn't take {' or '.join(unknown)}"
        )
    _write_or_show(job(build_session(args.master), args.data, **options), args.output)


def _get_job(name: str) -> Callable[..., DataFrame]:
    jobs = all_jobs()
    if name not in jobs:
        raise argparse.ArgumentError(
            None, f"there is no job {name}; see `playmart jobs`"
        )
    return jobs[name]


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(args.master), args.warehouse, args.buckets)


def _delivery(args: argparse.Namespace) -> Delivery:
    _require_files(args, args.logs, args.mapping, args.songs)
    spark = build_session(args.master)
    return Delivery.at(
        spark, args.logs, args.mapping, args.songs, args.song_format, args.log_format
    )


def _require_files(args: argparse.Namespace, *locations: str) -> None:
    """A mistyped prefix must not pass for an empty delivery, least of all before a reset."""
    for location in locations:
        if not Prefix.of(build_session(args.master), location).covers_anything():
            raise FileNotFoundError(f"nothing found at {location}")


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_")
        purpose = command.__doc__
        sub = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        sub.set_defaults(command=command)
        return sub

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse.add_argument(
        "--buckets",
        type=int,
        help="buckets of new distributed tables; by default one per core",
    )
    songs = argparse.ArgumentParser(add_help=False)
    songs.add_argument(
        "--songs", required=True, help="path prefix of the JSON catalogue files"
    )
    delivery = argparse.ArgumentParser(add_help=False, parents=[songs])
    delivery.add_argument(
        "--logs", required=True, help="path prefix of the JSON-lines log files"
    )
    delivery.add_argument(
        "--mapping", required=True, help="JSON file with the path of each event column"
    )
    delivery.add_argument(
        "--song-format",
        choices=SONG_FORMATS,
        default="single",
        help="bundled reads any shape",
    )
    delivery.add_argument(
        "--log-format",
        choices=LOG_FORMATS,
        default="lines",
        help="bundled reads any shape",
    )
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--strict",
        action="store_true",
        help="fail on a rejected row instead of quarantining it",
    )
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data",
        required=True,
        help="folder with log_events.parquet and the other source tables",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are printed",
    )

    reset = add(_reset, warehouse)
    reset.add_argument(
        "--by-month",
        action="store_true",
        help="also split the fact table by month, for faster merges",
    )
    load = add(_load, warehouse, delivery, rules)
    load.add_argument(
        "--load-id", help="name under which a stopped load can be resumed"
    )
    validate = add(_validate, warehouse)
    validate.add_argument(
        "--fail-on-duplicates", action="store_true", help="exit with 1 if keys repeat"
    )
    for command in (_refresh, _merge):
        add(command, warehouse, delivery, rules)
    add(_sync, warehouse, delivery)
    add(_compact, warehouse, songs)
    add(_seed, warehouse, data)
    for command in (_audit, _vacuum, _storage):
        add(command, warehouse)
    add(_erase, warehouse).add_argument(
        "--users", required=True, help="Parquet table with the column user_id"
    )
    add(_sql, warehouse, output).add_argument("query")
    add(_jobs).add_argument("job", nargs="?")
    run = add(_run, data, output)
    run.add_argument("job")
    run.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        help="folder for the job's tables; temporary by default",
    )
    run.add_argument(
        "--strict", action="store_true", default=None, help="fail on a rejected row"
    )
    run.add_argument(
        "--cutoff",
        type=dt.date.fromisoformat,
        help="cutoff date of a model or backfill",
    )
    run.add_argument("--buckets", type=int, help="buckets of a layout job")
    run.add_argument(
        "--prefix",
        dest="prefixes",
        action="append",
        help="path prefix to look at; may be repeated",
    )
    run.add_argument(
        "--root", help="folder of raw files to look at instead of the archived ones"
    )
    run.add_argument(
        "--every", help="interval at which a stream keeps running, such as '5 minutes'"
    )
    return parser
