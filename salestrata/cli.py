"""The command line: do the daily run, run a single job, and look after tables."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salestrata.jobs import discover_jobs
from salestrata.plans.daily import (
    TaskReport,
    open_layer,
    run_daily,
    format_run_label,
    run_updates,
)
from salestrata.plans.gold_sales import import_history
from salestrata.plans.settings import LAYERS, example_settings, load_settings
from salestrata.schemas import HISTORY_SCHEMA, UPDATE_SCHEMA
from salestrata.session import build_session
from salestrata.storage import files
from salestrata.storage.catalog import register
from salestrata.storage.table import Table


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _read_with_strict_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Spark would read a column that the files lack as null, and so accept the wrong folder."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    stored = {name.lower() for name in spark.read.parquet(path).columns}
    if lacking := [name for name in schema.names if name not in stored]:
        raise ValueError(f"{path} lacks the columns {', '.join(lacking)}")
    return spark.read.schema(schema).parquet(path).select(schema.names)


def _settings(_: argparse.Namespace) -> None:
    print(example_settings(), end="")


def _print_reports(reports: list[TaskReport]) -> None:
    for task in reports:
        outcome = "was done already" if task.skipped else "published"
        print(f"{task.layer}: edition {task.edition} {outcome}, {task.counts}")


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    settings = load_settings(spark, args.settings)
    print(f"run {format_run_label(args.run_at)}")
    _print_reports(run_daily(spark, settings, args.run_at))


def _update(args: argparse.Namespace) -> None:
    spark = build_session()
    settings = load_settings(spark, args.settings)
    updates = _read_with_strict_schema(spark, args.updates, UPDATE_SCHEMA)
    print(f"run {format_run_label(args.run_at)}")
    _print_reports(run_updates(spark, settings, args.run_at, updates))


def _jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _job(args: argparse.Namespace) -> None:
    if args.name not in discover_jobs():
        raise ValueError(f"there is no job {args.name}; the command `jobs` lists them")
    rows = discover_jobs()[args.name](build_session(), args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()


def _resolve_layer(args: argparse.Namespace) -> tuple[Table, str | None]:
    spark = build_session()
    settings = load_settings(spark, args.settings)
    return open_layer(spark, settings, args.layer), settings.tables[args.layer].name


def _adopt(args: argparse.Namespace) -> None:
    table, _ = _resolve_layer(args)
    if table.current:
        raise ValueError(f"{table.location} has a history already")
    edition = import_history(
        _read_with_strict_schema(table.spark, args.history, HISTORY_SCHEMA), table
    )
    print(f"adopted {edition.rows_written} versions")


def _editions(args: argparse.Namespace) -> None:
    table, _ = _resolve_layer(args)
    for edition in table.editions():
        print(f"{edition.number}\t{edition.label or '-'}\t{edition.counts}")


def _rollback(args: argparse.Namespace) -> None:
    table, name = _resolve_layer(args)
    edition = table.restore(args.edition)
    if name:
        register(table, name)
    print(f"edition {args.edition} is current again, as edition {edition.number}")


def _unused(args: argparse.Namespace) -> None:
    table, _ = _resolve_layer(args)
    for path in table.unused_paths(args.keep):
        print(path)


def _paths(args: argparse.Namespace) -> None:
    for path in Table(build_session(), args.location).current_paths():
        print(path)


def _compact(args: argparse.Namespace) -> None:
    table = Table(build_session(), args.location)
    before = table.data_files().count()
    edition = table.compact()
    print(
        f"edition {edition.number} has {table.data_files().count()} files in place of {before}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salestrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, purpose: str, *arguments: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=purpose, description=purpose
        )
        for name in arguments:
            sub.add_argument(name, choices=LAYERS if name == "layer" else None)
        sub.set_defaults(action=action)
        return sub

    command(_settings, "print an example settings file")
    runs = [
        command(_run, "do the daily run, or finish one that stopped", "settings"),
        command(
            _update, "apply a Parquet folder of line updates", "settings", "updates"
        ),
    ]
    for run in runs:
        run.add_argument(
            "--run-at",
            type=_instant,
            default=datetime.now(UTC),
            help="ISO instant, UTC unless it says otherwise; repeat it to restart (default: now)",
        )
    command(_jobs, "list the ready-made jobs")
    command(
        _job, "run one job on a folder of input tables", "name", "data_dir"
    ).add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )
    adopt = command(
        _adopt, "take over gold sales from a Parquet folder", "settings", "history"
    )
    adopt.set_defaults(layer="gold_sales")
    command(_editions, "list a layer's editions", "settings", "layer")
    rollback = command(
        _rollback, "give readers an earlier edition again", "settings", "layer"
    )
    rollback.add_argument("edition", type=int)
    unused = command(
        _unused, "list the folders that may be expired", "settings", "layer"
    )
    unused.add_argument(
        "--keep", type=int, default=7, help="editions to keep (default: 7)"
    )
    command(_paths, "list the Parquet folders that make up a table now", "location")
    command(
        _compact, "join a table's small files, keeping its rows and folders", "location"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. A refused request gives a message and status 2; a failed run raises."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salestrata").setLevel(logging.INFO)
    try:
        args.action(args)
    except (ValueError, FileNotFoundError, FileExistsError) as refusal:
        print(f"salestrata: {refusal}", file=sys.stderr)
        return 2
    return 0
