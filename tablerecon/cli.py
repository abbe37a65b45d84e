"""Command-line interface: ``python -m tablerecon <command> --help``.

The exit status is 0 on success, 1 on error, 2 for invalid arguments, and 3 if a summary
finds that the databases differ.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablerecon.errors import ReconError
from tablerecon.functions import equality
from tablerecon.model import ChangeCounts, Database, TableSpec
from tablerecon.operators.checksums import (
    checksum_sum,
    checksum_sum_nullsafe,
    checksum_xor,
)
from tablerecon.operators.comparison import count_changes
from tablerecon.operators.schema import pair_tables
from tablerecon.operators.statements import DEFAULT_BATCH_SIZE, ScriptStyle
from tablerecon.plans.apply import sync_database
from tablerecon.plans.live import sync_live
from tablerecon.plans.replay import replay_script
from tablerecon.plans.resume import store_change_sets
from tablerecon.plans.script import (
    WrittenScript,
    full_load_script,
    rollback_script,
    sync_script,
    two_step_scripts,
)
from tablerecon.plans.upgrade import upgrade_database
from tablerecon.session import build_session, concurrent_map
from tablerecon.sources.databases import scan_database, snapshot_database
from tablerecon.sources.jdbc import DEFAULT_PIECES, SqlDatabase

EXIT_FAILURE = 1
EXIT_OUT_OF_SYNC = 3

_CHECKSUMS = {
    "sum": checksum_sum,
    "null-marked": checksum_sum_nullsafe,
    "xor": checksum_xor,
}
_SPEC_FIELDS = {
    "keys": list,
    "unique": list,
    "as_set": bool,
    "columns": str,
    "rules": dict,
    "ignore": list,
    "caseless_keys": bool,
    "few_changes": bool,
}
_TOLERANCES = {
    "within": lambda tolerance: equality.within(Decimal(str(tolerance))),
    "within_share": equality.within_share,
    "within_seconds": lambda tolerance: equality.within(timedelta(seconds=tolerance)),
    "instants_within_seconds": lambda tolerance: equality.instants_within(
        timedelta(seconds=tolerance)
    ),
}
_LOCATION_HELP = (
    "a folder, a path with {table} in its last part, catalog:<schema> or a JDBC URL"
)

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    return run_command(args.run, args)


def run_job(
    package: str,
    jobs: Iterable[Callable[..., DataFrame]],
    argv: Sequence[str] | None = None,
) -> int:
    """Run a predefined job and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}", description=run_job.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        name = job.__name__
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, output=None)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--progress", action="store_true", help="report on every step"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the result as Parquet instead"
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output", help="where the job writes its own files"
            )
    return run_command(_job, parser.parse_args(argv))


def run_command(handler: Command, args: argparse.Namespace) -> int:
    """Run a command in a Spark session, converting errors to a message and an exit status."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablerecon").setLevel(
        logging.INFO if args.progress else logging.WARNING
    )
    spark = build_session({"spark.ui.showConsoleProgress": str(args.progress).lower()})
    try:
        return handler(spark, args) or 0
    except (ReconError, PySparkException, Py4JError) as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_FAILURE


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {"output": args.output} if args.output else {}
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=80)


def _script(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the SQL script that syncs the target with the source."""
    if args.two_steps:
        for script in two_step_scripts(
            *_open_source_and_target(spark, args),
            args.output,
            _build_script_style(args),
        ).values():
            _print_script_summary(script)
    else:
        _print_script_summary(
            sync_script(
                *_open_source_and_target(spark, args),
                args.output,
                _build_script_style(args),
            )
        )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the SQL script that rolls back a sync. Run this command before syncing."""
    _print_script_summary(
        rollback_script(
            *_open_source_and_target(spark, args),
            args.output,
            _build_script_style(args),
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the SQL script for a full load into an empty target."""
    source = _open_database(spark, args, "source")
    _print_script_summary(
        full_load_script(
            source, args.target_name, args.output, _build_script_style(args)
        )
    )


def _summary(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count identical, changed, new and obsolete rows."""
    total = _print_change_counts(
        count_changes(pair_tables(*_open_source_and_target(spark, args)))
    )
    return 0 if total.in_sync else EXIT_OUT_OF_SYNC


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a synced and verified copy of the target."""
    synced_tables = sync_database(*_open_source_and_target(spark, args), args.output)
    _print_change_counts({name: table.made for name, table in synced_tables.items()})


def _upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like apply, but first create missing tables, add missing columns and widen column types."""
    upgraded_tables = upgrade_database(
        *_open_source_and_target(spark, args), args.output
    )
    _print_change_counts(
        {name: table.corrected.made for name, table in upgraded_tables.items()}
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync a SQL database in place, in a single transaction."""
    source = SqlDatabase(args.source, args.source_options)
    target = SqlDatabase(args.target, args.target_options)
    _print_change_counts(sync_live(spark, source, target, args.pieces))


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each table's change set, resuming an interrupted run if there is one."""
    store_change_sets(*_open_source_and_target(spark, args), args.output)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a generated script against a copy of the target."""
    replay_script(args.script, _open_database(spark, args, "target"), args.output)


def _checksum(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print each table's row count and checksum."""
    tables = _open_database(spark, args, "source").tables
    checksum_fn = _CHECKSUMS[args.kind]
    results = concurrent_map(
        spark, lambda table: checksum_fn(table.rows).first(), tables.values()
    )
    for name, (*_, row_count, checksum) in zip(tables, results, strict=True):
        print(f"{name}\t{row_count}\t{checksum}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablerecon", description=__doc__.partition("\n\n")[2]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *sides: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _add_connection_options(
            subparser, sides, "a JDBC URL" if handler is _live else _LOCATION_HELP
        )
        if handler is not _live:
            _add_table_options(subparser, sides)
        if handler not in (_summary, _checksum, _live):
            subparser.add_argument(
                "--output", required=True, help="where to publish the result"
            )
        subparser.add_argument(
            "--progress", action="store_true", help="report on every step"
        )
        return subparser

    add_command("summary", _summary, "source", "target")
    script_parser = add_command("script", _script, "source", "target")
    rollback_parser = add_command("rollback", _rollback, "source", "target")
    load_parser = add_command("load", _load, "source")
    replay_parser = add_command("replay", _replay, "target")
    add_command("apply", _apply, "source", "target")
    add_command("upgrade", _upgrade, "source", "target")
    add_command("live", _live, "source", "target")
    add_command("changes", _changes, "source", "target")
    checksum_parser = add_command("checksum", _checksum, "source")

    for subparser in (script_parser, rollback_parser, load_parser):
        _add_style_options(subparser)
    script_parser.add_argument(
        "--two-steps",
        action="store_true",
        help="first free the unique values that rows exchange",
    )
    load_parser.add_argument(
        "--target-name", required=True, help="the database to fill"
    )
    replay_parser.add_argument("--script", required=True, help="the script's location")
    checksum_parser.add_argument("--kind", choices=_CHECKSUMS, default="null-marked")
    return parser


def _add_connection_options(
    parser: argparse.ArgumentParser, sides: Sequence[str], location_help: str
) -> None:
    for side in sides:
        parser.add_argument(f"--{side}", required=True, help=location_help)
        parser.add_argument(
            f"--{side}-options",
            type=_json_file,
            default={},
            metavar="FILE",
            help="JSON object of reader options or JDBC properties, such as user and password",
        )
    parser.add_argument(
        "--pieces",
        type=_positive,
        default=DEFAULT_PIECES,
        help="connections per JDBC table",
    )


def _add_table_options(parser: argparse.ArgumentParser, sides: Sequence[str]) -> None:
    for side in sides:
        parser.add_argument(f"--{side}-name", help="the database's name in a script")
        parser.add_argument(
            f"--{side}-format",
            default="parquet",
            help="one of Spark's file formats, or export",
        )
    parser.add_argument(
        "--keys",
        type=_specs_file,
        default=(),
        metavar="FILE",
        help='JSON such as {"person": {"keys": ["id"], "unique": ["email"]}}',
    )
    parser.add_argument("--tables", nargs="+", metavar="NAME", help="only these tables")
    parser.add_argument(
        "--snapshot",
        action="store_true",
        help="read each table once, and work on the copy",
    )


def _add_style_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--no-bulk", action="store_true", help="write one INSERT per row"
    )
    parser.add_argument(
        "--batch-size",
        type=_positive,
        default=DEFAULT_BATCH_SIZE,
        help="rows per bulk INSERT",
    )
    parser.add_argument("--quote-all", action="store_true", help="quote numbers too")
    parser.add_argument(
        "--bare-names", action="store_true", help="no backticks on column names"
    )
    parser.add_argument(
        "--guard-deletes",
        action="store_true",
        help="let a DELETE match unique columns too",
    )


def _build_script_style(args: argparse.Namespace) -> ScriptStyle:
    return ScriptStyle(
        bulk=not args.no_bulk,
        batch_size=args.batch_size,
        quote_all=args.quote_all,
        bare_names=args.bare_names,
        guard_deletes=args.guard_deletes,
    )


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _json_file(path: str) -> dict:
    try:
        content = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error
    if not isinstance(content, dict):
        raise argparse.ArgumentTypeError(f"{path} must hold a JSON object")
    return content


def _specs_file(path: str) -> list[TableSpec]:
    specs = []
    for name, table_config in _json_file(path).items():
        if not isinstance(table_config, dict) or any(
            type(value) is not _SPEC_FIELDS.get(field)
            for field, value in table_config.items()
        ):
            allowed_fields = ", ".join(
                f"{key} ({field_type.__name__})"
                for key, field_type in _SPEC_FIELDS.items()
            )
            raise argparse.ArgumentTypeError(
                f"table {name} may declare only {allowed_fields}"
            )
        parsed_fields = {
            field: tuple(table_config.get(field, ()))
            for field in ("keys", "unique", "ignore")
        }
        rules = table_config.get("rules", {})
        parsed_fields["rules"] = {
            column: _parse_rule(rule_config) for column, rule_config in rules.items()
        }
        parsed_fields["fold_key"] = (
            equality.fold_case if table_config.pop("caseless_keys", False) else None
        )
        specs.append(TableSpec(name, **(table_config | parsed_fields)))
    return specs


def _parse_rule(rule_config: object) -> equality.Rule:
    match list(rule_config.items()) if isinstance(rule_config, dict) else rule_config:
        case "caseless":
            return equality.equal_after(equality.fold_case)
        case [(rule_type, int() | float() as tolerance)] if rule_type in _TOLERANCES:
            return _TOLERANCES[rule_type](tolerance)
    supported_types = ", ".join(_TOLERANCES)
    raise argparse.ArgumentTypeError(
        f'a rule is "caseless", or gives a number for one of {supported_types}'
    )


def _open_database(
    spark: SparkSession, args: argparse.Namespace, side: str
) -> Database:
    arg_values = vars(args)
    database = scan_database(
        spark,
        arg_values[side],
        args.keys,
        file_format=arg_values[f"{side}_format"],
        options=arg_values[f"{side}_options"],
        pieces=args.pieces,
        only=args.tables,
    )
    if args.snapshot:
        database = snapshot_database(database)
    return replace(database, name=arg_values[f"{side}_name"] or database.name)


def _open_source_and_target(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Database, Database]:
    return _open_database(spark, args, "source"), _open_database(spark, args, "target")


def _print_change_counts(counts_by_table: Mapping[str, ChangeCounts]) -> ChangeCounts:
    total = sum(counts_by_table.values(), ChangeCounts())
    for name, counts in counts_by_table.items():
        print(f"{name}: {counts}")
    print(f"total: {total}" + (" (in sync)" if total.in_sync else ""))
    return total


def _print_script_summary(script: WrittenScript) -> None:
    _print_change_counts(script.counts)
    print(f"script: {script.path}")
