"""The command line. It exits with 0 on success, 1 if a run stopped, and 2 on a usage error."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from tidelake.catalog import QUERIES, REPORTS, STREAM_JOBS, get_docstring_summary
from tidelake.commands import Commands, Report
from tidelake.plans.refresh import ALL_LAYERS, SELECTABLE, STAGING_MODELS
from tidelake.plans.run import DONE, Run
from tidelake.session import build_session
from tidelake.settings import Settings, SettingsError
from tidelake.warehouse import MissingTable


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    command, config, output, rows = map(
        options.pop, ("command", "config", "output", "rows")
    )
    if (
        command is Commands.query
        and not options["extract"]
        and options["name"] not in REPORTS
    ):
        parser.error(
            f"{options['name']} tries a job out on an extract, so it needs --extract"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidelake").setLevel(logging.INFO)
    try:
        settings = Settings.read(config)
        result = command(Commands(build_session(settings.spark), settings), **options)
    except SettingsError as error:
        parser.error(str(error))
    except MissingTable as error:
        parser.error(
            f"{error}; setup makes the raw tables, and full-refresh the models"
        )
    return (
        _print_run_result(result)
        if isinstance(result, Run)
        else _output_report(result, output, rows)
    )


def _print_run_result(run: Run) -> int:
    for finding in run.findings:
        if finding.failures:
            print(f"{finding.severity}: {finding}")
    print(f"{run.name} {run.id}: {run.outcome}")
    return 0 if run.outcome == DONE else 1


def _output_report(report: Report, output: str | None, rows: int) -> int:
    for title, table in report.items():
        if output:
            table.write.parquet(f"{output}/{title.replace(' ', '_')}")
        else:
            print(title)
            table.show(rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidelake", description="A layered warehouse on Spark."
    )
    parser.add_argument("--config", default="tidelake.toml", help="the settings file")
    parser.add_argument(
        "--rows", type=int, default=200, help="how many rows of a table to print"
    )
    parser.add_argument(
        "--output", help="write whole tables as Parquet under this folder instead"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, **details: object) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = get_docstring_summary(command)
        subparser = commands.add_parser(name, help=about, description=about, **details)
        subparser.set_defaults(command=command)
        return subparser

    add(Commands.setup)
    add(Commands.take_over).add_argument(
        "extract", help="the folder of exported tables"
    )
    add(Commands.add_rates).add_argument("quotes", help="a Parquet file or folder")

    ingest = add(Commands.ingest)
    ingest.add_argument("pipes", nargs="*", help="the pipes to run; all by default")

    backfill = add(Commands.backfill)
    backfill.add_argument("pipe")
    backfill.add_argument("files", nargs="*", help="paths below the landing area")
    backfill.add_argument(
        "--since-hours", type=float, help="only files that landed this recently"
    )

    add(Commands.incremental)
    full_refresh = add(Commands.full_refresh)
    full_refresh.add_argument(
        "--rebuild", action="store_true", help="stage all raw rows anew"
    )
    add(Commands.restate)
    add(Commands.catch_up)
    for selective in (full_refresh, add(Commands.test)):
        selective.add_argument(
            "--select", nargs="+", choices=SELECTABLE, default=ALL_LAYERS
        )

    revert = add(Commands.revert)
    revert.add_argument("model", choices=[model.table.name for model in STAGING_MODELS])
    revert.add_argument(
        "start", type=datetime.fromisoformat, help="the first bad load time, UTC"
    )
    revert.add_argument(
        "end", type=datetime.fromisoformat, help="the first good one after it"
    )

    whom = add(Commands.erase).add_mutually_exclusive_group(required=True)
    whom.add_argument("--users", help="a Parquet file or folder with a column user_id")
    whom.add_argument(
        "--dormant-since",
        type=datetime.fromisoformat,
        help="all with no load since this UTC time",
    )

    stream = add(Commands.stream)
    stream.add_argument("jobs", nargs="+", choices=STREAM_JOBS)
    for continuous in (ingest, stream):
        continuous.add_argument(
            "--every", help="keep running at this interval, like '1 minute'"
        )

    status = add(Commands.status)
    status.add_argument(
        "--hours", type=float, default=1, help="how far back to list loads"
    )
    add(Commands.describe)
    add(Commands.compact)

    listing = "\n".join(
        f"{name}\n    {get_docstring_summary(query)}"
        for name, query in sorted(QUERIES.items())
    )
    query = add(
        Commands.query, epilog=listing, formatter_class=argparse.RawTextHelpFormatter
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--extract", help="read this folder of exported tables instead")
    query.add_argument(
        "--now", type=datetime.fromisoformat, help="run as of this UTC time"
    )

    add(Commands.sql).add_argument("statement")
    return parser
