"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from millwright.plans import (
    effectiveness,
    faults,
    fleet_reports,
    ingestion,
    layers,
    live,
    machine_states,
    models,
    product_quality,
    sensor_health,
    upkeep,
)
from millwright.session import build_session
from millwright.streaming.runner import DRAIN, LIVE, StreamOptions

_JOB_MODULES = (
    ingestion,
    layers,
    machine_states,
    effectiveness,
    product_quality,
    sensor_health,
    faults,
    upkeep,
    fleet_reports,
    live,
    models,
)
_STREAM_OPTION_HELP = {
    "late-seconds": "how far behind its machine's latest row a straggler is",
    "catch-up-seconds": "the longest that stragglers wait in a busy job",
    "compact-after": "batches between merges of small files",
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show or save its result."""
    args = vars(_build_parser().parse_args(argv))
    job, master, save_path, num_rows = (
        args.pop(name) for name in ("job", "master", "save", "show")
    )
    if "every" in args:
        args["options"] = StreamOptions(
            **{f.name: args.pop(f.name) for f in fields(StreamOptions)}
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = job(build_session(master), **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "millwright", description="Factory telemetry analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of input tables, or root of a lake"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default 20)"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "output_dir":
        parser.add_argument(flag, required=True, help="where the job keeps its tables")
    elif parameter.name == "dates":
        parser.add_argument(
            flag, type=date.fromisoformat, nargs="+", help="default: all dates"
        )
    elif parameter.name == "options":
        parser.add_argument(
            "--every",
            nargs="?",
            const=LIVE.every,
            help="keep running; default pace: %(const)s",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="most input files in one batch"
        )
        for name, help_text in _STREAM_OPTION_HELP.items():
            value = getattr(DRAIN, name.replace("-", "_"))
            parser.add_argument(
                f"--{name}",
                type=int,
                default=value,
                help=f"{help_text} (default {value})",
            )
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif parameter.annotation == Sequence[int]:
        parser.add_argument(
            flag, type=int, nargs="+", default=default, help="default: %(default)s"
        )
    else:
        is_timestamp = parameter.annotation in (datetime, datetime | None)
        converter = _instant if is_timestamp else parameter.annotation
        if default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
