"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from chalkline import identity, loads, models, plans, quality, reports, streaming
from chalkline.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, loads, quality, reports, identity, models, streaming)
    for name in package.__all__
}

_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    dict: json.loads,
}


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        param_type = (
            typing.get_args(hints[parameter.name]) or [hints[parameter.name]]
        )[0]
        option = f"--{parameter.name.replace('_', '-')}"
        converter = _ARG_PARSERS.get(param_type, param_type)
        if param_type is DataFrame:
            continue
        if param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(option, type=converter, required=True)
        else:
            parser.add_argument(parameter.name, type=converter)


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build the argument parser. ``@FILE`` reads arguments from a file, keeping passwords off the command line."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides"
    )
    common_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    common_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="chalkline", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        _add_arguments(
            subparsers.add_parser(
                name, parents=[common_parser], help=summary, description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run one of ``jobs``, and save or print its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job_name, master, save_dir, num_rows = (
        arguments.pop(option) for option in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)

    result = jobs[job_name](build_session(master), **arguments)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(num_rows, truncate=40)
