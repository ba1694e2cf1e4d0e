"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from gridtide.catalog import Job, all_jobs
from gridtide.session import build_session

_REQUIRED = inspect.Parameter.empty


def _get_parameters(
    function: Callable, skipped: int = 0
) -> list[tuple[str, type, object]]:
    """Return the name, type and default of each job parameter or config dataclass field."""
    hints = get_type_hints(function)
    parameters = list(inspect.signature(function).parameters.values())
    return [
        (parameter.name, hints[parameter.name], parameter.default)
        for parameter in parameters[skipped:]
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    if isinstance(hint, UnionType):
        hint = get_args(hint)[0]
    if get_origin(hint) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    elif get_origin(hint) in (Sequence, tuple):
        kwargs = {"type": get_args(hint)[0], "nargs": "*"}
    else:
        kwargs = {"type": hint.fromisoformat if hint in (date, datetime) else hint}
    if default is _REQUIRED:
        kwargs["required"] = True
    elif default is not None:
        kwargs |= {"default": default, "help": f"default: {default}"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridtide", description="Run a job and show the start of its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("source", help="the input location")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        for parameter, hint, default in _get_parameters(job, skipped=2):
            # Expand config dataclasses, such as FeatureConfig, into one option per field.
            for option in (
                _get_parameters(hint)
                if is_dataclass(hint)
                else [(parameter, hint, default)]
            ):
                _add_option(subparser, *option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = all_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    job_kwargs = {
        name: (
            hint(**{field.name: args[field.name] for field in fields(hint)})
            if is_dataclass(hint)
            else args[name]
        )
        for name, hint, _ in _get_parameters(job, skipped=2)
    }
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args["source"], **job_kwargs)
    if args["save"]:
        result_df.write.parquet(args["save"])
        result_df = spark.read.parquet(args["save"])
    result_df.show(args["show"], truncate=False)
