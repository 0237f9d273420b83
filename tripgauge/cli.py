"""Command-line interface: ``python -m tripgauge JOB [options]``. A job's keyword-only arguments become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame

from tripgauge.plans import (
    audits,
    counts,
    experiments,
    features,
    labels,
    quality,
    reports,
    requests,
    scoring,
    spot_checks,
    steps,
    training,
    trips,
    upkeep,
)
from tripgauge.session import build_session
from tripgauge.settings import load_settings
from tripgauge.streaming import release, serving, telemetry

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    trips,
    quality,
    counts,
    labels,
    features,
    training,
    experiments,
    scoring,
    requests,
    audits,
    reports,
)
_ALL_JOB_MODULES = (
    *_BATCH_MODULES,
    upkeep,
    serving,
    telemetry,
    release,
    steps,
    spot_checks,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: functions in the job modules whose first parameters are ``spark`` and ``data``."""
    return {
        name: member
        for module in _ALL_JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
    }


def _get_job_options(job: Job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param.name
        for param in parameters
        if param.kind is param.KEYWORD_ONLY and param.name != "environment"
    ]


def _get_argparse_kwargs(hint: object) -> dict[str, object]:
    if isinstance(hint, UnionType):
        return _get_argparse_kwargs(typing.get_args(hint)[0])
    if typing.get_origin(hint) is Sequence:
        return {**_get_argparse_kwargs(typing.get_args(hint)[0]), "nargs": "+"}
    return {"type": hint.fromisoformat if issubclass(hint, date) else hint}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each with common and job-specific options."""
    parser = argparse.ArgumentParser(
        prog="tripgauge",
        description="Summarise, label and score vehicle trips on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--environment",
            default="dev",
            help="a bundled environment's name, or a YAML file",
        )
        subparser.add_argument(
            "--data-dir", help="use this folder instead of the environment's data_dir"
        )
        subparser.add_argument(
            "--output-dir",
            help="use this folder instead of the environment's output_dir",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        hints = typing.get_type_hints(job)
        for option in _get_job_options(job):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_get_argparse_kwargs(hints[option])
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and show or save its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripgauge").setLevel(logging.INFO)

    dir_overrides = {
        name: args[name] for name in ("data_dir", "output_dir") if args[name]
    }
    settings = replace(load_settings(args["environment"]), **dir_overrides)
    job = discover_jobs()[args["job"]]
    options = {name: args[name] for name in _get_job_options(job) if name in args}
    result_df = job(build_session(settings.master), settings, **options)
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(truncate=40)
