"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from tallyhouse.functions.times import to_naive_utc
from tallyhouse.jobs import (
    freshness,
    history,
    insights,
    learning,
    lineage,
    loads,
    marts,
    merges,
    quality,
    releases,
    scheduled,
    streams,
    upkeep,
    views,
)
from tallyhouse.session import build_session

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loads,
    views,
    marts,
    scheduled,
    releases,
    history,
    merges,
    quality,
    streams,
    insights,
    learning,
    freshness,
    lineage,
    upkeep,
)
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: lambda text: to_naive_utc(datetime.fromisoformat(text)),
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        if name in scheduled.SCHEDULES:
            summary += f" Schedule: {scheduled.SCHEDULES[name]}"
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=25, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = build_session(f"tallyhouse {job.__name__}")
    result_df = job(spark, **options)
    if save_dir:
        result_df.write.parquet(save_dir)
        result_df = spark.read.parquet(save_dir)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=200)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag, type=_ARGUMENT_PARSERS.get(param_type, param_type), required=required
        )
