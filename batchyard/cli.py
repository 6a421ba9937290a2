"""Command-line interface. Each job's options are derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from batchyard.catalog import CONTINUOUS_JOBS, JOBS, REPORTS
from batchyard.runtime.session import get_session
from batchyard.runtime.workspace import scratch_scope

DEFAULT_ROWS_SHOWN = 20

# Maps each parameter type to its argparse converter and metavar.
ARG_CONVERTERS: dict[Any, tuple[Callable[[str], Any], str]] = {
    int: (int, "N"),
    float: (float, "X"),
    datetime: (datetime.fromisoformat, "ISO_TIME"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "SECONDS"),
    Callable: (pkgutil.resolve_name, "MODULE:NAME"),
    DataFrame: (str, "PARQUET_PATH"),
}


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job, eval_str=True).parameters)


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = [
            member for member in get_args(param_type) if member is not NoneType
        ][-1]
    if parameter.default is parameter.empty:
        options: dict[str, Any] = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)r"}
    if param_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if get_origin(param_type) in (Sequence, tuple):
        options["nargs"] = (
            "+" if get_origin(param_type) is Sequence else len(get_args(param_type))
        )
        param_type = get_args(param_type)[0]
    options["type"], options["metavar"] = ARG_CONVERTERS.get(
        get_origin(param_type) or param_type, (str, "TEXT")
    )
    return options


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="batchyard")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job).values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
        if name in CONTINUOUS_JOBS:
            subparser.add_argument(
                "--inbox", required=True, help="the folder where files arrive"
            )
            subparser.add_argument(
                "--interval", help="like '1 minute'; default: catch up and stop"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="store the job's result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, help="print N rows of the result"
        )
    return parser


def _run_job(
    spark: SparkSession, job: Callable, args: argparse.Namespace, is_report: bool
) -> None:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(args, parameter.name)
        is_dataframe = parameter.annotation in (DataFrame, DataFrame | None)
        return (
            spark.read.parquet(value) if is_dataframe and value is not None else value
        )

    result = job(
        **{
            name: resolve_argument(parameter)
            for name, parameter in _get_job_parameters(job).items()
        }
    )
    if args.job in CONTINUOUS_JOBS:
        result.watch(args.inbox, args.interval).awaitTermination()
        result = result.result()
    if not isinstance(result, DataFrame):
        return
    if args.save:
        result.write.parquet(args.save)
    if args.show or (is_report and not args.save):
        result.show(args.show or DEFAULT_ROWS_SHOWN, truncate=False)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    reports: Collection[str] = REPORTS,
) -> None:
    """Parse the arguments, run the selected job and clean up its intermediate tables."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or get_session(f"batchyard {args.job}")
    with scratch_scope(spark):
        _run_job(spark, jobs[args.job], args, args.job in reports)
