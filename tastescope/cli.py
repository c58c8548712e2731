"""Command-line interface. Each job and query is a subcommand with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastescope.jobs import courses, ratings, segments, stores, streams, weblog
from tastescope.plans import courses as course_plans
from tastescope.plans import ratings as rating_plans
from tastescope.plans import segments as segment_plans
from tastescope.plans import streams as stream_plans
from tastescope.plans import visits as visit_plans
from tastescope.plans import weblog as weblog_plans
from tastescope.session import build_session
from tastescope.sources.tables import write_table
from tastescope.streaming.running import Schedule

JOB_MODULES = (ratings, courses, weblog, segments, streams, stores)
QUERY_MODULES = (
    rating_plans,
    course_plans,
    weblog_plans,
    visit_plans,
    segment_plans,
    stream_plans,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start Spark and run the command."""
    launch(build_parser().parse_args(argv))


def launch(args: argparse.Namespace) -> None:
    """Start Spark and run a parsed command, logging to standard error."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tastescope").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        run(spark, args)


def build_parser(
    job_modules: Sequence[ModuleType] = JOB_MODULES,
    query_modules: Sequence[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, and one under ``query`` per table query."""
    parser = argparse.ArgumentParser(prog="tastescope", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_commands(subparsers, job_modules)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of Parquet tables."
    )
    _add_commands(
        query_parser.add_subparsers(required=True, metavar="QUERY"), query_modules
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command: await a streaming query, or save and preview a batch result."""
    result = args.function(spark, **_build_kwargs(args.function, args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if args.save:
        result = write_table(result, args.save)
    if args.show:
        result.show(args.show, truncate=80)


def _add_commands(subparsers, modules: Sequence[ModuleType]) -> None:
    for module in modules:
        for name, function in vars(module).items():
            if _is_command(name, function, module):
                help_text = inspect.getdoc(function)
                subparser = subparsers.add_parser(
                    name.replace("_", "-"),
                    help=help_text.splitlines()[0],
                    description=help_text,
                )
                subparser.set_defaults(function=function)
                _add_cli_options(subparser, function)
                if function.__annotations__["return"] is DataFrame:
                    subparser.add_argument(
                        "--save", help="also write the result as a Parquet table"
                    )
                    subparser.add_argument(
                        "--show", type=int, default=20, help="rows to print"
                    )


def _is_command(name: str, value: object, module: ModuleType) -> bool:
    """Return whether ``value`` is a public Spark job or query function defined in ``module``."""
    return (
        inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
        and value.__annotations__.get("spark") is SparkSession
        and value.__annotations__["return"] in (DataFrame, StreamingQuery)
    )


def _add_cli_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        param_type = parameter.annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        flag = "--" + parameter.name.replace("_", "-")
        if param_type is Schedule:
            _add_cli_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            is_list = get_origin(param_type) is Sequence
            parser.add_argument(
                flag,
                type=get_args(param_type)[0] if is_list else param_type,
                nargs="+" if is_list else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        parameter.name: (
            Schedule(**_build_kwargs(Schedule, args))
            if parameter.annotation is Schedule
            else getattr(args, parameter.name)
        )
        for parameter in _get_cli_parameters(function)
    }


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
