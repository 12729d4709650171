"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from touchline.registry import get_all_jobs
from touchline.session import build_session
from touchline.sources.warehouse import Warehouse

Jobs = Mapping[str, Callable[..., DataFrame]]


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the tables of a warehouse."""
    Warehouse(spark, warehouse_dir).attach()
    return spark.sql(statement)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the football jobs."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or {**get_all_jobs(), "sql": sql}).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print if there is no output folder",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command and write or print its result."""
    result_df = args.job(spark, **_build_kwargs(spark, args.job, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=80)


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job in its own Spark session."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _iter_parameters(target: Callable[..., Any]) -> Iterator[tuple[str, type, Any]]:
    """Yield name, type and default for each parameter of a job or config dataclass; ``X | None`` is treated as ``X``."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        param_type, *_ = get_args(hints[name]) or [hints[name]]
        if param_type is not SparkSession:
            yield name, param_type, parameter.default


def _add_arguments(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    for name, param_type, default in _iter_parameters(target):
        flag = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, type=param_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif param_type is DataFrame:
            parser.add_argument(flag, metavar="PARQUET")
        else:
            parser.add_argument(
                flag, type=param_type, default=default, help="default: %(default)s"
            )


def _build_kwargs(
    spark: SparkSession, target: Callable[..., Any], args: argparse.Namespace
) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, _ in _iter_parameters(target):
        if dataclasses.is_dataclass(param_type):
            kwargs[name] = param_type(**_build_kwargs(spark, param_type, args))
        elif (value := getattr(args, name)) is not None:
            kwargs[name] = (
                spark.read.parquet(value) if param_type is DataFrame else value
            )
    return kwargs
