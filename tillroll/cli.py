"""Command-line interface with one subcommand per query and one option per query parameter."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillroll.registry import Query, all_queries
from tillroll.sources.catalog import InputError


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    """Run a query and either print its first rows or export the full result to Parquet.

    ``queries`` defaults to the built-in retail queries.
    """
    options = vars(build_parser(queries).parse_args(argv))
    query = options.pop("query")
    export_dir = options.pop("export")
    num_rows = options.pop("show")
    spark = SparkSession.builder.appName(f"tillroll {query.__name__}").getOrCreate()
    try:
        result_df = query(spark, **options)
    except InputError as error:
        raise SystemExit(str(error)) from error
    if export_dir:
        result_df.write.parquet(export_dir)
    else:
        result_df.show(num_rows, truncate=40)


def build_parser(queries: Mapping[str, Query] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from the queries' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Run a query on Spark."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in (queries or all_queries()).items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), query
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.set_defaults(query=query)
    parser.add_argument("data_dir", help="the folder or URI that holds the input")
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), **_get_option_kwargs(parameter)
        )
    parser.add_argument(
        "--export", metavar="DIR", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs for a query parameter. ``run_date`` defaults to today."""
    type_args = typing.get_args(parameter.annotation)
    param_type, *_ = type_args or [parameter.annotation]
    default = "today" if parameter.name == "run_date" else parameter.default
    kwargs = {"default": default, "help": "default: %(default)s"}
    if typing.get_origin(parameter.annotation) is typing.Literal:
        return kwargs | {"choices": type_args}
    if param_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if param_type is date:
        return kwargs | {
            "type": _day,
            "help": f"YYYY-MM-DD or 'today'; {kwargs['help']}",
        }
    return kwargs | {"type": param_type}


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
