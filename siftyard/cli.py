"""Command-line interface: ``siftyard JOB [options]``.

Every ``run_*`` and ``start_*`` function in ``siftyard.jobs`` is exposed as a subcommand, with its
parameters as options. ``siftyard query NAME`` runs a predefined query against a data directory.
"""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from importlib import import_module
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftyard import jobs
from siftyard.jobs.catalogue_changes import ChangeReport
from siftyard.operators.search import Query
from siftyard.session import build_session
from siftyard.sources.versions import read_current
from siftyard.streaming.topics import Topic, open_topic

# argparse kwargs by parameter type: how to parse the value and which metavar to show in the help.
_OPTIONS = {
    str: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Topic: {"type": open_topic, "metavar": "TOPIC"},
    Query: {
        "type": lambda clause: Query(*clause.split("=", 1)),
        "metavar": "FIELD=TEXT",
    },
    DataFrame: {"metavar": "TABLE"},
    Callable: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def get_commands() -> dict[str, Callable]:
    """Return the batch and streaming jobs, keyed by command name."""
    return {
        name.partition("_")[2].replace("_", "-"): func
        for name, func in _discover_job_functions().items()
        if name.startswith(("run_", "start_"))
    }


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined query functions, keyed by name."""
    return {
        name: func
        for name, func in _discover_job_functions().items()
        if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
        and inspect.signature(func).return_annotation is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected ``job`` and its options."""
    parser = argparse.ArgumentParser(
        "siftyard", description=import_module("siftyard").__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, result_dir=None)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--result-dir", help="write the result to this new Parquet folder"
            )
        return subparser

    query_parser = add_command("query", _answer)
    query_parser.add_argument(
        "name", choices=get_queries(), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="a folder of <table>.parquet"
    )
    for name, job in sorted(get_commands().items()):
        _add_options(add_command(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job to completion and output its result."""
    args = build_parser().parse_args(argv)
    result = _call_with_options(args.job, build_session(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, ChangeReport):
        print(json.dumps(result.counts))
    elif args.result_dir:
        result.write.parquet(args.result_dir)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)


def _answer(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    return get_queries()[name](spark, data_dir)


def _discover_job_functions() -> dict[str, Callable]:
    module_infos = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return {
        name: func
        for module in (import_module(info.name) for info in module_infos)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter, expanding settings dataclasses into their fields."""
    for name, parameter in inspect.signature(target).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if _is_settings_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif kwargs := _option_for(parameter.annotation):
            kwargs = kwargs | {"metavar": "FOLDER"} if name.endswith("_dir") else kwargs
            if parameter.default is parameter.empty:
                parser.add_argument(flag, required=True, **kwargs)
            else:
                help_text = (
                    "default: %(default)s"
                    if parameter.default not in (None, ())
                    else None
                )
                parser.add_argument(
                    flag, default=parameter.default, help=help_text, **kwargs
                )
        elif (
            parameter.default is parameter.empty
            and parameter.annotation is not SparkSession
        ):
            raise TypeError(f"{target.__name__} needs {name}, which no option can give")


def _call_with_options(
    target: Callable, spark: SparkSession, args: argparse.Namespace
) -> Any:
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is DataFrame:
            kwargs[name] = read_current(spark, getattr(args, name))
        elif _is_settings_dataclass(parameter.annotation):
            kwargs[name] = _call_with_options(parameter.annotation, spark, args)
        elif name in args:
            kwargs[name] = getattr(args, name)
    return target(**kwargs)


def _option_for(annotation: Any) -> dict[str, Any] | None:
    """Return the ``argparse`` kwargs for a type, or None if it cannot be parsed from a string."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    if origin is UnionType:
        return _option_for(type_args[0])
    if origin is Sequence:
        element_kwargs = _option_for(type_args[0])
        return element_kwargs and element_kwargs | {"nargs": "+"}
    return _OPTIONS.get(origin or annotation)


def _is_settings_dataclass(annotation: Any) -> bool:
    return is_dataclass(annotation) and all(
        map(_option_for, annotation.__annotations__.values())
    )
