"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import UnionType
from typing import get_args

from pyspark.sql import SparkSession

from nearshelf.functions.text import ModelLoader
from nearshelf.jobs import (
    catalog,
    codes,
    embeddings,
    graph,
    index,
    latency,
    logs,
    products,
    recommend,
    versions,
)
from nearshelf.operators.text_embedder import load_latest_model
from nearshelf.session import start_session
from nearshelf.streaming import batches
from nearshelf.streaming import catalog as catalog_streams
from nearshelf.streaming import latency as latency_streams
from nearshelf.streaming import requests as request_streams

_BATCH_MODULES = (
    catalog,
    recommend,
    index,
    graph,
    codes,
    products,
    embeddings,
    latency,
    logs,
    versions,
)
_STREAM_MODULES = (request_streams, catalog_streams, latency_streams, batches)

JOBS = {
    name.replace("_", "-"): job
    for module in (*_BATCH_MODULES, *_STREAM_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Dates use ISO format, e.g. 2026-02-14.
_TYPE_PARSERS = {date: date.fromisoformat}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    arg_type = (
        get_args(parameter.annotation)[0]
        if isinstance(parameter.annotation, UnionType)
        else parameter.annotation
    )
    if is_dataclass(arg_type):
        for field in _get_cli_parameters(arg_type):
            _add_option(subparser, field)
    elif parameter.annotation == ModelLoader:
        model_group = subparser.add_mutually_exclusive_group(required=required)
        model_group.add_argument(
            flag,
            type=pkgutil.resolve_name,
            default=parameter.default,
            help="as package.module:name",
        )
        model_group.add_argument(
            "--model-dir", help="the folder of a model that train-text-embedder stored"
        )
    elif arg_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif required:
        subparser.add_argument(
            flag, type=_TYPE_PARSERS.get(arg_type, arg_type), required=True
        )
    else:
        help_text = f"default: {parameter.default}"
        subparser.add_argument(
            flag,
            type=_TYPE_PARSERS.get(arg_type, arg_type),
            default=parameter.default,
            help=help_text,
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict
) -> object:
    if is_dataclass(parameter.annotation):
        return parameter.annotation(
            *(
                options[field.name]
                for field in _get_cli_parameters(parameter.annotation)
            )
        )
    if parameter.annotation == ModelLoader and options["model_dir"]:
        return load_latest_model(spark, options["model_dir"])
    return options[parameter.name]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearshelf", description="Run a job of the recommendation service."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_cli_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the named job, and print its summary as JSON if it has one."""
    options = vars(build_parser().parse_args(arguments))
    job, spark = JOBS[options["job"]], start_session()
    results = job(
        spark,
        *(
            _resolve_argument(spark, parameter, options)
            for parameter in _get_cli_parameters(job)
        ),
    )
    if isinstance(results, dict) and "summary" in results:
        print(json.dumps(results["summary"].first().asDict(), default=str))
