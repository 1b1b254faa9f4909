"""CLI that exposes each public function of a ``jobs`` module as a subcommand of the same name."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from types import UnionType
from typing import Any

from pyspark.sql import DataFrame

from martwright.session import build_session

PACKAGES = (
    "plans.sales",
    "plans.warehouse",
    "plans.mining",
    "plans.cards",
    "plans.policies",
    "plans.claims",
    "plans.audit",
    "streaming",
)


def discover_jobs(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    modules = [import_module(f"martwright.{package}.jobs") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the argparse options for a type annotation, or None if it cannot be passed as text."""
    is_union = typing.get_origin(annotation) in (UnionType, typing.Union)
    arg_types = set(typing.get_args(annotation) if is_union else [annotation]) - {
        type(None)
    }
    if arg_types == {DataFrame}:
        return None
    if arg_types == {bool}:
        return {"action": argparse.BooleanOptionalAction}
    if arg_types == {datetime}:
        return {"type": datetime.fromisoformat}
    for scalar_type in (str, int, float):
        if scalar_type in arg_types:
            return {"type": scalar_type}
    if dataclasses.is_dataclass(annotation):
        return {"type": lambda text: annotation(**json.loads(text)), "metavar": "JSON"}
    return {"type": json.loads, "metavar": "JSON"}


def build_parser(packages: Sequence[str] = PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        annotations = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if options := _get_argparse_options(annotations[parameter.name]):
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                    **options,
                )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run a job, and save its result as Parquet or show the first rows."""
    arguments = vars(build_parser(packages).parse_args(argv))
    job = arguments.pop("job")
    output_dir = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    result_df = job(build_session(), **arguments)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
