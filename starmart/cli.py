"""Command-line interface: `python -m starmart <job> <folder> [options]`.

A job is any public function under `plans` or `streaming` that takes `spark` first and returns a
DataFrame. Its other parameters become the command's arguments, and its docstring the help text.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from starmart import plans, streaming
from starmart.runtime.session import create_session

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all warehouse jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    hints = typing.get_type_hints(function)
    is_public = not function.__name__.startswith("_")
    return (
        is_public and list(hints)[:1] == ["spark"] and hints.get("return") is DataFrame
    )


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, hint
) -> None:
    value_type = next(iter(typing.get_args(hint)), hint)
    converter = date.fromisoformat if value_type is date else value_type
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=converter)
    elif value_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag,
            type=converter,
            nargs="+" if typing.get_origin(hint) is Sequence else None,
            default=parameter.default,
            help=None if parameter.default is None else f"default: {parameter.default}",
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description="Runs one job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result there as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output_dir = arguments.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)

    result_df = job(create_session(), **arguments)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)
