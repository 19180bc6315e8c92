"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from shelfpick import plans, streaming
from shelfpick.session import build_session
from shelfpick.sources import files
from shelfpick.sources.files import MissingInputError
from shelfpick.sources.scratch import working_files
from shelfpick.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in all modules of ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Find public functions defined in ``module`` that take ``spark`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        if (
            function.__module__ == module.__name__
            and not name.startswith("_")
            and next(iter(signature.parameters), None) == "spark"
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return jobs


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with help text from each job's docstring and options from its signature."""
    parser = argparse.ArgumentParser("shelfpick", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="write the result here instead of showing it"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = next(iter(typing.get_args(annotation)), annotation)
    default = date.today() if parameter.name == "as_of" else parameter.default
    is_required = default is parameter.empty
    parser.add_argument(
        flag,
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        required=is_required,
        default=None if is_required else default,
        help=None if is_required else "default: %(default)s",
    )


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job named on the command line. ``jobs`` defaults to ``find_jobs()``."""
    jobs = jobs or find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfpick").setLevel(logging.INFO)
    spark = build_session(f"shelfpick {name}")
    try:
        with working_files(spark):
            result = jobs[name](spark, **options)
            if result_dir:
                parent_dir, _, table_name = files.qualify_path(
                    spark, result_dir
                ).rpartition("/")
                Warehouse(spark, parent_dir).publish(table_name, result)
            else:
                result.show()
    except MissingInputError as error:
        raise SystemExit(f"shelfpick {name}: {error}") from None
