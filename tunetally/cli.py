"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tunetally.functions.labels import SpendBands
from tunetally.operators.cleaning import PASCAL_CASE_RULES
from tunetally.plans.full_run import MissingInput
from tunetally.session import start_session
from tunetally.sources.csv_files import write_csv
from tunetally.sources.parquet_files import write_parquet
from tunetally.sources.store import MissingTable
from tunetally.streaming.runtime import Pace

JOB_PACKAGES = ("plans", "reports", "quality", "models", "streaming", "extracts")


def find_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs keyed by name: all public functions that take ``spark``, ``source`` first and return a DataFrame."""
    jobs = {}
    for package in (importlib.import_module(f"tunetally.{name}") for name in packages):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            jobs |= {
                name: job for name, job in members if job.__module__ == module_info.name
            }
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tunetally", description="Sales analytics for a digital music store."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            help="a folder of tables, or jdbc:URL, sqlite:PATH or catalog:NAME",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result, as CSV if PATH ends in .csv",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    save: str | None,
    show: int,
    **options,
) -> None:
    """Run a job, then save or print its result."""
    result_df = job(spark, **options)
    if save is None:
        result_df.show(show, truncate=60)
    elif save.endswith(".csv"):
        write_csv(result_df, save)
    else:
        write_parquet(result_df, save)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tunetally").setLevel(logging.INFO)
    try:
        run(start_session(), **options)
    except (MissingTable, MissingInput, FileNotFoundError) as error:
        parser.exit(1, f"tunetally: {error}\n")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    kwargs = {"dest": name, "default": default}
    if default is parameter.empty:
        parser.add_argument(name)
    elif name == "bands":
        parser.add_argument(
            flag,
            type=_spend_bands,
            metavar="MEDIUM,HIGH",
            help="default: 20,40",
            **kwargs,
        )
    elif name == "rules":
        help_text = "the columns are named like FirstName"
        parser.add_argument(
            "--pascal-case",
            action="store_const",
            const=PASCAL_CASE_RULES,
            help=help_text,
            **kwargs,
        )
    elif name == "pace":
        help_text = "keep running, with a batch every INTERVAL, such as '1 minute'"
        parser.add_argument(
            "--every",
            type=lambda text: Pace(interval=text),
            metavar="INTERVAL",
            help=help_text,
            **kwargs,
        )
    elif name == "tables":
        parser.add_argument(flag, nargs="+", metavar="TABLE", **kwargs)
    elif default is None:
        parser.add_argument(
            flag, type=int if parameter.annotation == int | None else str, **kwargs
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif isinstance(default, int | float | str):
        parser.add_argument(
            flag, type=type(default), help="default: %(default)s", **kwargs
        )


def _spend_bands(text: str) -> SpendBands:
    try:
        medium, high = map(Decimal, text.split(","))
        return SpendBands(medium, high)
    except (ArithmeticError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            "give two ascending amounts, such as 20,40"
        ) from error
