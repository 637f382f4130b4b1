"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from hearthstat import plans, streaming
from hearthstat.plans.replication import ORIGINAL
from hearthstat.rules import STANDARD
from hearthstat.session import build_session
from hearthstat.sources.store import Store

RULE_SETS = {"standard": STANDARD, "original": ORIGINAL}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: functions requiring only `spark` and `data_dir` that return a DataFrame."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == DataFrame.__name__
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthstat", description="Household panel analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "output_dir", help="the folder for stored tables and the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        if "rules" in inspect.signature(job).parameters:
            subparser.add_argument("--rules", choices=RULE_SETS, default="standard")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, write its result to `results/<job>`, and print the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    job = discover_jobs()[args.job]
    job_kwargs = {}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output_dir
    if "rules" in args:
        job_kwargs["rules"] = RULE_SETS[args.rules]
    result = job(spark, args.data_dir, **job_kwargs)
    saved_result = Store(spark, args.output_dir).write(f"results/{args.job}", result)
    saved_result.show(args.show)
