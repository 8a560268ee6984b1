"""Run a study job from the command line."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from statloom.session import build_session
from statloom.sources.output import OutputWriter
from statloom.sources.tables import SchemaError
from statloom.studies import churn, commute, growth, life, overview, purchase, weather

STUDIES = (overview, churn, commute, growth, life, purchase, weather)


def discover_jobs(
    modules: Sequence[ModuleType] = STUDIES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by ``modules``, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = STUDIES
) -> None:
    """List the available jobs, or run one and write its result alongside its other output tables."""
    jobs = discover_jobs(modules)
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job, options = jobs[args.job], dict(args.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown := [name for name in options if name not in valid_options]:
        parser.error(
            f"{args.job} has no option {', '.join(unknown)}; it takes: {', '.join(valid_options) or 'none'}"
        )
    if "out_dir" in valid_options:
        options["out_dir"] = args.out

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.job, args.master)
    try:
        result = job(spark, args.data, **options)
    except SchemaError as error:
        parser.exit(1, f"{args.job}: {error}\n")
    # Streaming jobs maintain their own output table and are meant to be rerun with the same directory.
    if "files_per_batch" not in valid_options:
        result = OutputWriter(spark, args.job, args.out).write("result", result)
    result.show(args.show)
    print(f"{args.job} wrote to {args.out}")


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names, metavar="JOB")
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run.add_argument(
        "--out",
        required=True,
        help="the folder to write to; existing tables are never overwritten",
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as seed=7",
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    run.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(
            {"true": "True", "false": "False"}.get(value, value)
        )
    except (SyntaxError, ValueError):
        return name, value
