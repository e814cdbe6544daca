"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from findaid.plans import (
    catalog,
    crawl,
    discovery,
    history,
    keyword_search,
    providers,
    remixes,
    reports,
    response_log,
    snapshots,
    web_search,
)
from findaid.session import build_session
from findaid.streaming import catalog as live_catalog
from findaid.streaming import crawl as live_crawl

JOB_MODULES = (
    crawl,
    response_log,
    snapshots,
    providers,
    catalog,
    reports,
    history,
    remixes,
    keyword_search,
    web_search,
    discovery,
    live_catalog,
    live_crawl,
)

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}
_OPTION_HELP = {
    "target": "output folder; without it, a new folder under spark.checkpoint.dir",
    "day": "a single date, as YYYY-MM-DD",
    "every": "keep running, with a micro-batch at this interval, such as '1 minute'",
    "index_dir": "the target of an earlier index build",
}


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions in `modules` that are annotated to return a DataFrame."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if inspect.signature(job).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="findaid", description="Run one job with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the one spark-submit gives"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the job's input")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print this many rows (default: 20)",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder instead",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true")
        return
    accepted_types = (parameter.annotation, *get_args(parameter.annotation))
    parse = next(
        (parse for arg_type, parse in _PARSERS.items() if arg_type in accepted_types),
        resolve_name,
    )
    default_help = (
        "a Python object, as module:name"
        if parse is resolve_name
        else "default: %(default)s"
    )
    subparser.add_argument(
        flag,
        type=parse,
        default=parameter.default,
        required=parameter.default is parameter.empty,
        help=_OPTION_HELP.get(parameter.name, default_help),
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and print or save its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job, master, conf, show, save = (
        options.pop(name) for name in ("job", "master", "conf", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("findaid").setLevel(logging.INFO)

    result = job(
        build_session(master, dict(setting.split("=", 1) for setting in conf)),
        **options,
    )
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=80)
