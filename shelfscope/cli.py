"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from shelfscope.errors import ShelfscopeError
from shelfscope.plans import continuous, imports
from shelfscope.plans.listings import (
    dataset,
    feed_audit,
    incremental,
    market,
    sources,
    tracking,
)
from shelfscope.plans.reviews import collection, reports, scoring
from shelfscope.plans.series import analysis, study
from shelfscope.plans.study import overview, runner
from shelfscope.session import build_session
from shelfscope.storage.csv_folders import write_csv
from shelfscope.storage.files import join_path

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    *(runner, overview, imports),
    *(dataset, market, sources, feed_audit, tracking, incremental),
    *(collection, scoring, reports),
    *(study, analysis),
    continuous,
)
_OPTION_HELP = {
    "input_dir": "folder of the input tables",
    "output_dir": "folder for the job's outputs; where optional, they are not kept without it",
    "landing_dir": "folder in which new files appear",
    "model_dir": "folder of a trained model, an ONNX export or Parquet word weights",
    "interval": "how often to look for new files, such as '1 minute'; else run once and end",
    "quick": "build only a small, fixed sample",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    write: Callable[[DataFrame, str], object] = write_csv,
) -> int:
    """Run the job named in `argv`, show or save its result, and return an exit code."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name, master, show, save = (
        options.pop(key) for key in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfscope").setLevel(logging.INFO)
    try:
        result = jobs[name](build_session(master), **options)
        if save:
            write(result, join_path(save, name))
        else:
            result.show(show, truncate=40)
    except ShelfscopeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfscope",
        description="Market intelligence on prices, reviews and search interest.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help=f"write the result to SAVE/{name} instead"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": _instant if arg_type is datetime else arg_type}
    if get_origin(parameter.annotation) is list:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.name in _OPTION_HELP:
        kwargs["help"] = _OPTION_HELP[parameter.name]
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
