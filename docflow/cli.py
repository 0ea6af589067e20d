"""Command-line interface: ``python -m docflow JOB INPUT [--out-dir DIR] [job options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from docflow.plans import JOBS as BATCH_JOBS
from docflow.session import build_session
from docflow.streaming import JOBS as STREAMING_JOBS

Jobs = Mapping[str, Callable[..., DataFrame]]
JOBS: Jobs = {job.__name__: job for job in (*BATCH_JOBS, *STREAMING_JOBS)}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _argparse_options(annotation) -> dict:
    """Map a type annotation to ``add_argument`` options. Models, decoders, rules, etc. use ``module:object``."""
    if (
        isinstance(annotation, types.UnionType)
        or typing.get_origin(annotation) is typing.Union
    ):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation == Sequence[str]:
        return {"nargs": "+"}
    if annotation is datetime:
        return {"type": _instant, "metavar": "ISO_TIME"}
    if annotation in (str, int, float):
        return {"type": annotation}
    return {"type": pkgutil.resolve_name, "metavar": "MODULE:OBJECT"}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="docflow", description="Run a document job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "input",
            help="the folder of input tables, or of files for a job that takes a source",
        )
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to, as Parquet; else it is shown",
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                required=required,
                **_argparse_options(type_hints[parameter.name]),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("docflow").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    input_path = options.pop("input")
    output_path = options.pop("result")
    result_df = job(build_session(), input_path, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
