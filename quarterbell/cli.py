"""CLI entry point: ``quarterbell JOB DATA_DIR [options]``. Options come from the job signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin

from quarterbell.catalog import discover_jobs
from quarterbell.runtime import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterbell", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="save the result as new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quarterbell").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    kwargs = {
        "default": default,
        "help": None if default is None else "default: %(default)s",
    }
    annotation = parameter.annotation
    value_type = next(
        arg for arg in get_args(annotation) or [annotation] if arg is not NoneType
    )
    if value_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    nargs = "+" if get_origin(annotation) is tuple else None
    return {**kwargs, "type": _PARSERS.get(value_type, value_type), "nargs": nargs}
