"""Command-line interface: ``python -m roamledger <job> <data_dir> [--out-dir DIR] [options]``.

Arguments are derived from each job's function signature; parameters with defaults become options.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from types import ModuleType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from roamledger import admin
from roamledger.plans import (
    attainment,
    billing,
    deal_documents,
    deals,
    landing,
    monthly,
    predictions,
    reports,
    usage,
    volumes,
)
from roamledger.session import build_session
from roamledger.sources.landing import UNFINISHED_NAMES_CONF
from roamledger.streaming import landing as landing_streams
from roamledger.streaming import usage as usage_streams
from roamledger.streaming import volumes as volume_streams
from roamledger.streaming.runner import Polling

Job = Callable[..., DataFrame | None]

_JOB_MODULES = (
    landing,
    reports,
    usage,
    monthly,
    volumes,
    deal_documents,
    deals,
    attainment,
    billing,
    predictions,
    landing_streams,
    usage_streams,
    volume_streams,
)

# Help text for shared options. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "out_dir": "folder of the written tables; without it, the job is a trial run",
    "landing_dir": "folder with one landing folder per source; without it, the landing_files table is read",
    "keep": "what to store of a file's lines with the same month, pair and service",
    "follow": "keep polling, instead of stopping once everything that has arrived is taken in",
    "poll_seconds": "time between two polls",
    "files_per_batch": "most input files in one batch",
}


def _discover_commands(*modules: ModuleType) -> dict[str, Job]:
    """Return the functions defined in ``modules`` whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    return _discover_commands(*_JOB_MODULES)


def _utc_instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    type_args = get_args(annotation) or (annotation,)
    if get_origin(annotation) is Literal:
        kwargs = {"choices": type_args}
    elif annotation is bool:
        kwargs = {"action": "store_true"}
    elif Sequence[str] in type_args:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {
            "type": {date: date.fromisoformat, datetime: _utc_instant}.get(
                type_args[0], type_args[0]
            )
        }
    help_text = _OPTION_HELP.get(name, "see above") + (
        f" (default: {default})" if default else ""
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    signature = inspect.signature(job)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--master",
        default=os.environ.get("ROAMLEDGER_MASTER"),
        help="such as local[8]; leave out under spark-submit",
    )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--result-dir",
            help="new folder for the returned rows, as Parquet; else some are printed",
        )
    if "landing_dir" in signature.parameters:
        parser.add_argument(
            "--unfinished-names",
            help="regular expression for the names of uploads to leave alone",
        )
    for parameter in list(signature.parameters.values())[2:]:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is Polling:
            for field in fields(Polling):
                _add_option(parser, field.name, field.type, field.default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roamledger", description="Roaming usage reports, deals and settlement."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in _discover_commands(admin, *_JOB_MODULES).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_dir = options.pop("result_dir", None)
    if "polling" in inspect.signature(job).parameters:
        options["polling"] = Polling(
            **{field.name: options.pop(field.name) for field in fields(Polling)}
        )
    logging.basicConfig()
    logging.getLogger("roamledger").setLevel(logging.INFO)

    spark = build_session(master)
    if partial_upload_pattern := options.pop("unfinished_names", None):
        spark.conf.set(UNFINISHED_NAMES_CONF, partial_upload_pattern)
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    elif result is not None:
        result.show(truncate=40)
