"""CLI with one subcommand per job in `stallbook.plans`, exposing job parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from inspect import Parameter
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from stallbook.plans import (
    analytics,
    audits,
    ingest,
    mart,
    models,
    reports,
    streams,
    temu,
    upkeep,
)
from stallbook.session import start_session

_JOB_MODULES = (mart, temu, ingest, reports, upkeep, audits, analytics, models, streams)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _iter_job_options(job: Callable[..., DataFrame]) -> Iterator[Parameter]:
    """Yield the job's parameters after the session and input directory, expanding `**options`."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is not Parameter.VAR_KEYWORD:
            yield parameter
            continue
        (options_type,) = get_args(parameter.annotation)
        for name, annotation in options_type.__annotations__.items():
            option = Parameter(name, Parameter.KEYWORD_ONLY, default=argparse.SUPPRESS)
            yield option.replace(annotation=annotation)


def _add_option(subparser: argparse.ArgumentParser, parameter: Parameter) -> None:
    annotation = parameter.annotation
    value_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    default = date.today() if parameter.name == "today" else parameter.default
    # Without an output directory, a job would write to temporary storage that is deleted on exit.
    required = default is Parameter.empty or parameter.name == "output_dir"
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs="*" if get_origin(annotation) is Sequence else None,
        required=required,
        default=default,
        help=(
            None if required or default is argparse.SUPPRESS else "default: %(default)s"
        ),
    )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallbook", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of input tables")
        for parameter in _iter_job_options(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job, then write its result as Parquet or show its first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(start_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(40, truncate=60)
