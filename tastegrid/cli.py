"""Command-line interface. See ``python -m tastegrid --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tastegrid.jobs import (
    baselines,
    evaluating,
    exploring,
    files,
    preparing,
    profiling,
    recommending,
    streams,
    training,
)
from tastegrid.session import build_session, local_session


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ratings jobs, keyed by name."""
    return discover_jobs(
        files,
        exploring,
        profiling,
        preparing,
        evaluating,
        training,
        baselines,
        recommending,
        streams,
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastegrid", description="Run one job on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    parser.add_argument(
        "--save-as", metavar="PATH", help="write the result to a new Parquet folder"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                job_parser.add_argument(parameter.name)
            else:
                is_list = isinstance(parameter.default, tuple)
                sample_value = parameter.default[0] if is_list else parameter.default
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=str if sample_value is None else type(sample_value),
                    nargs="+" if is_list else None,
                    default=parameter.default,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one of ``jobs`` (the ratings jobs by default) and save its result or show the first rows."""
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    spark = local_session(args.local) if args.local else build_session()
    job = jobs[args.job]
    result = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(truncate=60)
