"""Run any job from the command line: ``python -m haunts <job> <input>... <output_dir>``.

Subcommands and options are generated from the job function signatures, so they stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from haunts.learning import clusters, embeddings, factors, links, rankers
from haunts.plans import (
    erasure,
    estimates,
    evaluation,
    graph,
    logs,
    maintenance,
    places,
    profiles,
    recommendations,
    social,
)
from haunts.session import build_session
from haunts.sources.scratch import scratch_scope
from haunts.sources.tables import OutputFolder
from haunts.streaming import activity, ingest
from haunts.streaming import recommendations as live_recommendations

Job = Callable[..., DataFrame]

JOB_MODULES = [
    recommendations,
    profiles,
    evaluation,
    graph,
    logs,
    places,
    social,
    estimates,
    maintenance,
    erasure,
    ingest,
    live_recommendations,
    activity,
    clusters,
    factors,
    rankers,
    links,
    embeddings,
]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameter is ``spark``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        default = parameter.default
        option = f"--{name.replace('_', '-')}"
        default_kwargs = {"default": default, "help": "default: %(default)s"}
        if default is parameter.empty:
            subparser.add_argument(name)
        elif isinstance(default, bool):
            subparser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            subparser.add_argument(
                option, nargs="+", type=type(default[0]), **default_kwargs
            )
        elif default is not None:
            subparser.add_argument(option, type=type(default), **default_kwargs)
    subparser.add_argument("output_dir")


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haunts", description="Run one job of the library."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job. If it takes no ``output_dir``, write its result to a table named after the job."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("haunts").setLevel(logging.INFO)
    spark = build_session(f"haunts {job.__name__}")
    with scratch_scope(spark):
        if "output_dir" in inspect.signature(job).parameters:
            job(spark, **arguments)
        else:
            table = OutputFolder(spark, arguments.pop("output_dir")).table(job.__name__)
            table.write(job(spark, **arguments))
