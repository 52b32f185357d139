"""Run one job from the command line: ``python -m matchloom swiss_pairings <source>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from matchloom.plans import (
    audits,
    careers,
    cycles,
    estimates,
    graphs,
    menus,
    models,
    offsite,
    pairing,
    recording,
    standings,
    upkeep,
)
from matchloom.session import build_session
from matchloom.sources.store import Store
from matchloom.streaming import desks, monitors, play
from matchloom.streaming.runner import Pace

_BATCH_MODULES = [standings, pairing, recording, upkeep, offsite, cycles, menus]
_ANALYSIS_MODULES = [audits, careers, graphs, estimates, models]
_STREAM_MODULES = [desks, play, monitors]

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(
    modules: Sequence[ModuleType] = (
        *_BATCH_MODULES,
        *_ANALYSIS_MODULES,
        *_STREAM_MODULES,
    )
) -> Jobs:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="matchloom", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("source", help="folder of input tables")
        job_parser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show some rows)",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(job_parser, parameter.name, parameter.default)
    locate_parser = subparsers.add_parser(
        "locate",
        help="Print the folders that hold the current files of a stored table.",
    )
    locate_parser.add_argument("store")
    locate_parser.add_argument("table")
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if name == "store":
        parser.add_argument(
            "--store",
            help="folder of the kept tables (default: none, or a scratch folder)",
        )
    elif name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="most files to take at a time"
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    else:
        option_type = str if default is None else type(default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=option_type,
            default=default,
            help="(%(default)s)",
        )


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs or discover_jobs()).parse_args(argv))
    if "job" not in options:
        print(
            *Store(build_session(), options["store"]).paths(options["table"]), sep="\n"
        )
        return
    job = options.pop("job")
    output_path = options.pop("output")
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
