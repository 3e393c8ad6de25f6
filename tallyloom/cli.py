"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from tallyloom.jobs import all_jobs, get_job_summary
from tallyloom.operators.generation import ChatEndpoint
from tallyloom.session import get_session
from tallyloom.sources.sinks import write_table

_COMMON_PARAMS = ("spark", "data_dir", "output_dir")


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted((jobs or all_jobs()).items()):
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data-dir", default=".", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="folder for the result and whatever the job stores"
        )
        subparser.add_argument(
            "--master", help="Spark master, if the launcher has not chosen one"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name in _COMMON_PARAMS:
            continue
        if name == "model":
            required = default is inspect.Parameter.empty
            subparser.add_argument(
                option,
                nargs=2,
                metavar=("URL", "NAME"),
                required=required,
                help="chat endpoint",
            )
            subparser.add_argument(
                "--key-variable", help="environment variable that holds its API key"
            )
        elif isinstance(default, bool):
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            subparser.add_argument(option, nargs="+", default=default)
        else:
            subparser.add_argument(
                option, type=str if default is None else type(default), default=default
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, optionally write its result to ``<output-dir>/result``, and show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.get("model"):
        options["model"] = ChatEndpoint(*options["model"], options["key_variable"])

    job = (jobs or all_jobs())[options["job"]]
    job_kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result_df = job(get_session(options["master"]), **job_kwargs)
    if options["output_dir"]:
        result_df = write_table(result_df, f"{options['output_dir']}/result")
    result_df.show(truncate=40)
