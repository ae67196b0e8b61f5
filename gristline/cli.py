"""Command-line interface: ``python -m gristline <job> ...``, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Sequence

from gristline.plans import Job, all_jobs
from gristline.session import build_session


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type, *_ = typing.get_args(hints[parameter.name]) or [hints[parameter.name]]
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(option, type=arg_type, required=True)
        elif arg_type is bool:
            bool_action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=bool_action, default=parameter.default)
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument("--result", help="write the result to this new Parquet folder")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gristline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(all_jobs().items()):
        _add_job_parser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result")
    result = all_jobs()[name](build_session(f"gristline-{name}"), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)
