"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException

from factorsieve.jobs import JOBS_BY_NAME, JOBS_BY_TOPIC
from factorsieve.session import build_session

# The CLI defaults these to today for scheduled runs; the library uses fixed defaults for reproducibility.
_DEFAULT_TODAY_PARAMS = ("as_of", "load_date")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either print its result or write it to a new directory."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS_BY_NAME[options.pop("job")]
    num_rows = options.pop("show")
    output_path = options.pop("save_to")
    output_format = options.pop("save_as")
    spark = build_session(options.pop("master"), options.pop("conf"))
    try:
        result_df = job(spark, **options)
        if output_path:
            result_df.write.options(header=True, escape='"').save(
                output_path, format=output_format
            )
        else:
            result_df.show(num_rows, truncate=False)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        sys.exit(f"factorsieve: {exc}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factorsieve",
        description="Equity factor screening on Spark.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="one of the jobs below"
    )
    for name, job in JOBS_BY_NAME.items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        _add_job_options(subparser, job)
        run_group = subparser.add_argument_group("running")
        run_group.add_argument(
            "--master", help="the Spark master, unless spark-submit chooses it"
        )
        run_group.add_argument(
            "--conf", help="Spark settings", **_get_argparse_kwargs(Mapping[str, str])
        )
        run_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print (default: 20)",
        )
        run_group.add_argument(
            "--save-to",
            metavar="NEW_FOLDER",
            help="write the whole result instead of printing it",
        )
        run_group.add_argument(
            "--save-as", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            f"{topic}:",
            *[
                f"  {job.__name__:33} {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ],
            "",
        ]
    return "\n".join(lines)


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        elif name in _DEFAULT_TODAY_PARAMS:
            option_kwargs = {"default": date.today(), "help": "(default: today)"}
        elif parameter.default is None:
            option_kwargs = {}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "(default: %(default)s)",
            }
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            **option_kwargs,
            **_get_argparse_kwargs(type_hints[name]),
        )


def _get_argparse_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"action": _NamedValues, "nargs": "+", "metavar": "NAME=VALUE"}
    return {"type": annotation}


class _NamedValues(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))
