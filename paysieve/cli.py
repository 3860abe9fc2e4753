"""CLI to list jobs, run a job on a directory of tables, or analyse two directories of CSV files."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from paysieve.plans import (
    cleaning,
    encoding,
    evaluation,
    ingest,
    profiling,
    reports,
    scorecard,
    streams,
    training,
    tuning,
)
from paysieve.session import build_session
from paysieve.sources.outputs import write_table

_JOB_MODULES = (
    ingest,
    cleaning,
    profiling,
    reports,
    encoding,
    training,
    tuning,
    evaluation,
    scorecard,
    streams,
)

# Optional parameters that some jobs accept, in addition to the output directory.
_OPTION_HELP = {
    "run_name": "name under which a search is recorded",
    "rank_by": "what a search ranks payments by: probability or margin",
    "column_choice": "folder of a saved choice of columns, to use in place of a new profile",
}


def _is_job(func: Callable) -> bool:
    params = inspect.signature(func).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in the job modules that require only ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        if _is_job(func)
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paysieve", description="Find fraud in tables of card payments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they are for")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir",
        help="folder for the job's tables and its result; name it again to resume",
    )
    for name, help_text in _OPTION_HELP.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)

    analyse_parser = subparsers.add_parser(
        "analyse", help="go from CSV files to three models and their scorecard"
    )
    for name in ("transaction_files", "identity_files", "output_dir"):
        analyse_parser.add_argument(name)
    return parser


def _run_job(
    name: str, data_dir: str, output_dir: str | None, options: dict[str, str]
) -> DataFrame:
    job = jobs()[name]
    if unknown_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{name} does not take {', '.join(sorted(unknown_options))}.")
    output_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(), data_dir, **output_kwargs, **options)
    return write_table(result, f"{output_dir}/result") if output_dir else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        options = {
            name: value
            for name, value in vars(args).items()
            if name in _OPTION_HELP and value
        }
        _run_job(args.job, args.data_dir, args.output_dir, options).show(truncate=40)
    else:
        paths = (args.transaction_files, args.identity_files, args.output_dir)
        scorecard.analyse_csv_folders(build_session(), *paths).show(truncate=40)
