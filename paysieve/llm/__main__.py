"""CLI for the corpus jobs: ``python -m paysieve.llm JOB TABLES OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from paysieve.llm import jobs
from paysieve.session import build_session
from paysieve.sources.outputs import write_table

JOBS = (
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.language_model_scores,
    jobs.document_licenses,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.token_counts,
    jobs.packed_sequences,
    jobs.export_token_ids,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paysieve.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir", help="folder of Parquet tables, among them documents"
        )
        job_parser.add_argument(
            "output_dir", help="folder for the table result and any files of the job"
        )
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result and show the first rows."""
    args = _build_parser().parse_args(argv)
    accepts_output_dir = "output_dir" in inspect.signature(args.job).parameters
    output_kwargs = {"output_dir": args.output_dir} if accepts_output_dir else {}
    result = args.job(build_session(), args.data_dir, **output_kwargs)
    write_table(result, f"{args.output_dir}/result").show(truncate=40)


if __name__ == "__main__":
    main()
