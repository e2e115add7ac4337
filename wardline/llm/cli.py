"""Command-line entry point: `python -m wardline.llm <job> <data_dir> <output>`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import reports
from wardline.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

REPORTS: Sequence[Job] = [
    job for name, job in vars(reports).items() if name.endswith("_report")
]


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = REPORTS) -> None:
    """Run the selected job. Fail without overwriting if `output` already exists."""
    parser = argparse.ArgumentParser(
        description="Run one job over a corpus and store its rows."
    )
    parser.add_argument("--master", help="by default, the one given to spark-submit")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=docstring
        )
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(args.master), args.data_dir)
    result_df.write.parquet(args.output)
