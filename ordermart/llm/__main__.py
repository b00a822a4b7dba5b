"""Run one corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermart.llm import jobs
from ordermart.session import build_session

JOBS = (
    jobs.score_toxicity,
    jobs.report_licenses,
    jobs.score_fluency,
    jobs.group_exact_copies,
    jobs.group_near_copies,
    jobs.search_embeddings,
    jobs.tokenize_documents,
    jobs.pack_documents,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, creating a SparkSession if none is provided."""
    parser = ArgumentParser(prog="python -m ordermart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "input", help="a folder with documents, labels or embeddings.parquet"
        )
        subparser.add_argument("output", help="a new Parquet folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
