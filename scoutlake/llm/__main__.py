"""Command-line entry point for the corpus jobs: ``python -m scoutlake.llm JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from scoutlake.llm import jobs
from scoutlake.session import get_session

JOBS = (
    jobs.judge_toxicity,
    jobs.judge_quality,
    jobs.group_similar_documents,
    jobs.group_similar_embeddings,
    jobs.scan_secrets,
    jobs.scan_personal_data,
    jobs.round_trip_pieces,
    jobs.pack_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus folder."""
    parser = argparse.ArgumentParser(
        prog="scoutlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it, the first rows are shown",
        )
    args = parser.parse_args(argv)
    result_df = args.job(get_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
