"""Command-line entry point: `python -m payscope.llm <job> <data folder> <output folder>`."""

import argparse

from payscope.llm import jobs
from payscope.session import build_session

_JOBS = (
    jobs.token_counts,
    jobs.sentence_piece_round_trip,
    jobs.sequence_packing,
    jobs.quality_rules,
    jobs.quality_scores,
    jobs.secret_scan,
    jobs.minhash_dedup,
    jobs.embedding_dedup,
    jobs.substring_dedup,
    jobs.suffix_array_dedup,
)


def main() -> None:
    """Run one corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="payscope.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    with build_session() as spark:
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
