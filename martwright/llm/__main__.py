"""Run one corpus job on a data folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright.llm import jobs
from martwright.session import create_session

JOBS = (
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.embedding_duplicates,
    jobs.balanced_shards,
    jobs.benchmark_contamination,
    jobs.bpe_round_trip,
    jobs.token_counts,
    jobs.repeated_passages,
    jobs.personal_data,
    jobs.minhash_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m martwright.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
