"""Run a corpus operator on a directory of Parquet tables and write the full result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from aerostrata.llm import queries
from aerostrata.session import build_session

JOBS = (
    queries.pii_surrogates,
    queries.balanced_shards,
    queries.language_id,
    queries.url_verdicts,
    queries.benchmark_contamination,
    queries.token_file_index,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="aerostrata.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("corpus", help="the folder of tables named <table>.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = parser.parse_args(argv)
    jobs[options.job](build_session(options.master), options.corpus).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
