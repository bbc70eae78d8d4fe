"""Run one corpus job on a corpus folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from termwatch.llm.jobs import JOBS
from termwatch.session import build_session, scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="termwatch.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the corpus folder")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
