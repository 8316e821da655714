"""Run one corpus job on a folder of tables and save its result."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from tritally.llm import jobs
from tritally.session import build_session
from tritally.sources.scratch import scratch_scope

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tritally.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    parser.add_argument(
        "--key-file", type=Path, help="file with the secret key of pii_surrogates"
    )
    args = parser.parse_args(argv)
    if ("key" in inspect.signature(JOBS[args.job]).parameters) != bool(args.key_file):
        parser.error("--key-file is required for pii_surrogates, and for no other job")
    options = {"key": args.key_file.read_text().strip()} if args.key_file else {}
    spark = build_session()
    with scratch_scope(spark):
        JOBS[args.job](spark, args.data_dir, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
