"""The command line: the two triangle reports, the stream report, and every ready-made job."""

import argparse
import inspect
import json
import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.hashing import (
    DEFAULT_SEED,
    TABLE_PRIME,
    HashFamily,
    LinearHashes,
    MixedHashes,
)
from tritally.operators import reports
from tritally.plans.catalog import JOBS
from tritally.plans.defaults import DELIVERIES
from tritally.session import build_session
from tritally.sources.edge_files import EdgeArchive
from tritally.sources.scratch import new_scratch_path, scratch_scope
from tritally.sources.streams import read_text_stream
from tritally.streaming.admission import DEFAULT_THRESHOLD, StreamFrequencyReport


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print its result or save it as a new Parquet table."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        try:
            inspect.signature(JOBS[args.job]).bind(
                None, args.data_dir, **dict(args.options)
            )
        except TypeError as exc:
            parser.error(f"{args.job}: {exc}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tritally").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = args.compute(spark, args)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    output_options.add_argument(
        "--show",
        type=_parse_positive_int,
        default=50,
        metavar="N",
        help="rows to print",
    )

    parse_options = argparse.ArgumentParser(add_help=False)
    parse_options.add_argument(
        "--skip-bad-lines", action="store_true", help="do not fail at a bad line"
    )

    hash_options = argparse.ArgumentParser(add_help=False)
    hash_options.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of all random draws"
    )
    hash_options.add_argument(
        "--prime", type=_parse_positive_int, help="hash by (a*x + b) mod PRIME"
    )
    hash_options.add_argument(
        "--coefficients",
        metavar="PATH",
        help="take a, b, c and d from a Parquet table, by j",
    )

    parser = argparse.ArgumentParser(prog="tritally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, output_options]
        )
        command_parser.set_defaults(compute=handler)
        return command_parser

    estimate_parser = add_command(
        "estimate", _estimate_command, parse_options, hash_options
    )
    count_parser = add_command("count", _count_command, parse_options, hash_options)
    for subparser in (estimate_parser, count_parser):
        subparser.add_argument("colors", type=_parse_positive_int)
        subparser.add_argument("runs", type=_parse_positive_int)
    count_parser.add_argument(
        "flag", type=int, choices=(0, 1), help="0 estimates, 1 counts exactly"
    )
    load_parser = add_command("load", _load_command, parse_options)
    for subparser in (estimate_parser, count_parser, load_parser):
        subparser.add_argument(
            "path", help="an edge file, or a folder or pattern of them"
        )
    load_parser.add_argument(
        "archive", help="folder of the edge table and its quarantine"
    )

    stream_parser = add_command("stream", _stream, parse_options, hash_options)
    stream_parser.add_argument(
        "depth", type=_parse_positive_int, help="rows of the Count Sketch"
    )
    stream_parser.add_argument(
        "width", type=_parse_positive_int, help="counters per row"
    )
    stream_parser.add_argument("left", type=int, help="smallest item to keep")
    stream_parser.add_argument("right", type=int, help="largest item to keep")
    stream_parser.add_argument(
        "--threshold", type=_parse_positive_int, default=DEFAULT_THRESHOLD
    )
    stream_parser.add_argument(
        "--state", metavar="PATH", help="folder to save to and resume from"
    )
    stream_parser.add_argument(
        "--idle-seconds",
        type=_parse_positive_int,
        default=math.inf,
        help="end a live stream that is silent",
    )
    stream_parser.add_argument(
        "--deliveries",
        type=_parse_positive_int,
        default=DELIVERIES,
        help="commits in which to replay",
    )
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--socket", type=_parse_address, metavar="HOST:PORT", help="a live text socket"
    )
    source_group.add_argument(
        "--watch", metavar="PATH", help="a folder where text files keep arriving"
    )
    source_group.add_argument(
        "--text", metavar="PATH", help="a folder of text files, read to its end"
    )
    source_group.add_argument(
        "--archive", metavar="PATH", help="a Parquet table (batch_id, raw_line)"
    )

    run_parser = add_command("run", _run_command)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that 'jobs' lists"
    )
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "options", nargs="*", type=_parse_option, metavar="NAME=VALUE"
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def _estimate_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Estimate the triangles of edge files by vertex coloring and by edge buckets."""
    return reports.build_triangle_estimates_report(
        spark,
        args.path,
        args.colors,
        args.runs,
        hashes=_build_hash_family(spark, args, args.runs),
        seed=args.seed,
        skip_bad_lines=args.skip_bad_lines,
    )


def _count_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the triangles of edge files, approximately or exactly."""
    return reports.build_triangle_count_report(
        spark,
        args.path,
        args.colors,
        args.runs,
        args.flag,
        hashes=None if args.flag else _build_hash_family(spark, args, args.runs),
        skip_bad_lines=args.skip_bad_lines,
    )


def _load_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load edge files into a typed table, and show the edges per dataset."""
    archive = EdgeArchive(spark, args.archive)
    archive.load(args.path, args.skip_bad_lines)
    return archive.edges().groupBy("dataset").count()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report counts and the second moment of a stream of integer lines."""
    job = StreamFrequencyReport(
        spark,
        args.state or new_scratch_path(spark, "frequency-report"),
        _build_hash_family(spark, args, args.depth),
        args.width,
        args.left,
        args.right,
        args.threshold,
        args.skip_bad_lines,
    )
    if args.socket:
        job.run_socket(*args.socket, args.idle_seconds)
    elif args.archive:
        job.replay(args.archive, args.deliveries)
    else:
        job.run(
            read_text_stream(spark, args.watch or args.text),
            bool(args.watch),
            args.idle_seconds,
        )
    return job.report()


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of Parquet tables."""
    return JOBS[args.job](spark, args.data_dir, **dict(args.options))


def _build_hash_family(
    spark: SparkSession, args: argparse.Namespace, num_hashes: int
) -> HashFamily:
    if args.coefficients:
        coefficients_df = spark.read.parquet(args.coefficients)
        return LinearHashes.from_table(
            coefficients_df, num_hashes, args.prime or TABLE_PRIME
        )
    if args.prime:
        return LinearHashes.draw(num_hashes, args.seed, args.prime)
    return MixedHashes.draw(num_hashes, args.seed)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _parse_address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not host:
        raise argparse.ArgumentTypeError(f"{text!r} is not HOST:PORT")
    return host, _parse_positive_int(port)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
