"""Run a corpus job over a folder of Parquet tables, or convert a folder of ARC files to WARC."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadproof.llm import jobs
from loadproof.llm.web_archives import convert_arc_files, list_archives
from loadproof.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.duplicate_documents,
        jobs.document_quality,
        jobs.document_likelihoods,
        jobs.document_toxicity,
        jobs.document_languages,
        jobs.nearest_embeddings,
        jobs.duplicate_embeddings,
        jobs.mixing_rates,
        jobs.packed_pieces,
    )
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m loadproof.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, summary: str, input_help: str, output_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "--input", required=True, help=f"the folder of {input_help}"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help=f"a new folder for {output_help}, as Parquet",
        )
        return subparser

    for name, job in JOBS.items():
        add_command(
            name,
            job.__doc__.splitlines()[0],
            "the corpus, with each table as <name>.parquet",
            "the result",
        )

    summary = "Convert ARC files to WARC, with repeated payloads as revisits. Exit status 1 if a file is malformed."
    convert = add_command(
        "convert_archives",
        summary,
        "the ARC files, subfolders included",
        "the account of each file",
    )
    convert.add_argument(
        "--archives", required=True, help="the folder for the WARC files"
    )
    convert.add_argument(
        "--min-revisit-bytes",
        type=int,
        default=0,
        help="smaller payloads are stored every time",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job in JOBS:
        JOBS[args.job](spark, args.input).write.parquet(args.output)
        return 0

    report = convert_arc_files(
        list_archives(spark, args.input), args.archives, args.min_revisit_bytes
    )
    report.write.parquet(args.output)
    if num_failed := report.where("problem IS NOT NULL").count():
        print(
            f"Files converted only in part: {num_failed}. See the column 'problem' in {args.output}",
            file=sys.stderr,
        )
    return 1 if num_failed else 0


if __name__ == "__main__":
    sys.exit(main())
