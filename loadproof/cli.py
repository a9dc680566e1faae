"""The command line. Exit status: 0 if all is well, 1 if an audit or a check has failures, 2 on an error."""

import argparse
import inspect
import logging
import sys
import textwrap
import traceback
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadproof.errors import LoadproofError, RuleError
from loadproof.land.catalog import DOCUMENT_REPORTS, REPAIRS, REPORTS, WATCHES
from loadproof.land.layout import LAND_LAYOUT, RECORD_TABLES, SEPARATE_LAYOUT
from loadproof.land.repair.flat_files import load_flat_files
from loadproof.land.rules import LAND_RULES, SEPARATE_TABLE_RULES
from loadproof.land.triage.documents import DOCUMENT_LAYOUT
from loadproof.operators import summaries
from loadproof.operators.findings import (
    OPEN_STATUSES,
    STATUSES,
    merge_duplicate_findings,
)
from loadproof.operators.report import REPORT_KEY
from loadproof.operators.sampling import draw_stratified_sample
from loadproof.plans.audit import export_log, export_report, run_audit
from loadproof.plans.log import AuditLog
from loadproof.plans.rule_file import read_rule_file, validate_rules
from loadproof.plans.rules import RulePack
from loadproof.plans.signoffs import SignedReport
from loadproof.plans.waivers import read_waivers, count_waivers, apply_waivers
from loadproof.session import build_session
from loadproof.sources.staging import Layout, Staging
from loadproof.sources.storage import join_path, materialize, write_table
from loadproof.streaming.stored_stream import Landing

OK, FAILURES_FOUND, ERROR = 0, 1, 2
MAX_DISPLAY_ROWS = 60
REVIEW_DETAIL_COLUMNS = {
    "messages": "message_digest",
    "ids": "example_ids",
    "advice": "guidance",
    "note": "analyst_comments",
}

LOG_SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "scorecard": lambda log: summaries.build_scorecard(summaries.status_counts(log)),
    "messages": summaries.message_counts,
    "worklist": summaries.worklist,
    "sample": lambda log: draw_stratified_sample(
        merge_duplicate_findings(log), size=25, seed=0
    ),
}

Command = Callable[[SparkSession, argparse.Namespace], int]


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the whole audit, or finish a stopped one, and carry over the sign-offs that still hold."""
    pack, staging = _load_rules_and_staging(spark, args)
    signed = SignedReport(spark, args.output)
    signed.merge(
        run_audit(
            pack.logging_everything() if args.all_checks else pack, staging, args.output
        )
    )
    return review(spark, args)


def review(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print a finished audit's whole report, with its guidance, sign-offs and notes."""
    items = SignedReport(spark, args.output).for_review()
    if args.export:
        export_report(items, args.output)
    for item in items.orderBy(*REPORT_KEY).collect():
        signed = f", signed by {item.reviewer_initials}" if item.reviewed else ""
        print(
            f"{item.area} / {item.checklist}: {item.failed_count} failed on {item.reviewed_at:%F %R} UTC{signed}"
        )
        for label, column in REVIEW_DETAIL_COLUMNS.items():
            if item[column]:
                print(
                    f"  {label:9}{textwrap.indent(item[column], ' ' * 11).removeprefix(' ' * 11)}"
                )
    return _verdict(items)


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the passed, waived and failed findings of some or all checklist items, without storing a log."""
    pack, staging = _load_rules_and_staging(spark, args)
    findings = pack.select(*args.checklists or pack.checklists).findings(staging)
    counts = materialize(count_waivers(findings), "counts")
    _show(counts.orderBy(*REPORT_KEY))
    return _verdict(counts)


def export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export rows of a stored log for review."""
    exported = export_log(
        AuditLog(spark, args.output).read(), args.output, args.statuses, args.format
    )
    _show(exported.groupBy("status").count())
    return OK


def summary(spark: SparkSession, args: argparse.Namespace) -> int:
    """Sum up a stored log without running any check again, and store the result beside it."""
    result = LOG_SUMMARIES[args.kind](AuditLog(spark, args.output).read())
    _show(write_table(result, join_path(args.output, f"log_{args.kind}")))
    return OK


def sign(spark: SparkSession, args: argparse.Namespace) -> int:
    """Sign off checklist items of an audit's report."""
    signed = SignedReport(spark, args.output).sign(
        args.initials, args.checklists, args.comment, args.areas
    )
    _show(signed.orderBy(*REPORT_KEY))
    return OK


def note(spark: SparkSession, args: argparse.Namespace) -> int:
    """Put an analyst's note on checklist items of an audit's report, without signing them off."""
    _show(
        SignedReport(spark, args.output)
        .note(args.text, args.checklists, args.areas)
        .orderBy(*REPORT_KEY)
    )
    return OK


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a read-only land job, and store its result if an output folder is given."""
    staging = _staging(
        spark, args, DOCUMENT_LAYOUT if args.job in DOCUMENT_REPORTS else LAND_LAYOUT
    )
    result = (REPORTS | DOCUMENT_REPORTS)[args.job](spark, staging)
    if args.output:
        location = join_path(args.output, args.job)
        staging.require_apart(location)
        result = write_table(result, location)
    _show(result)
    return OK


def repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a land job that writes repaired, proposed or promoted tables."""
    job, options = REPAIRS[args.job], {}
    if "configuration" in inspect.signature(job).parameters:
        if not args.client:
            raise RuleError(
                f"{args.job} needs the client's configuration; pass --client"
            )
        options["configuration"] = args.client
    _show(job(spark, _staging(spark, args), args.output, **options))
    return OK


def watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Follow a land table's files as they arrive."""
    landing = Landing(args.landing, args.files_per_batch)
    stream = WATCHES[args.job](_staging(spark, args), landing, args.output)
    if args.every:
        stream.start(processingTime=args.every).awaitTermination()
    else:
        stream.catch_up()
    _show(stream.read())
    return OK


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load CSV files as a land staging table, and quarantine the malformed records."""
    line_end = "\r\n" if args.crlf else "\n"
    records = load_flat_files(
        spark,
        args.files,
        args.table,
        args.output,
        args.columns,
        line_end,
        args.one_line,
    )
    _show(records.groupBy("loaded").count())
    return OK


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loadproof").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args)
    except LoadproofError as error:
        print(f"loadproof: {error}", file=sys.stderr)
    except Exception:
        # Left to Python, a crash would exit with the status that means 'failures found'.
        traceback.print_exc()
    return ERROR


def _staging(
    spark: SparkSession, args: argparse.Namespace, layout: Layout = LAND_LAYOUT
) -> Staging:
    options = {
        "sources": dict(args.table),
        "absent": args.without,
        "fold_text": not args.exact_text,
    }
    return Staging(spark, layout, args.input, **options)


def _load_rules_and_staging(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[RulePack, Staging]:
    if args.rules:
        layout, pack = read_rule_file(args.rules)
        validate_rules(spark, layout, pack)
    else:
        layout, pack = (
            (SEPARATE_LAYOUT, SEPARATE_TABLE_RULES)
            if args.separate_tables
            else (LAND_LAYOUT, LAND_RULES)
        )
    if args.waivers:
        pack = apply_waivers(pack, read_waivers(args.waivers))
    return pack, _staging(spark, args, layout)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=48)


def _verdict(items: DataFrame) -> int:
    return OK if items.where("failed_count > 0").isEmpty() else FAILURES_FOUND


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadproof", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    reads = argparse.ArgumentParser(add_help=False)
    reads.add_argument(
        "--input",
        required=True,
        help="the staging folder, with each table as <name>.parquet",
    )
    reads.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="a table kept elsewhere",
    )
    reads.add_argument(
        "--without",
        action="append",
        default=[],
        metavar="NAME",
        help="a table the load lacks",
    )
    reads.add_argument(
        "--exact-text", action="store_true", help="let case and trailing spaces count"
    )
    writes = argparse.ArgumentParser(add_help=False)
    writes.add_argument("--output", required=True, help="the folder of the results")
    ruled = argparse.ArgumentParser(add_help=False)
    either = ruled.add_mutually_exclusive_group()
    either.add_argument("--rules", help="a rule file to use instead of the land rules")
    either.add_argument(
        "--separate-tables",
        action="store_true",
        help="each of the 24 land inputs is a flat table",
    )
    ruled.add_argument(
        "--waivers", help="a client configuration that allows some failures"
    )
    exports = argparse.ArgumentParser(add_help=False)
    exports.add_argument(
        "--export", action="store_true", help="also write the report as one CSV file"
    )
    enters = argparse.ArgumentParser(add_help=False)
    enters.add_argument("checklists", nargs="+", help="the checklist items")
    enters.add_argument(
        "--areas", nargs="+", help="only the items' rows in these areas"
    )

    options = command(audit, reads, writes, ruled, exports)
    options.add_argument(
        "--all-checks", action="store_true", help="log the side checks too"
    )

    options = command(check, reads, ruled)
    options.add_argument(
        "checklists", nargs="*", help="the checklist items; all by default"
    )

    options = command(export, writes)
    options.add_argument(
        "--statuses", nargs="+", choices=STATUSES, default=OPEN_STATUSES
    )
    options.add_argument("--format", choices=["csv", "parquet"], default="csv")

    command(summary, writes).add_argument("kind", choices=LOG_SUMMARIES)
    command(review, writes, exports)
    command(note, writes, enters).add_argument("--text", required=True)

    options = command(sign, writes, enters)
    options.add_argument("--initials", required=True)
    options.add_argument("--comment")

    options = _add_job_arguments(command(report, reads), REPORTS | DOCUMENT_REPORTS)
    options.add_argument("--output", help="a folder to store the result in")

    options = _add_job_arguments(command(repair, reads, writes), REPAIRS)
    options.add_argument(
        "--client", help="a client configuration with the agreed defaults"
    )

    options = _add_job_arguments(command(watch, reads, writes), WATCHES)
    options.add_argument(
        "--landing", required=True, help="the folder in which the Parquet files arrive"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    options = command(load, writes)
    options.add_argument("table", choices=RECORD_TABLES)
    options.add_argument(
        "--files", required=True, help="the CSV file, or a folder of them"
    )
    options.add_argument(
        "--columns", nargs="+", help="the files' columns, if not all of the table's"
    )
    options.add_argument(
        "--crlf", action="store_true", help="records end as on Windows"
    )
    options.add_argument(
        "--one-line",
        action="store_true",
        help="no value spans lines, so large files can be split",
    )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser.add_argument("job", choices=jobs, metavar="job")
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser.epilog = "\n".join(["jobs:", *summaries])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser
