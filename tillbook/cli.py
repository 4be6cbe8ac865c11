"""The command line for the batch jobs, the period report and ad hoc SQL."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillbook.model import RAW_SCHEMAS
from tillbook.operators.cleaning import clean_tables
from tillbook.operators.defects import inject_defects
from tillbook.operators.quality import FLAG_ONLY, STRICT, Action
from tillbook.plans import batch, exports, imports, reporting
from tillbook.plans.quarantine import quarantine_tables
from tillbook.queries.order_updates import daily_close_job
from tillbook.session import build_session
from tillbook.sources.csv_files import read_extracts, write_csv_table, write_extracts
from tillbook.sources.files import check_distinct_paths
from tillbook.sources.parquet import query_tables

POLICIES = {
    "flag": FLAG_ONLY,
    "strict": STRICT,
    "cap": {**STRICT, "invalid_discount": Action.CAP},
}


def _import(spark: SparkSession, args: Namespace) -> None:
    """Turn the raw CSV extracts into typed tables, accounting for every record and value that cannot be loaded."""
    imports.import_extracts(spark, args.raw, args.out).groupBy(
        "table_name", "outcome"
    ).count().show()


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Repair the raw CSV extracts and write the issue report."""
    batch.clean_extracts(
        spark, args.raw, args.cleaned, args.as_of, POLICIES[args.policy], args.gzip
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the stored tables from cleaned CSV extracts."""
    batch.load_tables(spark, args.cleaned, args.tables)


def _export(spark: SparkSession, args: Namespace) -> int:
    """Export the standard analyses of the stored tables as CSV."""
    analyses = exports.select_analyses(args.only) if args.only else exports.ANALYSES
    outcomes = exports.export_analyses(
        spark, args.tables, args.out, args.as_of, analyses
    ).collect()
    for outcome in outcomes:
        print(f"{outcome.name}: {outcome.error or f'{outcome.row_count} rows'}")
    return int(any(outcome.error for outcome in outcomes))


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Clean, load and export, resuming after the last finished stage."""
    stages = batch.run_batch(
        spark,
        args.raw,
        args.out,
        args.as_of,
        POLICIES[args.policy],
        compressed=args.gzip,
    )
    print(f"Stages run: {', '.join(stages) or 'none, all were finished'}")


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the raw CSV extracts into kept and quarantined rows, with reasons."""
    check_distinct_paths(spark, args.raw, args.out)
    shop = clean_tables(
        imports.accepted_rows(
            imports.audit_extracts(spark, args.raw, RAW_SCHEMAS, args.out)
        )
    )
    quarantine_tables(shop, args.out, args.as_of, POLICIES[args.policy])


def _dirty(spark: SparkSession, args: Namespace) -> None:
    """Copy CSV extracts with the known defects put in, to rehearse a run."""
    check_distinct_paths(spark, args.raw, args.out)
    write_extracts(
        inject_defects(read_extracts(spark, args.raw, RAW_SCHEMAS)),
        args.out,
        compressed=False,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the business report for a range of days, compared with the range before."""
    report = reporting.run_report_request(
        spark, args.tables, args.type, args.start, args.end, not args.without_end_day
    )
    print(reporting.format_report(report.first()))


def _close(spark: SparkSession, args: Namespace) -> None:
    """Close the daily sales reports up to a day, keeping every earlier version."""
    daily_close_job(spark, args.delivery, args.out, date.fromisoformat(args.last_day))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL question about the stored tables."""
    answer = query_tables(spark, args.tables, args.statement, dict(args.bind))
    if args.csv:
        write_csv_table(answer, args.csv)
    else:
        answer.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positional: str, as_of: bool = False, policy: str = ""
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in positional:
            options.add_argument(name)
        if as_of:
            options.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                required=True,
                help="the time of the extract",
            )
        if policy:
            options.add_argument(
                "--policy",
                choices=POLICIES,
                default=policy,
                help="default: %(default)s",
            )
        return options

    command(_import, "raw", "out")
    clean = command(_clean, "raw", "cleaned", as_of=True, policy="flag")
    command(_load, "cleaned", "tables")
    command(_export, "tables", "out", as_of=True).add_argument(
        "--only", nargs="+", metavar="ANALYSIS"
    )
    whole_batch = command(_batch, "raw", "out", as_of=True, policy="flag")
    for options in (clean, whole_batch):
        options.add_argument(
            "--gzip", action="store_true", help="compress the cleaned extracts"
        )
    command(_quarantine, "raw", "out", as_of=True, policy="strict")
    command(_dirty, "raw", "out")
    command(_report, "tables", "type", "start", "end").add_argument(
        "--without-end-day", action="store_true"
    )
    command(_close, "delivery", "out", "last_day")
    sql = command(_sql, "tables", "statement")
    sql.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a :NAME marker",
    )
    sql.add_argument(
        "--csv",
        metavar="FOLDER",
        help="write the whole answer here instead of showing its first rows",
    )
    sql.add_argument("--show", type=int, default=50, metavar="ROWS")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 2
