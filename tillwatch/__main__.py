"""Command-line entry point. Run ``python -m tillwatch`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tillwatch.operators.sampling import UndersamplingConfig
from tillwatch.plans.business import build_business_summary
from tillwatch.plans.first_look import profile_source
from tillwatch.plans.ingest import clean_exports, ingest_exports
from tillwatch.plans.phases import ALL_PHASES, PHASES, Workflow
from tillwatch.session import build_session

_MAX_DISPLAY_ROWS = 500


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Fraud analytics for mobile-money ledgers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    look_parser = subparsers.add_parser(
        "look", help="describe CSV exports or a table before loading anything"
    )
    look_parser.add_argument(
        "source", help="a Parquet table of transactions, or CSV exports"
    )
    look_parser.add_argument("--row-limit", type=int, help="read only the first rows")

    clean_parser = subparsers.add_parser(
        "clean", help="load CSV exports leniently, without copies and incomplete rows"
    )
    clean_parser.add_argument("source", help="a headed CSV file, or a folder of them")
    clean_parser.add_argument(
        "output", help="the folder for the transactions table and the cleaning reports"
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="load CSV exports into a typed table and quarantine bad lines"
    )
    ingest_parser.add_argument("source", help="a headed CSV file, or a folder of them")
    ingest_parser.add_argument(
        "output", help="the folder for the transactions and quarantine tables"
    )

    run_parser = subparsers.add_parser(
        "run", help="audit, monitor, build features and backtest the detectors"
    )
    run_parser.add_argument(
        "source", help="a Parquet table of transactions, or CSV exports"
    )
    run_parser.add_argument(
        "output", help="the folder under which each phase saves its artifacts"
    )
    run_parser.add_argument(
        "--phase", choices=(*PHASES, ALL_PHASES), default=ALL_PHASES
    )
    run_parser.add_argument(
        "--row-limit",
        type=int,
        help="use only the first rows; the audit still reads all",
    )
    run_parser.add_argument(
        "--max-sample-rows",
        type=int,
        default=UndersamplingConfig.max_rows,
        help="size limit of the classifiers' training sample; it must exceed the number of frauds",
    )
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the phases that a stopped run finished",
    )

    summary_parser = subparsers.add_parser(
        "summary", help="show the headline figures of a finished run"
    )
    summary_parser.add_argument("output", help="the output folder of that run")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = build_session()
    if args.command == "look":
        profile = profile_source(spark, args.source, args.row_limit)
        profile.columns.show(truncate=False)
        profile.figures.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif args.command == "clean":
        clean_exports(spark, args.source, args.output)
    elif args.command == "ingest":
        ingest_exports(spark, args.source, args.output)
    elif args.command == "run":
        sampling = UndersamplingConfig(max_rows=args.max_sample_rows)
        workflow = Workflow(spark, args.source, args.output, args.row_limit, sampling)
        workflow.run(args.phase, args.resume).show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        build_business_summary(spark, args.output).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


if __name__ == "__main__":
    main()
