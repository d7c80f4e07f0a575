"""Command-line jobs.

    spark-submit marketstats/cli.py report --prices PATH --out DIR [--k 20]
    spark-submit marketstats/cli.py model  --returns DIR --out DIR
    spark-submit marketstats/cli.py ingest --prices PATH --out DIR
    spark-submit marketstats/cli.py tape   --trades PATH --out DIR

``report`` writes the market report (returns table as CSV, daily series as Parquet and CSV,
profile and both rankings); ``model`` fits the opening-price model on a stored returns
table; ``ingest`` validates the feed into the curated bar table and its quarantine; ``tape``
writes the clean trade table. Paths may be any Hadoop-compatible URI; the session is the one
spark-submit configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketstats")
    jobs = parser.add_subparsers(dest="job", required=True)
    report = jobs.add_parser("report", help="market report over a price feed")
    report.add_argument("--prices", required=True, help="Parquet feed (file or folder)")
    report.add_argument("--out", required=True)
    report.add_argument("--k", type=int, default=20)
    model = jobs.add_parser("model", help="opening-price model on a stored returns table")
    model.add_argument("--returns", required=True, help="folder of the returns CSV")
    model.add_argument("--out", required=True)
    ingest = jobs.add_parser("ingest", help="validate the feed into the curated bar table")
    ingest.add_argument("--prices", required=True)
    ingest.add_argument("--out", required=True)
    tape = jobs.add_parser("tape", help="clean the trade tape into one row per live trade")
    tape.add_argument("--trades", required=True)
    tape.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"marketstats-{args.job}").getOrCreate()
    from marketstats.sources.schemas import PRICE_SCHEMA, RETURNS_SCHEMA, TRADE_SCHEMA
    from marketstats.sources.tables import read_csv_by_name, read_required

    if args.job == "report":
        from marketstats.plans.market_report import run_market_report

        prices = read_required(spark, args.prices, PRICE_SCHEMA)
        report = run_market_report(spark, prices, args.out, args.k)
        report.most_traded.show(args.k, truncate=False)
        report.most_volatile.show(args.k, truncate=False)
    elif args.job == "model":
        from marketstats.plans.open_price_model import run_open_price_model

        # The feed may have had more columns, and texts may hold line breaks.
        returns = read_csv_by_name(spark, args.returns, RETURNS_SCHEMA, multi_line=True)
        result = run_open_price_model(spark, returns, args.out)
        result.coefficients.show(truncate=False)
        result.training_metrics.show(truncate=False)
    elif args.job == "ingest":
        from marketstats.plans.ingest import ingest_feed

        ingest_feed(spark, read_required(spark, args.prices, PRICE_SCHEMA), args.out)
    elif args.job == "tape":
        from marketstats.plans.tape import ingest_tape

        ingest_tape(spark, read_required(spark, args.trades, TRADE_SCHEMA), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
