"""Command-line interface for the analysis jobs, table maintenance and predefined queries.

The cluster, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or Spark's defaults.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from candlewick.operators.prices import parse_prices
from candlewick.operators.returns import DEFAULT_TICKER_SUBSTRING
from candlewick.plans import ingest, maintenance
from candlewick.plans.market_run import JOBS, MarketRun
from candlewick.plans.regression_job import run_regression_job
from candlewick.plans.returns_job import run_returns_job
from candlewick.plans.volume_job import run_volume_job
from candlewick.queries.catalog import all_queries
from candlewick.sources import files
from candlewick.sources.companies import read_companies
from candlewick.sources.stored_table import StoredTable, by_date, by_ticker

_OPTIONS = {
    "prices": {
        "required": True,
        "help": "headered price CSV: a file, a folder or a glob",
    },
    "history": {
        "required": True,
        "help": "the return-history CSV that the returns job wrote",
    },
    "output": {
        "required": True,
        "help": "folder in which the job's outputs are replaced",
    },
    "companies": {"help": "Parquet table or .csv file with ticker and description"},
    "watchlist": {"nargs": "+", "help": "tickers for the yearly pivot (default: all)"},
    "ticker-text": {
        "default": DEFAULT_TICKER_SUBSTRING,
        "help": "report the lowest cumulative returns of tickers with this text (%(default)s)",
    },
    "multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "compress": {
        "action": "store_true",
        "help": "gzip the files of the return-history CSV",
    },
    "stop-after": {"choices": JOBS, "default": JOBS[-1], "help": "the last job to run"},
    "bars": {"required": True, "help": "a batch of landed price bars, as Parquet"},
    "corrections": {
        "required": True,
        "help": "a batch of landed corrections, as Parquet",
    },
    "table": {
        "required": True,
        "help": "folder of the stored table; the first batch creates it",
    },
    "days": {
        "type": int,
        "default": 1,
        "help": "days per partition of a new table (%(default)s)",
    },
    "buckets": {
        "type": int,
        "default": 1024,
        "help": "buckets of a new table (%(default)s)",
    },
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see below",
    },
    "data": {"required": True, "help": "folder of landed Parquet tables"},
}


def _run_returns(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the return reports, the market-day exports and the return history."""
    options = args.watchlist, args.ticker_text, args.multiline, args.compress
    run_returns_job(spark, args.prices, args.output, *options)


def _run_volume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the volume and trading-frequency reports."""
    companies_df = read_companies(spark, args.companies)
    run_volume_job(spark, args.history, companies_df, args.output, args.multiline)


def _run_regression(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the seven regressions, write their predictions and print their metrics."""
    metrics_df = run_regression_job(
        spark, args.history, args.prices, args.output, args.multiline
    )
    metrics_df.orderBy("model", "subset").show(truncate=False)


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the three jobs in sequence, or resume an incomplete run."""
    options = args.watchlist, args.ticker_text, args.multiline, args.compress
    pipeline = MarketRun(args.prices, args.output, args.companies, *options)
    pipeline.run(spark, args.stop_after)
    if args.stop_after == JOBS[-1]:
        pipeline.row_counts(spark).show(truncate=False)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the valid bars of a batch and quarantine the rest with a rejection reason."""
    ingest.validate_prices(spark.read.parquet(args.bars), args.output)


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of bars into the table of current bars."""
    table = StoredTable(spark, args.table, by_date(args.days))
    maintenance.upsert_bars(table, spark.read.parquet(args.bars))


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of replacements and deletions into the table of current bars."""
    table = StoredTable(spark, args.table, by_date(args.days))
    maintenance.apply_corrections(table, spark.read.parquet(args.corrections))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the stored return history with a batch of bars."""
    table = StoredTable(spark, args.table, by_ticker(args.buckets))
    maintenance.refresh_history(table, parse_prices(spark.read.parquet(args.bars)))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on the landed tables and write it to OUTPUT/NAME as Parquet."""
    files.write_parquet(
        all_queries()[args.name](spark, args.data), f"{args.output}/{args.name}"
    )


_COMMANDS = {
    "returns": (_run_returns, "prices output watchlist ticker-text multiline compress"),
    "volume": (_run_volume, "history companies output multiline"),
    "regression": (_run_regression, "history prices output multiline"),
    "all": (
        _run_all,
        "prices companies output watchlist ticker-text multiline compress stop-after",
    ),
    "validate": (_run_validate, "bars output"),
    "upsert": (_run_upsert, "bars table days"),
    "correct": (_run_correct, "corrections table days"),
    "refresh": (_run_refresh, "bars table buckets"),
    "query": (_run_query, "name data output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {fn.__doc__}" for name, fn in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    args.action(
        SparkSession.builder.appName(f"candlewick {args.command}").getOrCreate(), args
    )
