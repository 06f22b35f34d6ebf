"""Run the library's jobs from the command line."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillroll import queries, schemas
from tillroll.functions.text import REMARK_KEYWORDS
from tillroll.plans import inspection
from tillroll.plans.deliveries import ingest_delivery
from tillroll.plans.erasure import erase_lapsed
from tillroll.plans.exports import ExportLoader, read_export_files
from tillroll.plans.feed_gate import feed_tests, run_quality_gate
from tillroll.plans.history import run_setup
from tillroll.plans.incremental import IncrementalCleaning
from tillroll.plans.models import TAGS, DataTestError, build_models, check_models
from tillroll.plans.refresh import STAGES, RefreshPipeline
from tillroll.plans.restatement import MonthlyMart, RevisedLedger
from tillroll.plans.upserts import CustomerTotals, DailyMart, FeedUpserts
from tillroll.session import build_session
from tillroll.sources.scratch import discarding_steps, materialize
from tillroll.sources.tables import Source
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import landing, matching, sessions, totals

UPSERTED_MARTS = {"daily-sales": DailyMart, "customer-totals": CustomerTotals}
STREAM_JOBS = {
    "typed-ingest": landing.TypedIngest,
    "landing": landing.LineLanding,
    "history-fill": landing.HistoryFill,
    "invoice-totals": totals.InvoiceTotals,
    "daily-sales": totals.DailySales,
    "customer-rfm": totals.CustomerRfm,
    "trending-products": totals.TrendingProducts,
    "order-sessions": sessions.OrderSessions,
    "return-matching": matching.ReturnMatching,
}


def discover_queries() -> dict[str, Callable]:
    """The public functions of the modules in ``tillroll.queries``, by name."""
    modules = [
        import_module(f"{queries.__name__}.{found.name}")
        for found in pkgutil.iter_modules(queries.__path__)
        if not found.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _raw_source(args: argparse.Namespace) -> Source:
    return Source(args.source, args.format, dict(args.option))


def _cleaning_options(args: argparse.Namespace) -> dict:
    return {"keywords": args.keywords, "quarantine_path": args.strict}


def _parse_query_parameters(function: Callable, texts: dict[str, str]) -> dict:
    """The given parameters of a query, each read as the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
        if parameter.default is not parameter.empty
    }
    if texts.keys() - defaults.keys():
        raise SystemExit(
            f"{function.__name__} takes {', '.join(defaults) or 'no parameters'}"
        )
    readers = {date: date.fromisoformat, tuple: lambda text: tuple(text.split(","))}
    kinds = {name: type(defaults[name]) for name in texts}
    return {name: readers.get(kind, kind)(texts[name]) for name, kind in kinds.items()}


def setup(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean the raw history and segment its customers."""
    report = run_setup(
        spark, _raw_source(args), args.cleaned, args.rfm, **_cleaning_options(args)
    )
    return asdict(report)


def load(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Replace warehouse tables by the content of Parquet folders."""
    return Warehouse(spark, args.database, args.location).load(args.table)


def models(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the warehouse models and run their data tests."""
    warehouse = Warehouse(spark, args.database, args.location)
    built = build_models(warehouse, args.tags)
    return {"built": built, "tests_passed": check_models(warehouse, built).count()}


def reconcile(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Check that the units and revenue of each mart add up to those of the cleaned table."""
    report = inspection.reconcile(Warehouse(spark, args.database, args.location))
    agreement = {row.model: row.agrees for row in report.collect()}
    if stale := sorted(model for model, agrees in agreement.items() if not agrees):
        raise DataTestError([f"reconciliation {model}" for model in stale], report)
    return agreement


def refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run or resume setup, load, models and tests."""
    job = RefreshPipeline(
        spark, _raw_source(args), args.folder, args.database, **_cleaning_options(args)
    )
    return {"stages_run": job.run(args.run_id, args.through)}


def increment(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean and append the raw lines that are newer than the stored mark."""
    raw = _raw_source(args).read(spark, schemas.RAW_LINES_SCHEMA, keep_times=True)
    job = IncrementalCleaning(spark, args.folder)
    if args.undated:
        job.set_aside_undated(raw)
    return {"appended": job.run(raw, args.run_no, args.limit), "mark": job.mark}


def _read_export_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.text:
        return materialize(read_export_files(spark, args.records))
    return Source(args.records).read(spark, schemas.EXPORT_RECORDS_SCHEMA)


def deliver(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean new export files into the warehouse, then rescore customers and refresh the models."""
    warehouse = Warehouse(spark, args.database, args.location)
    return {
        "refreshed": ingest_delivery(
            _read_export_records(spark, args), warehouse, args.folder
        )
    }


def erase(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Turn the customers without a line since the cutoff into guests, in the whole warehouse."""
    return asdict(
        erase_lapsed(Warehouse(spark, args.database, args.location), args.cutoff)
    )


def exports(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load the export files that have not been loaded yet."""
    records = _read_export_records(spark, args)
    counts = (
        ExportLoader(spark, args.folder)
        .load(records)
        .groupBy()
        .sum("accepted", "rejected")
    )
    return counts.toDF("accepted", "rejected").fillna(0).first().asDict()


def restate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Apply invoice revisions to the stored lines and their monthly mart."""
    ledger = RevisedLedger(spark, args.folder)
    ledger.book(Source(args.ledger).read(spark, schemas.LEDGER_LINES_SCHEMA))
    mart = MonthlyMart(ledger, f"{args.folder}/monthly")
    mart.catch_up()
    months = ledger.merge(
        Source(args.revisions).read(spark, schemas.INVOICE_REVISIONS_SCHEMA)
    )
    mart.catch_up()
    return {"months_rewritten": months}


def gate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Test a batch of feed messages before it is loaded, and store the rows that fail."""
    tests = feed_tests(Source(args.ledger).read(spark, schemas.LEDGER_LINES_SCHEMA))
    report = run_quality_gate(
        Source(args.batch).read(spark, schemas.FEED_LINES_SCHEMA), tests, args.failures
    )
    failed = (
        report.filter("NOT passed").select("test", "column_name").distinct().collect()
    )
    if failed:
        raise DataTestError(sorted(map(" ".join, failed)), report)
    return {"tests_passed": len(tests)}


def upsert(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Apply a batch of feed messages to a stored mart."""
    job = FeedUpserts(spark, args.folder, UPSERTED_MARTS[args.mart](spark, args.folder))
    job.book(Source(args.ledger).read(spark, schemas.LEDGER_LINES_SCHEMA))
    return {
        "changed": job.apply(Source(args.batch).read(spark, schemas.FEED_LINES_SCHEMA))
    }


def stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a streaming job on the Parquet files that land in a folder."""
    job = STREAM_JOBS[args.job](spark, args.folder)
    job.is_flooded = args.flooded
    if hasattr(job, "book"):
        if not args.ledger:
            raise SystemExit(f"{args.job} starts from the booked lines: give --ledger")
        job.book(Source(args.ledger).read(spark, schemas.LEDGER_LINES_SCHEMA))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(args.inbox, args.files_per_batch, **trigger).awaitTermination()
    report = {"folder": args.folder}
    if isinstance(job, landing.LineLanding):
        report["discarded_copies"] = job.discarded_copies(args.inbox)
    return report


def query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a ready-made query and write its rows to a new Parquet folder."""
    function = discover_queries()[args.name]
    parameters = _parse_query_parameters(function, dict(args.set))
    function(spark, args.data_dir, **parameters).write.parquet(args.output)
    return {"output": args.output, "rows": spark.read.parquet(args.output).count()}


def _add_key_value_option(
    options: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    options.add_argument(
        flag,
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help=meaning,
    )


def _add_cleaning_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--keywords",
        nargs="+",
        default=REMARK_KEYWORDS,
        help="text that marks a staff remark",
    )
    options.add_argument(
        "--strict",
        metavar="QUARANTINE",
        help="multiply no lines, and keep dropped ones there",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str, **choices) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name, allowed in choices.items():
            options.add_argument(
                name, choices=sorted(allowed), metavar=name, help="%(choices)s"
            )
        for name in positionals:
            options.add_argument(name)
        if "source" in positionals:
            options.add_argument(
                "--format", default="parquet", help="a Spark format, or 'table'"
            )
            _add_key_value_option(options, "--option", "an option for Spark's reader")
        return options

    _add_cleaning_options(command(setup, "source", "cleaned", "rfm"))
    command(load, "database", "location").add_argument(
        "--table", nargs=2, action="append", required=True, metavar=("FOLDER", "NAME")
    )
    command(models, "database", "location").add_argument(
        "--tags", nargs="+", choices=sorted(TAGS), default=sorted(TAGS)
    )
    command(reconcile, "database", "location")
    options = command(refresh, "source", "folder", "database", "run_id")
    options.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage"
    )
    _add_cleaning_options(options)
    options = command(increment, "source", "folder")
    options.add_argument("run_no", type=int)
    options.add_argument(
        "--limit", help="the latest date to take, as 'yyyy-MM-dd HH:mm:ss'"
    )
    options.add_argument(
        "--undated",
        action="store_true",
        help="also set aside undated rows; reads the whole source",
    )
    for run, warehouse in ((exports, ()), (deliver, ("database", "location"))):
        command(run, "records", "folder", *warehouse).add_argument(
            "--text",
            action="store_true",
            help="read CSV files, not a table of their records",
        )
    command(erase, "database", "location", "cutoff")
    command(restate, "ledger", "revisions", "folder")
    command(gate, "ledger", "batch", "failures")
    command(upsert, "ledger", "batch", "folder", mart=UPSERTED_MARTS)
    options = command(stream, "inbox", "folder", job=STREAM_JOBS)
    options.add_argument(
        "--ledger", help="the booked lines, for jobs that start from them"
    )
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--flooded",
        action="store_true",
        help="fold the copies of messages that are sent in a loop",
    )
    options = command(query, "data_dir", "output", name=discover_queries())
    _add_key_value_option(
        options, "--set", "a parameter of the query, such as its cutoff"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its report as JSON. The exit status is 1 if a data test failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(f"tillroll {args.run.__name__}")
    try:
        with discarding_steps(spark):
            report = args.run(spark, args)
    except DataTestError as error:
        print(json.dumps({"error": str(error)}))
        return 1
    print(json.dumps(report))
    return 0
