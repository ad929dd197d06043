"""The command line: ``python -m orderlake <command>``, or the same under ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.periods import timestamp_literal, utc_now
from orderlake.operators.tuning import tune_for_small_files
from orderlake.plans.export import export_reports
from orderlake.plans.journal import LOADED, load_with_journal
from orderlake.plans.load import load_new_files
from orderlake.plans.options import LoadOptions
from orderlake.plans.stages import run_stages
from orderlake.plans.startup import start_up
from orderlake.quality.ledger import pending_files
from orderlake.reports.bundle import report_bundle
from orderlake.reports.commentary import sales_commentary
from orderlake.reports.rankings import TOP_K
from orderlake.session import build_session
from orderlake.sources.landing import Landing, LandingFolder, read_lines
from orderlake.sources.uploads import DailyLanding
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.files import load_arriving_files
from orderlake.streaming.runner import StreamRun

# The exit status of a load that went through but had to leave some files pending.
FILES_FAILED = 3


def init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the order table and the ledger if they are absent."""
    warehouse.create()


def upload(warehouse: Warehouse, args: Namespace) -> None:
    """Land a file as today's upload, in place of any earlier one of today."""
    spark, now = warehouse.spark, utc_now()
    upload_id = F.lit(int(f"{now:%y%m%d%H%M%S%f}")).alias("upload_id")
    request = spark.range(1).select(
        upload_id, timestamp_literal(now).alias("uploaded_at")
    )
    lines = read_lines(spark, [args.file]).select(upload_id, "line_no", "line")
    if lines.isEmpty():
        raise SystemExit(
            f"{args.file} is empty or cannot be read. Nothing was replaced."
        )
    _get_uploads_landing(warehouse).land(request, lines)


def pending(warehouse: Warehouse, args: Namespace) -> None:
    """List the files that are not loaded yet, with the stage at which each goes on."""
    files = pending_files(
        _resolve_landing(warehouse, args).files, warehouse.ledger.read()
    )
    for row in files.orderBy("file_name").toLocalIterator():
        print(f"{row.next_stage:8}{row.file_name}")


def load(warehouse: Warehouse, args: Namespace) -> int:
    """Load all pending files into the order table."""
    landing = _resolve_landing(warehouse, args)
    if args.staged:
        run = run_stages(landing, warehouse, _build_load_options(args))
        return _summarize_load(run.files_loaded, run.files_failed, {})
    if args.journal:
        entries = load_with_journal(landing, warehouse, _build_load_options(args))
        is_loaded = F.col("outcome") == LOADED
        return _summarize_load(
            *entries.agg(F.count_if(is_loaded), F.count_if(~is_loaded)).first(), {}
        )
    report = load_new_files(landing, warehouse, _build_load_options(args))
    return _summarize_load(report.files_loaded, report.files_failed, report.line_counts)


def start(warehouse: Warehouse, args: Namespace) -> int:
    """Create the table if need be, load all pending files, and print the five reports."""
    loaded, reports = start_up(
        _resolve_landing(warehouse, args), warehouse, _build_load_options(args)
    )
    _print_reports(reports)
    return _summarize_load(loaded.files_loaded, loaded.files_failed, loaded.line_counts)


def watch(warehouse: Warehouse, args: Namespace) -> int:
    """Load files as they land in a folder, with Structured Streaming."""
    folder = LandingFolder(warehouse.spark, args.landing)
    run = StreamRun(f"{warehouse.path}/watch", args.every)
    with tune_for_small_files(warehouse.spark):
        stream = load_arriving_files(
            folder.watch(), folder, warehouse, run, _build_load_options(args)
        )
        stream.awaitTermination()
    left = warehouse.pending(folder.files).count()
    print(f"files left pending: {left}")
    return FILES_FAILED if left else 0


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Print the five reports, or publish them as JSON."""
    reports = report_bundle(_read_orders(warehouse), args.top)
    if args.json:
        export_reports(reports, args.json)
    else:
        _print_reports(reports)


def insights(warehouse: Warehouse, args: Namespace) -> None:
    """Print takeaways on the five reports, as Markdown."""
    as_of = args.as_of or utc_now().date()
    takeaways = sales_commentary(_read_orders(warehouse), as_of).collect()
    for heading, rows in groupby(takeaways, lambda row: row.heading):
        print(f"**{heading}**", *(f"- {row.takeaway}" for row in rows), "", sep="\n")


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Fold all changes into new snapshots, and list the folders that are no longer needed."""
    for table in (warehouse.orders, warehouse.ledger):
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    return args.run(Warehouse(build_session(), args.warehouse), args) or 0


def _build_parser() -> ArgumentParser:
    source = ArgumentParser(add_help=False)
    source.add_argument(
        "--landing", help="a folder of CSV files; by default the uploads"
    )

    rules = ArgumentParser(add_help=False)
    rules.add_argument(
        "--run-time", type=datetime.fromisoformat, help="replaces unreadable dates"
    )
    rules.add_argument(
        "--keep-padding", action="store_true", help="leave separators at line ends"
    )
    rules.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quotes"
    )
    rules.add_argument(
        "--free-form-dates", action="store_true", help="read dates in any style"
    )

    parser = ArgumentParser("orderlake", description="Load and report on order files.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: ArgumentParser) -> ArgumentParser:
        texts = {"help": run.__doc__, "description": run.__doc__}
        own = commands.add_parser(run.__name__, parents=shared, **texts)
        own.add_argument(
            "warehouse", help="the folder of the order table and the ledger"
        )
        own.set_defaults(run=run)
        return own

    command(init)
    command(upload).add_argument("file", help="the file to land")
    command(pending, source)
    loading = command(load, source, rules).add_mutually_exclusive_group()
    loading.add_argument(
        "--staged", action="store_true", help="keep each stage's output"
    )
    loading.add_argument(
        "--journal", action="store_true", help="keep counts and an audit trail"
    )
    command(start, source, rules)
    watching = command(watch, rules)
    watching.add_argument("--landing", required=True, help="a folder of CSV files")
    watching.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    reporting = command(report)
    reporting.add_argument(
        "--top", type=int, default=TOP_K, help="the length of the rankings"
    )
    reporting.add_argument(
        "--json", metavar="FOLDER", help="where to publish the reports"
    )
    command(insights).add_argument(
        "--as-of", type=date.fromisoformat, help="by default today"
    )
    command(compact)
    return parser


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        args.run_time, not args.keep_padding, args.multiline, args.free_form_dates
    )


def _get_uploads_landing(warehouse: Warehouse) -> DailyLanding:
    return DailyLanding(warehouse.spark, f"{warehouse.path}/uploads")


def _resolve_landing(warehouse: Warehouse, args: Namespace) -> Landing:
    return (
        LandingFolder(warehouse.spark, args.landing)
        if args.landing
        else _get_uploads_landing(warehouse)
    )


def _read_orders(warehouse: Warehouse) -> DataFrame:
    if not warehouse.orders.exists():
        raise SystemExit(
            f"There is no order table in {warehouse.path}. Run init or load first."
        )
    return warehouse.orders.read()


def _summarize_load(loaded: int, failed: int, line_counts: dict[str, int]) -> int:
    counts = {"files_loaded": loaded, "files_failed": failed, **line_counts}
    print(
        ", ".join(
            f"{name.replace('_', ' ')}: {count}" for name, count in counts.items()
        )
    )
    return FILES_FAILED if failed else 0


def _print_reports(bundle: DataFrame) -> None:
    for title, rows in groupby(bundle.collect(), lambda row: row.report):
        print(f"{title}:")
        for row in rows:
            value = "" if row.value is None else f"{row.value:,.2f}"
            print(f"  {row.item or '(none)':24}{value:>20}")
        print()
