"""Close the books of a marketplace shop, reconcile them with the warehouse, and ask questions of them."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.periods import DateRange
from tillbook.plans import close, delivery, gate, landing, reconciliation, sync
from tillbook.plans.archive import read_overview
from tillbook.plans.books import Books
from tillbook.queries.index import get_named_queries
from tillbook.schemas import INPUT_TABLES
from tillbook.session import build_session
from tillbook.sinks.store import Store
from tillbook.sources import exports, hand_kept
from tillbook.sources.feeds import Feeds

_OPTIONS = {
    "input": "folder of landed tables, each named <table>.parquet",
    "landed": "output folder of the land command, to take the portal's feeds from",
    "downloads": "folder of downloaded xlsx and zip files, each named after its feed",
    "rules": "JSON file of listing rules, keyed by listing id",
    "prices": "the price workbook",
    "fake-orders": "JSON file with the array of fake order ids",
    "manifest": "the shipping manifest: xlsx files, or a Parquet table",
    "detail": "a delivered detail workbook; those in which it continues are read too",
    "export": "Parquet table of the raw order export, to tell orders that were set aside from unknown ones",
    "synced": "output folder of the sync command, to take the portal's feeds from",
    "download-date": "the day of the synced download to close, as yyyy-MM-dd",
    "zone": "the shop's time zone, such as +08:00 or Asia/Shanghai; UTC by default",
    "start": "first day, as yyyy-MM-dd",
    "end": "last day, as yyyy-MM-dd",
    "archive": "folder of the archive",
    "findings": "folder for the violations of every check; nothing is archived if there are any",
    "output": "folder to publish tables to",
    "deliver-to": "folder for the bookkeeper's workbooks and total lines",
    "save-as": "new Parquet folder for the result",
}

# Maps the option for each seller-maintained file to its table name and reader.
_MANUAL_SOURCES = {
    "rules": ("listing_rules", hand_kept.read_listing_rules),
    "prices": ("price_rows", hand_kept.read_price_workbook),
    "fake_orders": ("fake_orders", hand_kept.read_fake_orders),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and show the first rows of its result. Return 1 if the inputs fail strict validation."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _list_queries:
        _list_queries()
        return 0
    start, end = vars(options).get("start"), vars(options).get("end")
    try:
        options.span = DateRange.of(start, end) if start or end else None
    except ValueError as error:
        parser.error(f"--start and --end must be two dates in order: {error}")
    try:
        result_df = options.run(spark or build_session(options.master), options)
    except gate.ValidationFailed as validation_error:
        print(
            f"{validation_error}; see {options.findings or options.synced}",
            file=sys.stderr,
        )
        return 1
    if result_df is not None:
        result_df.show(options.rows, truncate=False)
    return 0


def _run_close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Close a date range from landed tables."""
    findings_store = options.findings and Store(spark, options.findings)
    if findings_store and options.landed:
        gate.require_complete(
            Store(spark, options.landed), findings_store, options.empty
        )
    feeds = _load_feeds(spark, options).without(
        *(table for table in options.empty if table in INPUT_TABLES)
    )
    close.close_feeds(
        feeds,
        options.span,
        Store(spark, options.archive),
        findings_store,
        zone=options.zone,
    )
    return _run_deliver(spark, options)


def _run_close_downloads(spark: SparkSession, options: Namespace) -> DataFrame:
    """Close a date range straight from downloaded files and the seller's own lists."""
    findings_store = options.findings and Store(spark, options.findings)
    downloads = exports.read_downloads(spark, options.downloads)
    feeds = _load_feeds(spark, options)
    start = options.start
    end = options.end
    close.close_downloads(
        downloads,
        feeds,
        start,
        end,
        options.archive,
        findings_store,
        options.empty,
        options.zone,
    )
    return _run_deliver(spark, options)


def _run_close_synced(spark: SparkSession, options: Namespace) -> DataFrame:
    """Close a date range from one day's synced download, if all its feeds are there."""
    findings_store = options.findings and Store(spark, options.findings)
    synced_tables = sync.read_complete_tables(
        Store(spark, options.synced), options.download_date
    )
    feeds = _load_feeds(spark, options).replacing(**synced_tables)
    close.close_feeds(
        feeds,
        options.span,
        Store(spark, options.archive),
        findings_store,
        zone=options.zone,
    )
    return _run_deliver(spark, options)


def _run_deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the workbooks and total lines of a range that has been closed."""
    archive = Store(spark, options.archive)
    if options.deliver_to:
        delivery.deliver_archive(archive, options.span, options.deliver_to)
    return read_overview(archive).orderBy("period")


def _run_land(spark: SparkSession, options: Namespace) -> DataFrame:
    """Land downloaded files as typed tables. An unchanged file is skipped, and a changed one replaces its rows."""
    store = Store(spark, options.output)
    ingest_log_df = landing.land_exports(
        exports.read_downloads(spark, options.downloads), store
    )
    files_df = ingest_log_df.unionByName(
        store.read(landing.UNKNOWN_FILES), allowMissingColumns=True
    )
    return files_df.groupBy("feed", "status").count().orderBy("feed", "status")


def _run_sync(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the latest file of each feed in each day's download folder."""
    store = Store(spark, options.output)
    sync.sync_folders(options.folders, store)
    return sync.read_sync_status(store).orderBy("download_date", "feed")


def _run_quality_gate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run every check over the whole tables, and publish the detail only if all pass."""
    findings_store = Store(spark, options.findings)
    gate.publish_if_valid(
        Books.open(spark, options.input), findings_store, Store(spark, options.archive)
    )
    return findings_store.read(gate.VALIDATION_RESULTS)


def _run_reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile an archive with the warehouse manifest."""
    archive = Store(spark, options.archive)
    output = Store(spark, options.output)
    export_df = _read_order_ids(spark, options.export) if options.export else None
    reconciliation.reconcile_shipping(
        archive,
        _read_order_ids(spark, options.manifest),
        output,
        options.span,
        export_df,
    )
    if options.deliver_to:
        delivery.deliver_reconciliation(
            output, options.deliver_to, options.span.label if options.span else "all"
        )
    return output.read(reconciliation.SHIPPED_PAYABLES).orderBy("fac_name")


def _run_reconcile_detail(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile a delivered detail workbook with the warehouse manifest, and show the orders that it lacks."""
    result_df = delivery.reconcile_delivered(
        options.detail, _read_order_ids(spark, options.manifest), options.output
    )
    return result_df.filter("NOT found").select("trade_id")


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query."""
    query = get_named_queries()[options.name]
    query_kwargs = {
        name: value for name in ("span", "output") if (value := getattr(options, name))
    }
    if unsupported_args := set(query_kwargs) - set(inspect.signature(query).parameters):
        sys.exit(f"{options.name} takes no {' or '.join(sorted(unsupported_args))}")
    result_df = query(spark, options.input, **query_kwargs)
    if not options.save_as:
        return result_df
    result_df.write.parquet(options.save_as)
    return spark.read.parquet(options.save_as)


def _list_queries() -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders of an output that later releases have replaced, and that may be expired."""
    print(*Store(spark, options.output).superseded(), sep="\n")


def _run_retire(spark: SparkSession, options: Namespace) -> None:
    """Stop keeping a closed range's own detail, so that it is superseded once later closes have replaced its days."""
    Store(spark, options.archive).retire(options.span.label)


def _read_order_ids(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".xlsx"):
        return exports.read_manifest_workbooks(spark, path)
    return spark.read.schema("trade_id string").parquet(path)


def _load_feeds(spark: SparkSession, options: Namespace) -> Feeds:
    """Load tables from the input folder, applying any source overrides from the CLI options."""
    args = vars(options)
    tables = (
        landing.read_landed_tables(Store(spark, args["landed"]))
        if args.get("landed")
        else {}
    )
    tables |= {
        table: reader(spark, args[option])
        for option, (table, reader) in _MANUAL_SOURCES.items()
        if args.get(option)
    }
    return Feeds(spark, args.get("input"), **tables)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: str = "", optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, zone="UTC")
        for option in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{option}",
                required=option in required.split(),
                help=_OPTIONS[option],
            )
        return subparser

    manual_opts = "rules prices fake-orders"
    close_opts = "findings deliver-to zone"
    empty_choices = sorted({*INPUT_TABLES, *landing.CLOSE_FEEDS})
    for subparser in (
        add_command(
            "close",
            _run_close,
            "start end archive",
            f"input landed {manual_opts} {close_opts}",
        ),
        add_command(
            "close-downloads",
            _run_close_downloads,
            f"downloads {manual_opts} start end archive",
            close_opts,
        ),
    ):
        subparser.add_argument(
            "--empty",
            nargs="+",
            default=[],
            choices=empty_choices,
            metavar="NAME",
            help="tables or feeds without rows",
        )
    add_command("sync", _run_sync, "output").add_argument(
        "folders", nargs="+", help="download folders, each named yyyy-MM-dd"
    )
    add_command(
        "close-synced",
        _run_close_synced,
        f"synced download-date {manual_opts} start end archive",
        close_opts,
    )
    add_command("deliver", _run_deliver, "archive start end deliver-to")
    add_command("land", _run_land, "downloads output")
    add_command("gate", _run_quality_gate, "input findings archive")
    add_command(
        "reconcile",
        _run_reconcile,
        "archive manifest output",
        "start end export deliver-to",
    )
    add_command("reconcile-detail", _run_reconcile_detail, "detail manifest output")
    add_command("query", _run_query, "input", "start end output save-as").add_argument(
        "name",
        choices=list(get_named_queries()),
        metavar="name",
        help="as listed by the queries command",
    )
    add_command("queries", _list_queries)
    add_command("retire", _run_retire, "archive start end")
    add_command("superseded", _list_superseded, "output")
    return parser
