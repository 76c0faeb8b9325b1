"""Streaming tables match their reference SQL regardless of arrival order, batch boundaries and restarts."""

import random
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import shop, spreadsheets
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    run_reference_sql,
    get_reference_rows,
    read_table,
    get_selected_params,
    submit_jobs,
    write_tables,
)
from tillbook.operators.bills import bill_lines, get_successful_refunds
from tillbook.plans import landing
from tillbook.plans.books import Books
from tillbook.queries import live
from tillbook.schemas import BILL_TABLES, INPUT_TABLES
from tillbook.sinks.folders import Folder
from tillbook.sinks.store import Store
from tillbook.sources.feeds import Feeds
from tillbook.streaming import bills, exports, orders, shipping
from tillbook.streaming.changes import ChangeLog

MANIFEST_ROW = {"trade_id": "T01", "express_no": "WB1", "shipped_at": None}

# Input tables that receive new rows between the two runs of each named query.
STREAMED_TABLES = {
    "stream_export_landing": ["export_files"],
    "stream_daily_gmv": ["sub_orders"],
    "stream_order_milestones": ["order_reexports"],
    "stream_refund_windows": ["refunds"],
    "stream_sub_order_balance": BILL_TABLES,
    "stream_settlement_match": ["sub_orders", "settlements"],
    "stream_waybill_postage": ["sub_orders"],
    "stream_shipped_payables": ["shipping_manifest"],
}


class StreamFeeder:
    """Writes table rows in random order to a streaming source directory, one half at a time."""

    def __init__(self, spark, folder: Path, source: str):
        self.feeds = Feeds(spark, str(folder))
        self._folder, self._source = folder, source

    def deliver(self, half: int, *table_names: str, **extra_tables) -> None:
        tables = {
            name: pq.read_table(f"{self._source}/{name}.parquet")
            for name in table_names
        } | extra_tables
        for name, table in tables.items():
            shuffled_indices = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            (self._folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[half::2]),
                self._folder / f"{name}.parquet" / f"{half}.parquet",
            )


@pytest.fixture
def arrivals(spark, tmp_path, roughened):
    return StreamFeeder(spark, tmp_path / "arriving", roughened)


@pytest.fixture(scope="module")
def books(spark, roughened):
    return Books.open(spark, roughened)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Feed half the input and inject a failure just before or after publishing, then feed the rest and restart."""

    def run(
        deliver, start_query, fail_after_publish=True, publisher=(ChangeLog, "append")
    ):
        publish = getattr(*publisher)

        def failing_publish(*args):
            if fail_after_publish:
                publish(*args)
            raise OSError("stopped for the test")

        deliver(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(*publisher, failing_publish)
            start_query().awaitTermination()
        deliver(1)
        start_query().awaitTermination()

    return run


def test_export_ingestion_recovers_after_failure(
    arrivals, store, run_with_a_stop, roughened
):
    run_with_a_stop(
        lambda half: arrivals.deliver(half, "export_files"),
        lambda: exports.start_export_stream(
            arrivals.feeds.stream("export_files"), store
        ),
        publisher=(Folder, "create_text"),
    )
    expected_log, rows_by_feed = spreadsheets.reference_ingest(roughened)
    assert_rows_equal(store.read(landing.LOAD_LOG).drop("problem"), expected_log)
    for feed, rows in rows_by_feed.items():
        assert_rows_equal(store.read(landing.feed_table(feed)), rows)


def test_micro_batch_appends_parts_only_to_feeds_it_contains(spark, tmp_path, store):
    (tmp_path / "export_files.parquet").mkdir()
    for export_id in range(3):
        export_row = (
            export_id,
            "manifest",
            "manifest.xlsx",
            "2024-10-24",
            spreadsheets.export("manifest", [MANIFEST_ROW]),
        )
        pq.write_table(
            create_arrow_table("export_files", [export_row]),
            tmp_path / "export_files.parquet" / f"{export_id}.parquet",
        )
    live.stream_export_landing(
        spark, str(tmp_path), store.folder.location, files_per_batch=1
    )
    assert [
        len(store.parts(landing.feed_table(feed))) for feed in ("manifest", "orders")
    ] == [3, 1]


def test_daily_gmv_recovers_after_failure(
    arrivals, store, run_with_a_stop, books, roughened
):
    run_with_a_stop(
        lambda half: arrivals.deliver(half, "sub_orders"),
        lambda: orders.start_daily_gmv_stream(
            arrivals.feeds.stream("sub_orders"), books.feeds["fake_orders"], store
        ),
        fail_after_publish=False,
    )
    assert_rows_equal(
        orders.DAILY_GMV.read(store), run_reference_sql("stream_daily_gmv", roughened)
    )


def test_milestones_recover_after_failure(arrivals, store, run_with_a_stop, roughened):
    run_with_a_stop(
        lambda half: arrivals.deliver(half, "order_reexports"),
        lambda: orders.start_milestone_stream(
            arrivals.feeds.stream("order_reexports"), store
        ),
    )
    assert_rows_equal(
        orders.MILESTONES.read(store),
        run_reference_sql("stream_order_milestones", roughened),
    )


def test_refund_windows_recover_after_failure(
    arrivals, store, run_with_a_stop, books, roughened
):
    run_with_a_stop(
        lambda half: arrivals.deliver(half, "refunds"),
        lambda: orders.start_refund_window_stream(
            arrivals.feeds.stream("refunds"), books.paid, store
        ),
    )
    assert_rows_equal(
        orders.REFUND_WINDOWS.read(store),
        run_reference_sql("stream_refund_windows", roughened),
    )


def test_balances_match_reference_and_invalid_lines_are_quarantined(
    spark, arrivals, store, roughened
):
    for half in (0, 1):
        arrivals.deliver(half, *BILL_TABLES)
        for query in bills.start_balance_streams(
            bill_lines(*map(arrivals.feeds.stream, BILL_TABLES)), store
        ):
            query.awaitTermination()
    assert_rows_equal(
        bills.BALANCES.read(store),
        run_reference_sql("stream_sub_order_balance", roughened),
    )
    lines = [
        (line.source, line.sub_trade_id, line.amount)
        for line in get_reference_rows("bill_lines", roughened)
    ]
    quarantined_df = spark.read.parquet(
        f"{store.folder.location}/{bills.QUARANTINE_FOLDER}"
    )
    assert_rows_equal(
        quarantined_df.select("source", "sub_trade_id", "amount"),
        [line for line in lines if None in line],
    )


def test_settlement_match_recovers_after_failure(
    arrivals, store, run_with_a_stop, roughened
):
    run_with_a_stop(
        lambda half: arrivals.deliver(half, "sub_orders", "settlements"),
        lambda: bills.start_settlement_stream(
            *map(arrivals.feeds.stream, ("sub_orders", "settlements")), store
        ),
    )
    assert_rows_equal(
        bills.read_settlement_matches(store),
        run_reference_sql("stream_settlement_match", roughened),
    )


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(spark, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session = spark.newSession()
    session.conf.unset(provider_key)
    paid_order = {
        "sub_trade_id": "1",
        "payment_id": "P",
        "paid_time": "2024-10-19 09:00:00",
    }
    settlement_rows = [
        ("1", "99999999999999.9999", "2024-10-19"),
        ("1", "-0.0001", "2024-11-03"),
        ("1", 5, "2024-11-04"),
    ]
    feeds = Feeds(
        session,
        write_tables(
            tmp_path / "shop", sub_orders=[paid_order], settlements=settlement_rows
        ),
    )
    store = Store(session, str(tmp_path / "store"))
    query = bills.start_settlement_stream(
        *map(feeds.stream, ("sub_orders", "settlements")), store
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert session.conf.get(provider_key, None) is None
    expected = ("1", date(2024, 10, 19), 2, Decimal("99999999999999.9998"), "settled")
    assert_rows_equal(bills.read_settlement_matches(store), [expected])


def test_waybill_postage_recovers_after_failure(
    spark, arrivals, store, run_with_a_stop, books, roughened
):
    def start_query():
        folder = f"{arrivals.feeds.folder}/costed.parquet"
        costed_df = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(
            folder
        )
        return shipping.start_waybill_postage_stream(
            costed_df, get_successful_refunds(books.feeds["refunds"]), store
        )

    run_with_a_stop(
        partial(arrivals.deliver, costed=run_reference_sql("costed_orders", roughened)),
        start_query,
    )
    assert_rows_equal(
        shipping.read_waybill_postage(store),
        run_reference_sql("stream_waybill_postage", roughened),
    )


def test_shipped_payables_and_unmatched_orders_recover_after_failure(
    arrivals, store, run_with_a_stop, books, roughened
):
    run_with_a_stop(
        lambda half: arrivals.deliver(half, "shipping_manifest"),
        lambda: shipping.start_shipped_payables_stream(
            arrivals.feeds.stream("shipping_manifest"), books.payments, store
        ),
        publisher=(Folder, "create_text"),
    )
    assert_rows_equal(
        store.read(shipping.ACCRUALS),
        run_reference_sql("stream_shipped_payables", roughened),
    )
    ids_with_ship_date = {
        row["trade_id"]
        for row in read_table(roughened, "shipping_manifest")
        if row["shipped_at"]
    }
    expected_unmatched = [
        (row.trade_id,)
        for row in get_reference_rows("missing_shipments", roughened)
        if row.trade_id in ids_with_ship_date
    ]
    assert_rows_equal(
        shipping.read_unmatched_shipments(store).select("trade_id"), expected_unmatched
    )


@pytest.fixture(scope="module")
def reruns(spark, tmp_path_factory, request):
    """Run each query twice, adding the last two input rows as separate files; return the final result and batch count."""
    data = shop.build_tables()
    data["sub_orders"].append(
        shop.make_order_line("S13", "T13", "23 09:00", waybill="WB5")
    )
    data["shipping_manifest"].append(("T01", None, "2024-10-20 08:00:00"))
    data["order_reexports"] = [
        data["sub_orders"][0] | {"exported_at": f"2024-10-2{day}"} for day in (5, 4, 6)
    ]
    data["export_files"] = [
        (
            export_id,
            "orders",
            "orders.xlsx",
            "2024-10-24",
            spreadsheets.export("orders", [order]),
        )
        for export_id, order in enumerate(data["sub_orders"][:3])
    ]
    full_input_dir = write_tables(tmp_path_factory.mktemp("whole"), **data)

    def run_twice(name: str, folder: Path):
        for row_slices in ([slice(-2)], [slice(-2, -1), slice(-1, None)]):
            for table in INPUT_TABLES:
                (folder / f"{table}.parquet").mkdir(exist_ok=True)
                for row_slice in (
                    row_slices if table in STREAMED_TABLES[name] else [slice(None)]
                ):
                    path = folder / f"{table}.parquet" / f"{row_slice.start}.parquet"
                    pq.write_table(
                        create_arrow_table(table, data.get(table, [])[row_slice]), path
                    )
            result = getattr(live, name)(
                spark, str(folder), f"{folder}/output", files_per_batch=1
            ).toArrow()
        return (
            full_input_dir,
            result,
            min(
                len(list(commit_dir.glob("[0-9]")))
                for commit_dir in folder.glob("output/checkpoints/*/commits")
            ),
        )

    names = get_selected_params(request, "name")
    return submit_jobs(
        spark,
        {
            name: partial(run_twice, name, tmp_path_factory.mktemp(name))
            for name in names
        },
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_named_query_resumes_and_processes_backlog_in_micro_batches(reruns, name):
    full_input_dir, result, batch_count = reruns[name].result()
    assert_rows_equal(
        result,
        (
            [("orders", 3, 0, 0, 3, 53)]
            if name == "stream_export_landing"
            else run_reference_sql(name, full_input_dir)
        ),
    )
    assert batch_count >= (2 if name == "stream_waybill_postage" else 3)
