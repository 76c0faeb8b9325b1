"""Test the period close and its archive: totals, row order, reruns, interruptions and report delivery."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import shop, spreadsheets
from tests.support import (
    make_decimal_row,
    create_arrow_table,
    assert_rows_equal,
    create_duckdb_connection,
    create_df,
    group_rows,
    list_data_files,
    read_table,
    submit_queries,
    write_tables,
)
from tillbook import xlsx
from tillbook.periods import DateRange
from tillbook.plans import close, delivery, reconciliation, tables
from tillbook.plans.archive import (
    read_detail,
    read_detail_by_period,
    read_overview,
    read_total_lines,
)
from tillbook.queries.bookkeeping import order_ledger
from tillbook.queries.defaults import FOLLOW_UP_CLOSE, INTERIM_CLOSE, SEASON
from tillbook.queries.definitions import build_statement
from tillbook.queries.quality import quarantine_summary
from tillbook.queries.shipping import reconcile_delivered_detail
from tillbook.sinks.store import Store
from tillbook.sources.exports import FEED_TABLES
from tillbook.sources.feeds import Feeds
from tillbook.vocabulary import SHIPPING_VIEW_HEADERS

RANGE_LABEL = shop.DATE_RANGE.label
EXPECTED_OVERVIEW = [
    make_decimal_row("2024-10-19", 7, 31, 26.75, 83, 10, None),
    make_decimal_row("2024-10-20", 0, 0, 0, 0, 0, None),
    make_decimal_row("2024-10-21", 4, 35, -13.8, 65, 37, None),
    make_decimal_row(RANGE_LABEL, 11, 66, 12.95, 148, 47, 42.5),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **shop.build_tables())


@pytest.fixture(scope="module")
def archive(spark, inputs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    close.close_period(spark, inputs, "2024-10-19", "2024-10-21", folder)
    return Store(spark, folder)


def create_windowed_database(folder: str, date_range: DateRange, **overrides):
    """Return a DuckDB connection with each feed filtered to its date window."""
    conn = create_duckdb_connection(folder, **overrides)
    conn.register("timed", conn.sql(build_statement("timed_rows")).to_arrow_table())
    windows = {
        "sub_orders": ("timed", "paid_at", 0),
        "refunds": ("refunds", "apply_time", 2),
        "ad_charges": ("ad_charges", "bill_date", 0),
        **{
            table: (table, "bill_date", 1)
            for table in ("settlements", "marketing_bills", "fee_bills")
        },
    }
    filtered_tables = {
        name: conn.sql(
            f"FROM {source} WHERE {time_col}::DATE BETWEEN '{date_range.start}' AND '{date_range.end + timedelta(grace_days)}'"
        )
        .select(*conn.table(name).columns)
        .to_arrow_table()
        for name, (source, time_col, grace_days) in windows.items()
    }
    return create_duckdb_connection(folder, **filtered_tables)


def reference_close_overview(
    folder: str, date_range: DateRange, **overrides
) -> dict[str, tuple]:
    """Compute the expected close overview from the SQL definitions, keyed by period."""
    conn = create_windowed_database(folder, date_range, **overrides)
    totals_sql = build_statement("period_totals").replace(
        str(SEASON.start), str(date_range.start)
    )
    totals_sql = totals_sql.replace(str(SEASON.end), str(date_range.end))
    order_dates = [
        str(day)
        for (day,) in conn.sql(build_statement("costed_orders"))
        .select("order_date")
        .fetchall()
    ]
    counts = {day: order_dates.count(day) for day in date_range.days}
    ((_, ad_charge),) = conn.sql(build_statement("ad_spend")).fetchall()
    return {
        period: (
            period,
            counts.get(period, sum(counts.values())),
            *amounts,
            None if period in counts else ad_charge,
        )
        for period, *amounts in conn.sql(totals_sql).fetchall()
    }


def build_landed_tables(folder: str) -> dict:
    rows_by_table = {name: [] for name in FEED_TABLES.values()}
    for feed, rows in spreadsheets.reference_ingest(folder)[1].items():
        rows_by_table[FEED_TABLES[feed]] += [row | {"bill_type": feed} for row in rows]
    return {
        name: create_arrow_table(name, rows) for name, rows in rows_by_table.items()
    }


def test_close_queries_match_reference_sql(spark, roughened):
    query_names = [
        "archive_rerun",
        "close_restatement",
        "period_close",
        "close_from_workbooks",
    ]
    results = submit_queries(spark, roughened, query_names)
    assert_rows_equal(
        results["period_close"].result(),
        reference_close_overview(roughened, SEASON).values(),
    )

    interim = reference_close_overview(roughened, INTERIM_CLOSE)
    follow_up = reference_close_overview(roughened, FOLLOW_UP_CLOSE)
    assert_rows_equal(results["archive_rerun"].result(), (interim | follow_up).values())

    restated = [
        (period, metric, before, after, after - before)
        for period in set(interim) & set(follow_up)
        for metric, before, after in zip(
            tables.TOTAL_AMOUNTS, interim[period][2:], follow_up[period][2:]
        )
        if before != after
    ]
    assert restated
    assert_rows_equal(results["close_restatement"].result(), restated)

    expected = reference_close_overview(
        roughened, SEASON, **build_landed_tables(roughened)
    )
    assert expected[SEASON.label][1] > 0
    assert_rows_equal(results["close_from_workbooks"].result(), expected.values())


def test_quarantine_summary_counts_quarantined_and_undated_rows(
    spark, roughened, store
):
    summary = quarantine_summary(spark, roughened).collect()
    quarantined = [row for row in summary if row.reasons != "undated"]
    assert_rows_equal(
        quarantined,
        create_windowed_database(roughened, SEASON)
        .sql(build_statement("faulty_row_totals"))
        .fetchall(),
    )

    close.close_feeds(Feeds(spark, roughened), SEASON, store)
    for source, rows in group_rows(quarantined, "source").items():
        assert store.read(
            tables.get_quarantine_table(source, by_period=True)
        ).count() == sum(row.row_count for row in rows)
    undated = {row.source: row.row_count for row in summary if row.reasons == "undated"}
    assert (
        undated["settlements"]
        == sum(not line["bill_date"] for line in read_table(roughened, "settlements"))
        > 0
    )


def test_delivered_detail_reconciliation_matches_reference_sql(spark, sample, tmp_path):
    landed = build_landed_tables(sample)
    shipped_ids = set(landed["shipping_manifest"]["trade_id"].drop_null().to_pylist())
    profit_rows = (
        create_windowed_database(sample, SEASON, **landed)
        .sql(build_statement("profit_detail"))
        .to_arrow_table()
        .to_pylist()
    )
    detail = [
        row for row in profit_rows if SEASON.start <= row["order_date"] <= SEASON.end
    ]
    matched = [
        (
            *(None if row[key] == "" else row[key] for key in SHIPPING_VIEW_HEADERS),
            row["created_ts"] - 8 * 3600,
            True,
        )
        for row in detail
        if row["trade_id"] in shipped_ids
    ]
    unmatched = [
        ("", trade_id, *[None] * 12, False)
        for trade_id in shipped_ids - {row["trade_id"] for row in detail}
    ]
    assert matched and unmatched
    assert_rows_equal(
        reconcile_delivered_detail(spark, sample, output=str(tmp_path)),
        matched + unmatched,
    )
    line = (tmp_path / "shipping" / "all" / "详情-发货视角-汇总.txt").read_text("utf-8")
    assert line == f"发货总货款: {float(round(sum(row[11] for row in matched), 2))}"


@pytest.mark.parametrize(
    "content",
    [b"an error page, made up for the test", spreadsheets.export("manifest", [])],
)
def test_read_delivered_detail_rejects_invalid_workbook(spark, tmp_path, content):
    (tmp_path / "detail.xlsx").write_bytes(content)
    with pytest.raises(PySparkException, match="detail.xlsx: "):
        delivery.read_delivered_detail(spark, str(tmp_path / "detail.xlsx"))


def test_out_of_range_cost_fails_close_with_sku_and_listing_in_error(spark, tmp_path):
    data = shop.build_tables()
    data["price_rows"][0] = (
        "A",
        3,
        shop.make_price_cells("红色", 69012345678901, 2, 10, "FA"),
    )
    with pytest.raises(PySparkException, match="SKU 红色 in listing L1"):
        close.close_period(
            spark,
            write_tables(tmp_path, **data),
            "2024-10-19",
            "2024-10-21",
            f"{tmp_path}/archive",
        )


def test_overview_includes_every_day_and_range_total(archive):
    assert_rows_equal(read_overview(archive), EXPECTED_OVERVIEW)


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (
            tables.PAYABLES_BY_SKU,
            [
                ("L1", "红色", True, 1, 0, 10, 0),
                ("L1", "红色", False, 7, 40, 88, 22),
                ("L2", "6mm-蓝色", False, 2, 26, 50, 25),
            ],
        ),
        (
            tables.PAYABLES_BY_FACTORY,
            [
                ("FA", False, 7, 40, 88, 22),
                ("FA", True, 1, 0, 10, 0),
                ("FB", False, 2, 26, 50, 25),
            ],
        ),
        (
            tables.PROFIT_BY_SKU,
            [
                make_decimal_row("L2", "6mm-蓝色", 2, 2, 2, -2.55, 1, 2, -2.55, 1),
                make_decimal_row("L1", "红色", 9, 8, 6, 15.5, 1, 5, 16.3, 1),
            ],
        ),
        (
            tables.GMV_REFUNDS_BY_SKU,
            [("L2", "6mm-蓝色", 2, 50, 25), ("L1", "红色", 8, 98, 22)],
        ),
    ],
)
def test_summaries_are_stored_in_report_order(archive, table, expected):
    files = list_data_files(
        path for path in archive.paths(table) if path.endswith(RANGE_LABEL)
    )
    assert [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ] == expected


def test_ledger_is_stored_newest_first(spark, inputs, store):
    order_ledger(spark, inputs, store.folder.location)
    files = list_data_files(store.paths(tables.LEDGER))
    ids = [
        sub_trade_id
        for file in files
        for sub_trade_id in pq.read_table(file)["sub_trade_id"].to_pylist()
    ]
    assert ids == "S10 S11 S08 S07 S05 S06 S04 S03 S02 S01 S12".split()


def test_total_lines(archive):
    lines_df = read_total_lines(archive).filter(
        f"period IN ('{RANGE_LABEL}', '2024-10-20')"
    )
    expected = [
        (RANGE_LABEL, "总货款", "总货款: 66.0"),
        (RANGE_LABEL, "总利润", "总利润: 12.95"),
        (RANGE_LABEL, "总GMV退款", "总GMV: 148.0, 总退款: 47.0"),
        (RANGE_LABEL, "广告充值", "广告充值，利润计算未包含这部分支出：42.5"),
        ("2024-10-20", "总货款", "总货款: 0.0"),
        ("2024-10-20", "总利润", "总利润: 0.0"),
        ("2024-10-20", "总GMV退款", "总GMV: 0.0, 总退款: 0.0"),
    ]
    assert_rows_equal(lines_df, expected)


def test_read_detail_prunes_partitions_outside_date_range(archive):
    detail_df = read_detail(archive, DateRange.of("2024-10-20", "2024-10-25"))
    assert detail_df.count() == 4
    assert all("order_date=2024-10-21" in file for file in detail_df.inputFiles())


def test_close_rejects_start_after_end(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="after the end"):
        close.close_period(spark, inputs, "2024-10-21", "2024-10-19", str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_interrupted_rerun_is_atomic_and_retry_clears_stale_partition(
    spark, inputs, store, monkeypatch
):
    feeds = Feeds(spark, inputs)
    rerun_range = DateRange.of("2024-10-21", "2024-10-22")
    close.close_feeds(feeds, shop.DATE_RANGE, store)

    def raise_interrupt(totals):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("tillbook.operators.reports.total_lines", raise_interrupt)
        close.close_feeds(feeds.without("sub_orders"), rerun_range, store)
    assert_rows_equal(read_overview(store), EXPECTED_OVERVIEW)
    assert read_detail(store).count() == 11

    close.close_feeds(feeds.without("sub_orders"), rerun_range, store)
    zero_rows = [
        make_decimal_row(
            period, 0, 0, 0, 0, 0, 42.5 if period == rerun_range.label else None
        )
        for period in rerun_range.periods
    ]
    assert_rows_equal(
        read_overview(store),
        [row for row in EXPECTED_OVERVIEW if row[0] != "2024-10-21"] + zero_rows,
    )
    assert_rows_equal(
        read_detail_by_period(store, shop.DATE_RANGE).groupBy("period").count(),
        [("2024-10-19", 7), (RANGE_LABEL, 11)],
    )
    assert {row.period for row in store.read(tables.PROFIT_BY_SKU).collect()} == {
        "2024-10-19",
        RANGE_LABEL,
    }


def test_delivers_reports_only_for_closed_range(archive, tmp_path):
    delivery.deliver_archive(archive, shop.DATE_RANGE, str(tmp_path))
    daily_files = {
        "详情.xlsx",
        "货款.xlsx",
        "厂家货款.xlsx",
        "利润.xlsx",
        "GMV退款.xlsx",
        "总货款.txt",
        "总利润.txt",
        "总GMV退款.txt",
    }
    delivered = {
        folder.name: {file.name for file in folder.iterdir()}
        for folder in tmp_path.iterdir()
    }
    assert delivered == dict.fromkeys(shop.DATE_RANGE.days, daily_files) | {
        RANGE_LABEL: daily_files | {"广告充值.txt"}
    }
    assert (tmp_path / RANGE_LABEL / "总利润.txt").read_text("utf-8") == "总利润: 12.95"
    rows = xlsx.Workbook((tmp_path / "2024-10-21" / "详情.xlsx").read_bytes()).rows(
        "Sheet1"
    )
    assert [cells[0] for _, cells, _ in rows] == [
        "sub_trade_id",
        "S10",
        "S11",
        "S08",
        "S07",
    ]
    with pytest.raises(ValueError, match="has not been closed"):
        delivery.deliver_archive(archive, SEASON, str(tmp_path))


def test_reconciliation_rerun_overwrites_output_without_modifying_archive(
    spark, inputs, archive, store, tmp_path
):
    reconciliation.reconcile_shipping(
        archive, create_df(spark, "shipping_manifest", [(" T01",), (None,)]), store
    )
    assert_rows_equal(store.read(reconciliation.SHIPPED_TOTAL), [("发货总货款: 0.0",)])

    reconciliation.reconcile_shipping(
        archive, Feeds(spark, inputs)["shipping_manifest"], store
    )
    assert store.read(reconciliation.SHIPPING_VIEW).columns == list(
        SHIPPING_VIEW_HEADERS.values()
    )
    assert_rows_equal(store.read(reconciliation.MISSING_SHIPMENTS), [("T99", 1, None)])
    assert archive.latest_release == 1

    delivery.deliver_reconciliation(store, str(tmp_path), "out")
    assert (tmp_path / "out" / "详情-发货视角-汇总.txt").read_text(
        "utf-8"
    ) == "发货总货款: 34.0"
    shipping_rows = xlsx.Workbook(
        (tmp_path / "out" / "详情-发货视角.xlsx").read_bytes()
    ).rows("Sheet1")
    assert [cells[0] for _, cells, _ in shipping_rows] == [
        "子订单编号",
        "S07",
        "S02",
        "S01",
    ]
    payables = xlsx.Workbook(
        (tmp_path / "out" / "详情-发货视角-厂家货款.xlsx").read_bytes()
    ).rows("Sheet1")
    assert [list(cells.values()) for _, cells, _ in payables] == [
        ["厂家名", "货款"],
        ["FA", "8.0000"],
        ["FB", "26.0000"],
    ]
