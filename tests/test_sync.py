"""Test syncing of the sample shop's repeated downloads against an independent workbook reader."""

from tests import spreadsheets
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    group_rows,
    read_table,
    to_records,
)
from tillbook.plans.landing import CLOSE_FEEDS
from tillbook.queries.ingest import sync_downloads
from tillbook.sources.exports import CONTROL_AMOUNTS


def test_keeps_only_latest_file_per_day_and_feed(spark, sample):
    load_log, rows_by_feed = spreadsheets.reference_ingest(sample)
    load_results = {
        export_id: (status, row_count) for export_id, _, status, row_count in load_log
    }
    files = to_records(
        create_arrow_table("export_files", read_table(sample, "export_files"))
    )
    for file in files:
        file.day = file.exported_at.date()
    downloads = group_rows(
        sorted(files, key=lambda file: (file.exported_at, file.export_id)),
        "day",
        "feed",
    )

    def build_status_row(day, feed) -> tuple:
        *superseded_ids, latest_id = [
            file.export_id for file in downloads[day, feed]
        ] or [None]
        status, row_count = load_results.get(latest_id, ("absent", 0))
        amount_column = CONTROL_AMOUNTS.get(feed)
        control_total = amount_column and sum(
            row[amount_column] or 0
            for row in rows_by_feed[feed]
            if row["export_id"] == latest_id
        )
        return (
            day,
            feed,
            latest_id,
            status,
            len(superseded_ids),
            sum(load_results[export_id][1] for export_id in superseded_ids),
            row_count,
            control_total,
        )

    daily_statuses = [
        [build_status_row(day, feed) for feed in CLOSE_FEEDS]
        for day in {file.day for file in files}
    ]
    expected = [
        (*row, all(feed_row[3] in ("landed", "empty") for feed_row in rows))
        for rows in daily_statuses
        for row in rows
    ]
    assert any(row[5] for row in expected)
    assert_rows_equal(sync_downloads(spark, sample), expected)
