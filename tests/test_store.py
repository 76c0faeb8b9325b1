"""Check that the store commits tables atomically, keeps earlier releases readable, and never deletes files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import assert_rows_equal, create_df, list_data_files
from tillbook.sinks.store import Store, Table
from tillbook.sources.feeds import Feeds

COLUMNS = {"day": "string", "value": "int"}
PARTITIONED_TABLE = Table("daily", partition_by=("day",))
UNPARTITIONED_TABLE = Table("whole", order_by=("value",), descending=True)


def test_replace_overwrites_or_clears_only_specified_partitions(spark, store):
    initial_rows = [("2024-10-19", 1), ("2024-10-20", 2), ("2024-10-21", 3)]
    with store.release() as release:
        release.replace(PARTITIONED_TABLE, create_df(spark, COLUMNS, initial_rows))
        release.replace(UNPARTITIONED_TABLE, create_df(spark, COLUMNS, initial_rows))
    initial_paths = store.paths(UNPARTITIONED_TABLE)
    assert [
        value
        for file in list_data_files(initial_paths)
        for value in pq.read_table(file)["value"].to_pylist()
    ] == [3, 2, 1]
    with store.release() as release:
        release.replace(
            PARTITIONED_TABLE,
            create_df(spark, COLUMNS, [("2024-10-21", 4)]),
            ["2024-10-20", "2024-10-21"],
        )
        release.replace(
            UNPARTITIONED_TABLE, store.read(UNPARTITIONED_TABLE).filter("value = 2")
        )

    reopened_store = Store(spark, store.folder.location)
    assert_rows_equal(
        reopened_store.read(PARTITIONED_TABLE), [("2024-10-19", 1), ("2024-10-21", 4)]
    )
    assert_rows_equal(reopened_store.read(UNPARTITIONED_TABLE), [("2024-10-20", 2)])
    assert reopened_store.read(PARTITIONED_TABLE, ["2024-10-20"]).dtypes == list(
        COLUMNS.items()
    )
    assert_rows_equal(reopened_store.read(PARTITIONED_TABLE, release=1), initial_rows)
    assert reopened_store.superseded() == initial_paths


def test_tagged_and_uncommitted_releases_are_not_superseded(spark, store):
    for value, tag in enumerate(["october", None]):
        with store.release(tag) as release:
            release.replace(
                UNPARTITIONED_TABLE, create_df(spark, COLUMNS, [("a", value)])
            )
            release.read(UNPARTITIONED_TABLE)
            assert store.superseded() == []
    assert store.superseded() == []
    assert_rows_equal(
        store.read(UNPARTITIONED_TABLE, release=store.tagged("october")), [("a", 0)]
    )

    store.retire("october")
    assert ["release=r000001" in path for path in store.superseded()] == [True]
    assert_rows_equal(store.read(UNPARTITIONED_TABLE), [("a", 1)])


def test_failed_write_commits_no_tables(spark, store):
    df = create_df(spark, COLUMNS, [("a", 1)])
    with pytest.raises(PySparkException), store.release() as release:
        release.replace(UNPARTITIONED_TABLE, df)
        release.replace(
            PARTITIONED_TABLE,
            spark.range(1).selectExpr(
                "'a' AS day", "int(raise_error('lost')) AS value"
            ),
        )
    assert not store.has(UNPARTITIONED_TABLE)
    with pytest.raises(FileNotFoundError):
        store.read(UNPARTITIONED_TABLE)


def test_replace_rejects_rows_outside_specified_partitions(spark, store):
    with pytest.raises(ValueError, match="not replacing"), store.release() as release:
        release.replace(
            PARTITIONED_TABLE, create_df(spark, COLUMNS, [("a", 1), ("b", 2)]), ["a"]
        )


def test_only_first_concurrent_commit_succeeds(spark, store):
    with pytest.raises(FileExistsError), store.release() as slow_release:
        slow_release.replace(
            UNPARTITIONED_TABLE, create_df(spark, COLUMNS, [("slower", 1)])
        )
        with Store(spark, store.folder.location).release() as fast_release:
            fast_release.replace(
                UNPARTITIONED_TABLE, create_df(spark, COLUMNS, [("faster", 1)])
            )
    assert_rows_equal(store.read(UNPARTITIONED_TABLE), [("faster", 1)])


def test_preserves_unrelated_files_in_table_directory(spark, tmp_path: Path):
    unrelated_file = tmp_path / "a folder" / "whole" / "note.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")
    store = Store(spark, str(tmp_path / "a folder"))
    with store.release() as release:
        release.replace(UNPARTITIONED_TABLE, create_df(spark, COLUMNS, [("a", 1)]))
    assert_rows_equal(store.read(UNPARTITIONED_TABLE), [("a", 1)])
    assert unrelated_file.read_text() == "mine"
    assert store.superseded() == []


def test_large_partition_is_written_in_sort_order_by_multiple_tasks(spark, store):
    table = Table("report", partition_by=("day",), order_by=("value",), descending=True)
    with store.release() as release:
        release.replace(
            table,
            create_df(spark, COLUMNS, [("range", value) for value in range(1000)]),
        )
    files = list_data_files(store.paths(table))
    assert len(files) > 4
    assert [
        value for file in files for value in pq.read_table(file)["value"].to_pylist()
    ] == list(range(999, -1, -1))


def test_release_index_does_not_grow_with_appends(spark, store, tmp_path: Path):
    for value in range(4):
        with store.release() as release:
            release.append(
                UNPARTITIONED_TABLE, create_df(spark, COLUMNS, [("a", value)])
            )
    assert_rows_equal(
        store.read(UNPARTITIONED_TABLE), [("a", value) for value in range(4)]
    )
    assert store.superseded() == []
    assert (
        len(
            {
                index_file.stat().st_size
                for index_file in sorted(
                    (tmp_path / "store/_releases").glob("0*.json")
                )[1:]
            }
        )
        == 1
    )


def test_missing_feed_raises_unless_declared_empty(spark, tmp_path):
    feeds = Feeds(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        feeds["refunds"]
    assert feeds.without("refunds")["refunds"].count() == 0
