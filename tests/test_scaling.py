"""Test scalability: scan pruning, skew handling, and range-partitioned window aggregates."""

import random
import re
from contextlib import contextmanager
from itertools import accumulate, groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.support import assert_rows_equal, create_df, write_tables
from tillbook.operators.feed_windows import filter_to_window
from tillbook.operators.relational import (
    exact_quantiles,
    fill_missing_days,
    join_skewed,
    with_running_aggregates,
)
from tillbook.periods import DateRange
from tillbook.plans.books import Books
from tillbook.sources.feeds import Feeds
from tillbook.streaming.hot_keys import deduplicate_within_batches, join_static
from tillbook.workspace import new_temp_path, get_shared_folder

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_query_plan(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_consecutive_joins_split_skewed_partitions_before_aggregation(spark, capsys):
    ids_df = spark.range(0, 60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "sha2(string(id), 256) AS load"
    )
    first_df, second_df = (
        skewed_df.groupBy("key").agg(F.count("*").alias(name))
        for name in ("first", "second")
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = join_skewed(
            join_skewed(skewed_df, first_df, ["key"], "left"),
            second_df,
            ["key"],
            "left",
        )
        totals_df = (
            joined_df.groupBy("key")
            .agg(F.max("load"), F.expr("sum(first + second) AS sum"))
            .filter("sum > 2")
        )
        assert [row.sum for row in totals_df.collect()] == [2 * 20_000**2]
        assert (
            get_query_plan(totals_df, capsys, "simple").count(
                "SortMergeJoin(skew=true)"
            )
            == 2
        )


@pytest.mark.parametrize(
    ("broadcast_rows", "strategy"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_static_lookup_is_broadcast_only_within_row_threshold(
    spark, capsys, broadcast_rows, strategy
):
    df = spark.range(300).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "true AS found")
    joined_df = join_static(df, lookup_df, "key", ["id"], "left", broadcast_rows)
    assert_rows_equal(
        joined_df.select("id", "found"), [(i, i % 3 < 2 or None) for i in range(300)]
    )
    assert strategy in get_query_plan(joined_df, capsys)


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(0, 9000, numPartitions=2).selectExpr("nullif(id % 2, 0) AS key")
    assert_rows_equal(deduplicate_within_batches(df), [(None,), (1,)] * 2)


def test_running_aggregates_accumulate_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            position,
            rng.randint(-9, 9),
            rng.choice([None] * 40 + [position]),
        )
        for position in range(900)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        _, positions, values, markers = zip(*group)
        running_max = accumulate(
            markers, lambda acc, marker: acc if marker is None else marker
        )
        expected += [
            (*row, sum(values))
            for row in zip(positions, accumulate(values), running_max)
        ]
    input_df = create_df(
        spark, {"kind": "string", "place": "int", "value": "int", "mark": "int"}, rows
    )
    with configured(spark, LARGE_SCALE_CONF):
        result_df = with_running_aggregates(
            input_df,
            ["kind"],
            ["place"],
            sums={"reached": "value"},
            maxima={"latest": "mark"},
        )
        assert_rows_equal(
            result_df.select("place", "reached", "latest", "reached_end"), expected
        )
        hot_key_df = result_df.filter("kind = 'hot' AND reached IS NOT NULL")
        assert hot_key_df.select(F.spark_partition_id()).distinct().count() > 5


def test_exact_quantiles_use_lower_median_and_ignore_nulls(spark):
    df = create_df(
        spark,
        {"kind": "string", "value": "int"},
        [("a", value) for value in (4, 1, 3, 2, None)] + [("b", 7)],
    )
    assert_rows_equal(
        exact_quantiles(df, "kind", "value", {"median": 50, "high": 95}),
        [("a", 2, 4), ("b", 7, 7)],
    )


def test_fills_missing_days_through_global_max_date(spark):
    rows = [("a", "2024-11-02", 1), ("a", "2024-11-04", 2), ("b", "2024-11-03", 3)]
    filled_df = fill_missing_days(
        create_df(spark, {"kind": "string", "day": "date", "units": "int"}, rows),
        "kind",
        "day",
    )
    zero_filled_rows = [("a", "2024-11-03", 0), ("b", "2024-11-04", 0)]
    assert_rows_equal(
        filled_df.selectExpr("kind", "string(day)", "units"), rows + zero_filled_rows
    )


@pytest.mark.parametrize(
    ("feed", "column"), [("settlements", "bill_date"), ("refunds", "apply_time")]
)
def test_feed_date_filters_are_pushed_down(spark, sample, capsys, feed, column):
    assert f"GreaterThanOrEqual({column}," in get_query_plan(
        filter_to_window(feed, Feeds(spark, sample)[feed], shop.DATE_RANGE), capsys
    )


def test_order_date_filter_pushes_down_month_prefix_and_keeps_unpadded_timestamps(
    spark, tmp_path, capsys
):
    in_range = ["2024-12-31 00:00:00", "2025-1-1 0:0:0", "2025-01-2 23:59:59"]
    out_of_range = [
        "2024-12-30 23:59:59",
        "2025-1-3 0:0:0",
        "2025-11-01 00:00:00",
        "2025-01-01",
        None,
    ]
    input_dir = write_tables(
        tmp_path, sub_orders=[{"paid_time": time} for time in in_range + out_of_range]
    )
    filtered_df = filter_to_window(
        "sub_orders",
        Feeds(spark, input_dir)["sub_orders"],
        DateRange.of("2024-12-31", "2025-01-02"),
    )
    assert_rows_equal(filtered_df.select("paid_time"), [(time,) for time in in_range])
    assert "StringStartsWith(paid_time,2025-1-)" in get_query_plan(filtered_df, capsys)


def test_detail_plan_has_no_python_udfs_windows_or_forced_broadcasts(
    spark, sample, capsys
):
    books = Books.open(spark, sample)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = get_query_plan(books.costed, capsys) + get_query_plan(
            books.detail, capsys
        )
    forbidden_terms = (
        "Python",
        "Arrow",
        "Window",
        "Broadcast",
        "Cartesian",
        "SinglePartition",
        "supplier_name",
        "bill_date",
    )
    assert [term for term in forbidden_terms if term in plans] == []


def test_full_rows_are_shuffled_once_between_pricing_and_detail(spark, sample, capsys):
    detail_df = Books.open(spark, sample).detail
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", get_query_plan(detail_df, capsys)
        )
    assert sum("created_time" in columns for columns in exchange_inputs) == 1


def test_detail_scans_full_priced_rows_once_and_skips_raw_refunds(
    spark, sample, capsys
):
    plan = get_query_plan(Books.open(spark, sample).detail, capsys)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert sum("payment_id" in schema for schema in read_schemas) == 1
    assert "ExistingRDD" not in plan and "refunds.parquet" not in plan


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
