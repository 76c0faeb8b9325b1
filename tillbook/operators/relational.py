"""Generic relational operators that stay parallel under key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import any_null, derive_columns, named
from tillbook.workspace import materialize, materialize_table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scalar_aggregate(df: DataFrame, agg_expr: str) -> Column:
    """Return an aggregate over `df` as a scalar subquery for use in another DataFrame."""
    return df.selectExpr(agg_expr).scalar()


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with `row_count`. Keys containing a null are ignored."""
    key_counts = (
        df.filter(f"NOT {any_null(keys)}")
        .groupBy(*keys)
        .agg(*named(row_count="count(*)"))
    )
    return key_counts.filter("row_count > 1")


def join_skewed(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup` that has few rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits the skewed partitions. Splitting
    only applies to a join with its own shuffles, not one that shares them with the aggregate that built the
    lookup or with the next join. Adding a hash to the join key forces dedicated shuffles. The hash also
    sorts faster than ids that share an eight-byte prefix.
    """
    seed = " ".join([how, *lookup.columns])
    hash_expr = f"xxhash64('{seed}', {', '.join(join_keys)}) AS _key_hash"
    return (
        df.selectExpr("*", hash_expr)
        .join(lookup.selectExpr("*", hash_expr), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per group, without forcing a whole group into one task.

    Rows are range-partitioned. Each partition computes its own window and combines it with the aggregates of
    the preceding partitions. `sums` and `maxima` map new column names to expressions; each sum also gets
    its group total in `<name>_end`. `order_by` should have no ties within a group.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.expr(f"sum({expr})") for name, expr in sums.items()}
    aggregates |= {name: F.expr(f"max({expr})") for name, expr in maxima.items()}
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).select(
            "*",
            *named(
                _group=f"struct({', '.join(group_cols) or 0})",
                _slice="spark_partition_id()",
            ),
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            "_group",
            "_slice",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_end") for name in sums),
            *(F.max(name).over(preceding_window).alias(name) for name in maxima),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: F.col(name) + aggregates[name].over(running_window) for name in sums
    }
    running_cols |= {
        name: F.greatest(name, aggregates[name].over(running_window)) for name in maxima
    }
    return (
        partitioned.join(prefix_aggregates, ["_group", "_slice"])
        .withColumns(running_cols)
        .drop("_group", "_slice")
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each non-null `group_col` value.

    Equivalent to a running count from `with_running_aggregates`, but shuffles full rows only once. Rows are
    range-partitioned, sorted and numbered per partition, then offset by the counts of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    partitioned = materialize_table(
        derive_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    partition_stats = partitioned.groupBy(group_col, "_slice").agg(
        *named(_size="count(*)", _last="max(_serial)")
    )
    offset = f"sum(_size) OVER (PARTITION BY {group_col} ORDER BY _slice) - _last"
    with_offsets = partitioned.join(
        materialize_table(
            partition_stats.select(group_col, "_slice", *named(_offset=offset))
        ),
        [group_col, "_slice"],
    )
    return derive_columns(with_offsets, **{output_col: "_serial + _offset"}).drop(
        "_slice", "_serial", "_offset"
    )


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str = "1",
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` per group, ignoring nulls.

    Uses a histogram, so it suits low-cardinality values such as days or rounded ratios.
    """
    histogram = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(group_col, value_col)
        .agg(*named(weight=f"sum({weight})"))
    )
    cumulative = histogram.select(
        group_col,
        value_col,
        *named(
            reached=f"sum(weight) OVER (PARTITION BY {group_col} ORDER BY {value_col})",
            size=f"sum(weight) OVER (PARTITION BY {group_col})",
        ),
    )
    quantile_exprs = {
        name: f"min({value_col}) FILTER (WHERE 100 * reached >= {percent} * size)"
        for name, percent in percentiles.items()
    }
    return cumulative.groupBy(group_col).agg(*named(**quantile_exprs))


def fill_missing_days(daily: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Zero-fill missing dates for each key, from its first date to the latest date across all keys.

    `daily` has at most one row per key and date, so the rows per key are bounded by the number of days.
    """
    daily = materialize(daily)
    measures = [column for column in daily.columns if column not in (key_col, date_col)]
    intervals = daily.select(
        "*",
        scalar_aggregate(daily, f"max({date_col})").alias("_last_day"),
        *named(
            _next_day=f"lead({date_col}) OVER (PARTITION BY {key_col} ORDER BY {date_col})"
        ),
    )
    return intervals.selectExpr(
        "*", f"explode(sequence({date_col}, nvl(_next_day - 1, _last_day))) AS _day"
    ).selectExpr(
        key_col,
        f"_day AS {date_col}",
        *(f"if(_day = {date_col}, {measure}, 0) AS {measure}" for measure in measures),
    )
