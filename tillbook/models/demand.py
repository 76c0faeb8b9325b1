"""Demand forecasting, discount response and market basket analysis."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import IS_REAL_ORDER, REAL_DISCOUNT
from tillbook.functions.money import safe_divide
from tillbook.operators.relational import scalar_aggregate
from tillbook.sources.feeds import create_empty_df
from tillbook.workspace import materialize

# A listing's share of shop sales is weighted with exponential decay, and the shop baseline uses only recent weeks.
_HALF_LIFE_DAYS = 28
_RECENT_WEEKS = 3

# Forecast origin for each split, in days before the latest order date.
_FORECAST_ORIGINS = {"backtest": 7, "future": 0}


def forecast_demand(order_lines: DataFrame) -> DataFrame:
    """Forecast daily units per listing for the week after the latest order date, and backtest the week ending on it.

    Most listings have too few sales to estimate their own seasonality, so the forecast is top-down: the listing's
    share of shop sales times the shop's median units for that weekday in recent weeks. The median is robust to
    one-day promotions.
    """
    daily_df = materialize(
        order_lines.filter(IS_REAL_ORDER)
        .groupBy("link_id", "order_date")
        .agg(*named(units="sum(quantity)"))
    )
    with_age_df = derive_columns(
        daily_df.withColumn("latest", scalar_aggregate(daily_df, "max(order_date)")),
        age="datediff(latest, order_date)",
    )
    weighted_units = {
        split: f"round(sum(if(age >= {min_age}, greatest(units, 0) * pow(0.5D, age / {_HALF_LIFE_DAYS}), 0)), 6)"
        for split, min_age in _FORECAST_ORIGINS.items()
    }
    listings_df = with_age_df.groupBy("link_id", "latest").agg(
        *named(by_age=_units_by_lag(7), **weighted_units)
    )
    shop_df = with_age_df.agg(
        *named(
            by_age=_units_by_lag(7 * _RECENT_WEEKS + 7),
            oldest="max(age)",
            **weighted_units,
        )
    )

    horizon_df = listings_df.withColumn(
        "shop", scalar_aggregate(shop_df, "struct(*)")
    ).selectExpr("*", "explode(sequence(-6, 7)) AS ahead")
    seasonal_lags = f"filter(sequence(7 - ahead, {7 * _RECENT_WEEKS} - ahead, 7), age -> age <= shop.oldest)"
    history_df = derive_columns(
        horizon_df,
        past=f"sort_array(transform({seasonal_lags}, age -> shop.by_age[age]))",
    )
    median = (
        "(get(past, int((size(past) - 1) / 2)) + get(past, int(size(past) / 2))) / 2"
    )
    share = f"if(ahead > 0, {safe_divide('future', 'shop.future')}, {safe_divide('backtest', 'shop.backtest')})"
    return history_df.select(
        "link_id",
        *named(
            forecast_date="date_add(latest, ahead)",
            split="if(ahead > 0, 'future', 'backtest')",
            actual_units="get(by_age, -ahead)",
            forecast_units=f"greatest({share} * {median}, 0D)",
        ),
    )


def discount_response(costed: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each listing.

    Only listings with at least `min_rows` real order lines and more than one distinct discount are included.
    """
    is_constant_quantity = "min(quantity) = max(quantity)"
    regression_aggs = {
        "row_count": "count(*)",
        "slope": f"if({is_constant_quantity}, 0D, regr_slope(quantity, discount))",
        "intercept": f"if({is_constant_quantity}, double(min(quantity)), regr_intercept(quantity, discount))",
        "r_squared": f"if({is_constant_quantity}, NULL, regr_r2(quantity, discount))",
    }
    return (
        derive_columns(
            costed.filter(IS_REAL_ORDER), discount=f"double({REAL_DISCOUNT})"
        )
        .filter("discount IS NOT NULL")
        .groupBy("link_id")
        .agg(
            *named(discounts_differ="min(discount) < max(discount)", **regression_aggs)
        )
        .filter(f"row_count >= {min_rows} AND discounts_differ")
        .drop("discounts_differ")
    )


def frequent_listing_sets(
    order_lines: DataFrame, one_in: int = 10_000, min_orders: int = 3
) -> DataFrame:
    """Find sets of two or more listings that are frequently bought together, using FP-Growth.

    An itemset must appear in at least 1 / `one_in` of all real orders, and in at least `min_orders` of them.
    """
    items_df = order_lines.filter(IS_REAL_ORDER).select("trade_id", "link_id")
    baskets_df = materialize(
        items_df.groupBy("trade_id")
        .agg(*named(items="collect_set(link_id)"))
        .select("items")
    )
    counts = baskets_df.agg(
        *named(orders="count(*)", mixed="count_if(size(items) > 1)")
    ).first()
    min_support_count = max(min_orders, -(-counts.orders // one_in))
    if counts.mixed < min_support_count:
        return create_empty_df(
            order_lines.sparkSession,
            "link_ids string, set_size int, order_count bigint",
        )
    # FPGrowth rounds the support up to a whole basket count. Subtract 0.5 so floating-point error cannot add one.
    fp_growth = FPGrowth(minSupport=(min_support_count - 0.5) / counts.mixed)
    itemsets_df = fp_growth.fit(
        baskets_df.filter("size(items) > 1")
    ).freqItemsets.filter("size(items) > 1")
    return itemsets_df.select(
        *named(
            link_ids="array_join(sort_array(items), '|')",
            set_size="size(items)",
            order_count="freq",
        )
    )


def _units_by_lag(num_days: int) -> str:
    """Build a SQL aggregate for an array of daily unit totals, indexed by days before the latest order date."""
    return f"array({', '.join(f'sum(if(age = {lag}, units, 0))' for lag in range(num_days))})"
