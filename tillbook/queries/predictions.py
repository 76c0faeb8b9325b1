"""ML queries for scoring, estimation, forecasting and segmentation. Fitted models are saved under `output`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import demand, order_scores, segments
from tillbook.plans.books import Books
from tillbook.workspace import new_temp_path


def fake_order_scores(
    spark: SparkSession,
    folder: str,
    test_from: date = date(2024, 12, 1),
    output: str | None = None,
) -> DataFrame:
    """Score each order's probability of being fake, training on manual labels to surface missed cases for review."""
    books = Books.open(spark, folder)
    output = output or new_temp_path(spark, "models")
    feeds = books.feeds
    return order_scores.fake_order_scores(
        books.paid, feeds["sub_orders"], feeds["fake_orders"], test_from, output
    )


def refund_risk_scores(
    spark: SparkSession,
    folder: str,
    test_from: date = date(2024, 11, 20),
    test_through: date = date(2024, 12, 8),
    output: str | None = None,
) -> DataFrame:
    """Score each sub-order's probability, as of order time, of a post-shipment refund of 50% or more."""
    books = Books.open(spark, folder)
    output = output or new_temp_path(spark, "models")
    costed = books.with_refunds(books.costed)
    return order_scores.refund_risk_scores(costed, test_from, test_through, output)


def open_order_profit_estimate(
    spark: SparkSession,
    folder: str,
    test_from: date = date(2024, 11, 20),
    output: str | None = None,
) -> DataFrame:
    """Predict the profit of open sub-orders, which the close leaves null."""
    detail = Books.open(spark, folder).detail
    return order_scores.predict_open_order_profit(
        detail, test_from, output or new_temp_path(spark, "models")
    )


def listing_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week's daily units per listing for factory planning, with a backtest on the most recent week."""
    return demand.forecast_demand(Books.open(spark, folder).flagged)


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how purchase quantity responds to the effective discount for each listing."""
    return demand.discount_response(Books.open(spark, folder).costed)


def frequent_listing_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find listings frequently ordered together, as candidates for bundles that ship in one parcel."""
    return demand.frequent_listing_sets(Books.open(spark, folder).flagged)


def sku_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster SKUs by volume, margin and refunds to help decide which to promote, reprice or discontinue."""
    return segments.sku_segments(Books.open(spark, folder).detail)
