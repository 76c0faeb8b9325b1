"""Order-level prediction models. Each is trained on earlier dates and evaluated on later ones."""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.measures import HIGH_REFUND, IS_REAL_ORDER
from tillbook.functions.money import safe_divide
from tillbook.functions.times import epoch_seconds, parse_timestamp
from tillbook.models.fitting import fit_predict_linear, fit_predict_logistic
from tillbook.operators.ledger import flag_fake_orders


def fake_order_scores(
    paid_orders: DataFrame,
    raw_orders: DataFrame,
    fake_orders: DataFrame,
    test_from: date,
    model_dir: str,
) -> DataFrame:
    """Score each order's probability of being on the fake order list, using its listing, size, hour and payment delay.

    A high score on an unlisted order suggests that the manually maintained list may have missed it.
    """
    paid_times = raw_orders.groupBy("sub_trade_id").agg(
        *named(paid_ts=f"min({epoch_seconds(parse_timestamp('paid_time'))})")
    )
    orders = (
        paid_orders.join(paid_times, "sub_trade_id")
        .groupBy("trade_id")
        .agg(
            *named(
                split=f"if(min(order_date) < DATE'{test_from}', 'train', 'test')",
                main_listing="max(struct(sub_paid, link_id)).link_id",
                lines="count(*)",
                units="sum(quantity)",
                placed_ts="min(created_ts)",
                seconds_to_pay="min(paid_ts - created_ts)",
                refunds="sum(refund_fee)",
            )
        )
    )
    features = {
        "listing": "main_listing",
        "line_band": "string(least(lines, 3))",
        "unit_band": "string(least(units, 4))",
        "hour": "string(pmod(placed_ts div 3600, 24))",
        "delay_band": "string(floor(log2(seconds_to_pay + 1)))",
        "refunded": "refunds > 0",
    }
    labeled = flag_fake_orders(orders, fake_orders).withColumnRenamed(
        "fake_trade", "listed"
    )
    scored = fit_predict_logistic(
        labeled, ["trade_id", "listed", "split"], "listed", features, 0.5, model_dir
    )
    return scored.withColumnRenamed("prediction", "score")


def refund_risk_scores(
    costed: DataFrame, test_from: date, test_through: date, model_dir: str
) -> DataFrame:
    """Score each real sub-order's probability of a post-shipment refund of at least 50%, using order-time features.

    Sub-orders after `test_through` go in the `recent` split and are not evaluated, as their refunds may still arrive.
    """
    splits = {
        "train": f"order_date < DATE'{test_from}'",
        "test": f"order_date <= DATE'{test_through}'",
    }
    dataset = derive_columns(
        costed.filter(IS_REAL_ORDER),
        high_refund=HIGH_REFUND,
        split=first_matching_label(splits, otherwise="recent"),
    )
    features = {
        "listing": "link_id",
        "factory": "fac_name",
        "several_units": "quantity > 1",
        "price_cut": f"least(greatest(round(1 - {safe_divide('sub_paid', 'price * quantity')}, 1), 0D), 0.5D)",
    }
    scored = fit_predict_logistic(
        dataset,
        ["sub_trade_id", "high_refund", "split"],
        "high_refund",
        features,
        2.0,
        model_dir,
    )
    return scored.withColumnRenamed("prediction", "score")


def predict_open_order_profit(
    detail: DataFrame, test_from: date, model_dir: str
) -> DataFrame:
    """Predict each real sub-order's profit from order-time features, primarily for those still `open`."""
    splits = {"open": "NOT trade_done", "train": f"order_date < DATE'{test_from}'"}
    dataset = derive_columns(
        detail.filter(IS_REAL_ORDER),
        split=first_matching_label(splits, otherwise="test"),
    )
    features = {
        "payment": "double(sub_paid)",
        "goods_cost": "double(cost * quantity)",
        "list_value": "double(price * quantity)",
        "units": "double(quantity)",
    }
    # Residuals scale with order value, so down-weight large orders to keep one bulk refund from dominating the fit.
    sample_weight = "pow(1 + abs(double(sub_paid)) + abs(double(cost * quantity)), -2)"
    predictions = fit_predict_linear(
        dataset,
        ["sub_trade_id", "split", "profit"],
        "profit",
        features,
        model_dir,
        sample_weight,
    )
    return predictions.withColumnRenamed("prediction", "estimated_profit")
