"""Evaluate models on held-out dates and check exact results against brute-force references."""

from bisect import bisect
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    get_reference_rows,
    create_df,
    group_rows,
    read_table,
    to_records,
    submit_queries,
)
from tillbook.models import demand, fitting
from tillbook.queries.index import get_named_queries

SALES_COLUMNS = {
    "trade_id": "string",
    "link_id": "string",
    "order_date": "date",
    "quantity": "int",
    "fake_trade": "boolean",
}


@pytest.fixture(scope="module")
def results(spark, sample):
    names = [
        name
        for name, query in get_named_queries().items()
        if query.__module__.endswith("predictions")
    ]
    return {
        name: to_records(future.result())
        for name, future in submit_queries(spark, sample, names).items()
    }


@pytest.fixture(scope="module")
def real_paid(sample):
    fake_ids = {row["trade_id"] for row in read_table(sample, "fake_orders")}
    return [
        row
        for row in get_reference_rows("paid_orders", sample)
        if row.trade_id not in fake_ids
    ]


@pytest.fixture(scope="module")
def real_detail(sample):
    return [
        row for row in get_reference_rows("profit_detail", sample) if not row.fake_trade
    ]


def compute_auc(rows, label_col: str) -> float:
    assert all(0 <= row.score <= 1 for row in rows)
    rows_by_label = group_rows([row for row in rows if row.split == "test"], label_col)
    score_diffs = np.subtract.outer(
        *([row.score for row in rows_by_label[label]] for label in (True, False))
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_fake_order_scores_meet_auc_threshold(results, real_paid):
    scores = results["fake_order_scores"]
    assert sorted(row.trade_id for row in scores if not row.listed) == sorted(
        {row.trade_id for row in real_paid}
    )
    assert compute_auc(scores, "listed") >= 0.85


def test_refund_risk_scores_meet_auc_threshold(results, real_detail):
    splits = {row.sub_trade_id: row.split for row in results["refund_risk_scores"]}
    assert splits == {
        row.sub_trade_id: ("train", "test", "recent")[
            bisect([date(2024, 11, 20), date(2024, 12, 9)], row.order_date)
        ]
        for row in real_detail
    }
    assert compute_auc(results["refund_risk_scores"], "high_refund") >= 0.58


def test_profit_estimates_outperform_mean_baseline(results, real_detail):
    splits = group_rows(results["open_order_profit_estimate"], "split")
    open_ids = sorted(row.sub_trade_id for row in real_detail if not row.trade_done)
    assert sorted(row.sub_trade_id for row in splits["open"]) == open_ids
    assert np.isfinite([row.estimated_profit for row in splits["open"]]).all()
    train_mean = np.mean([float(row.profit) for row in splits["train"]])
    residuals = [
        (float(row.profit) - row.estimated_profit, float(row.profit) - train_mean)
        for row in splits["test"]
    ]
    mean_abs_errors = np.abs(residuals).mean(axis=0)
    assert mean_abs_errors[0] <= 0.8 * mean_abs_errors[1]


def test_saved_model_is_fit_on_training_labels_only(spark, tmp_path):
    def fit_and_score(label_expr: str):
        df = spark.range(200).selectExpr(
            "id", "if(id < 150, 'train', 'test') AS split", f"{label_expr} AS flag"
        )
        return fitting.fit_predict_logistic(
            df, ["id", "split"], "flag", {"kind": "string(id % 4)"}, 1.0, str(tmp_path)
        )

    assert_rows_equal(
        fit_and_score("id % 4 = 0"), fit_and_score("id % 4 = 0 OR id >= 150")
    )
    assert len(list(tmp_path.glob("model-*/metadata"))) == 2
    assert {row.prediction for row in fit_and_score("id < 150").collect()} == {1.0}
    assert {row.prediction for row in fit_and_score("id >= 150").collect()} == {0.0}


def test_linear_model_handles_constant_and_collinear_features(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "if(id < 2, 'train', 'open') AS split")
    for features in (
        {"one": "double(id)", "same": "double(id)", "flat": "1D"},
        {"flat": "1D"},
    ):
        predictions_df = fitting.fit_predict_linear(
            df, ["id", "split"], "id", features, str(tmp_path)
        )
        assert np.isfinite([row.prediction for row in predictions_df.collect()]).all()


def test_backtest_outperforms_seasonal_naive_baseline(results, real_paid):
    units = Counter()
    for row in real_paid:
        units[row.link_id, row.order_date] += row.quantity
    last_date = max(day for _, day in units)
    forecasts = results["listing_demand_forecast"]
    expected = [
        (
            listing,
            day,
            "future" if day > last_date else "backtest",
            None if day > last_date else units[listing, day],
        )
        for listing in {row.link_id for row in real_paid}
        for day in (last_date + timedelta(offset) for offset in range(-6, 8))
    ]
    assert_rows_equal([list(vars(row).values())[:4] for row in forecasts], expected)
    assert all(0 <= row.forecast_units < float("inf") for row in forecasts)
    backtest = group_rows(forecasts, "split")["backtest"]
    baseline_error = sum(
        abs(row.actual_units - units[row.link_id, row.forecast_date - timedelta(7)])
        for row in backtest
    )
    assert (
        sum(abs(row.actual_units - row.forecast_units) for row in backtest)
        <= 0.95 * baseline_error
    )


def test_backtest_has_no_leakage_from_holdout_week(spark):
    def run_backtest(holdout_units: int):
        rows = [
            ("T", "a", f"2024-11-{day:02d}", 5 if day <= 14 else holdout_units, False)
            for day in range(1, 22)
        ]
        rows += [("T", "b", f"2024-11-{day:02d}", 2, False) for day in range(1, 22)]
        return (
            demand.forecast_demand(create_df(spark, SALES_COLUMNS, rows))
            .filter("split = 'backtest'")
            .drop("actual_units")
        )

    assert_rows_equal(run_backtest(5), run_backtest(500))


def test_discount_response_matches_least_squares_fit(results, real_detail):
    expected = []
    for listing, rows in group_rows(
        [row for row in real_detail if row.real_discount is not None], "link_id"
    ).items():
        discounts, quantities = np.array(
            [(float(row.real_discount), row.quantity) for row in rows]
        ).T
        if len(rows) >= 10 and len(set(discounts)) > 1:
            r_squared = (
                np.corrcoef(discounts, quantities)[0, 1] ** 2
                if len(set(quantities)) > 1
                else None
            )
            expected.append(
                (listing, len(rows), *np.polyfit(discounts, quantities, 1), r_squared)
            )
    assert_rows_equal(map(vars, results["discount_response"]), expected)


def test_frequent_itemsets_match_reference(results, real_paid):
    order_ids_by_listing = {
        listing: {row.trade_id for row in rows}
        for listing, rows in group_rows(real_paid, "link_id").items()
    }
    itemsets, expected = {
        (listing,): order_ids for listing, order_ids in order_ids_by_listing.items()
    }, []
    while itemsets:
        candidates = {
            (*itemset, listing): order_ids & order_ids_by_listing[listing]
            for itemset, order_ids in itemsets.items()
            for listing in order_ids_by_listing
            if listing > itemset[-1]
        }
        itemsets = {
            itemset: order_ids
            for itemset, order_ids in candidates.items()
            if len(order_ids) >= 3
        }
        expected += [
            ("|".join(itemset), len(itemset), len(order_ids))
            for itemset, order_ids in itemsets.items()
        ]
    assert expected
    assert_rows_equal(map(vars, results["frequent_listing_sets"]), expected)


def test_single_listing_orders_raise_min_support_count(spark):
    baskets = ["abcd"] * 4 + ["xy"] * 3 + ["zz"] * 24
    rows = [
        (str(order_id), listing, None, 1, False)
        for order_id, basket in enumerate(baskets)
        for listing in basket
    ]
    expected = [
        ("|".join(itemset), size, 4)
        for size in (2, 3, 4)
        for itemset in combinations("abcd", size)
    ]
    assert_rows_equal(
        demand.frequent_listing_sets(create_df(spark, SALES_COLUMNS, rows), one_in=10),
        expected,
    )


def test_sku_segments_have_low_within_cluster_variance(results, real_detail):
    skus, expected = results["sku_segments"], []
    for sku, rows in group_rows(
        [row for row in real_detail if row.trade_done], "link_id", "sku_name"
    ).items():
        paid, profit, refunds = map(
            float,
            np.sum(
                [(row.sub_paid, row.profit, row.refund_fee) for row in rows], axis=0
            ),
        )
        if len(rows) >= 3 and paid > 0:
            expected.append((*sku, np.log(len(rows)), profit / paid, refunds / paid))
    assert_rows_equal([list(vars(row).values())[:5] for row in skus], expected)

    points = np.array([(row.volume, row.margin, row.refund_share) for row in skus])
    points, segments = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row.segment for row in skus]
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()
