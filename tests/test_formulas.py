"""Test row-level expressions on synthetic edge-case values."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

from tests.support import make_decimal_row, assert_rows_equal, create_df
from tillbook.functions import measures
from tillbook.functions.money import (
    amount_text,
    round_to_cents,
    parse_amount,
    parse_count,
)
from tillbook.functions.times import epoch_seconds, parse_timestamp, week_start
from tillbook.operators.orders import with_sku_names
from tillbook.schemas import MONEY


def assert_expression_results(spark, expression, cases, input_type="string"):
    """Assert that `expression`, evaluated on the `given` column, maps each key of `cases` to its value."""
    actual_df = create_df(
        spark, {"number": "int", "given": input_type}, enumerate(cases)
    ).selectExpr("number", expression)
    assert_rows_equal(
        actual_df, [make_decimal_row(*case) for case in enumerate(cases.values())]
    )


def test_parses_sku_names_from_attributes(spark):
    cases = [
        ("颜色分类:蓝\t色;厚度:6mm", "蓝色", "6mm-蓝色"),
        ("尺寸:L;颜色分类:红;厚度:6mm", "红", "L-6mm-红"),
        ("颜色分类:1:2款", "1", "1"),
        ("颜色分类:红;颜色分类:蓝", "红", "蓝"),
        ("a:1;b:2;a:3;颜色分类:红:x", "红", "3-2-红"),
        ("🎁:✨;主颜色分类:黑;:;颜色分类: 白\n", " 白\n", "✨-黑-- 白\n"),
        ("a:颜色分类:x;颜色分类:", "", "颜色分类-"),
        ("注:" + "长" * 20_000 + ";颜色分类:红", "红", "长" * 20_000 + "-红"),
        *(
            (text, None, None)
            for text in (
                "颜色分类:红;",
                ";颜色分类:红",
                "尺寸:L",
                "颜色分类：红",
                "颜色\t分类:红",
                "",
                None,
            )
        ),
    ]
    assert_rows_equal(
        with_sku_names(
            create_df(spark, {"sku_attrs": "string"}, [case[:1] for case in cases])
        ),
        cases,
    )


def test_parses_sku_names_for_all_four_key_sequences(spark):
    expected = []
    for keys in product(["颜色分类", "a", "ab", ""], repeat=4):
        last_values = {key: str(i) for i, key in enumerate(keys)}
        names = (None, None)
        if "颜色分类" in keys:
            names = (
                str(keys.index("颜色分类")),
                "-".join(
                    last_values[key]
                    for key in sorted(last_values, key="颜色分类".__eq__)
                ),
            )
        expected.append((";".join(f"{key}:{i}" for i, key in enumerate(keys)), *names))
    assert_rows_equal(
        with_sku_names(
            create_df(spark, {"sku_attrs": "string"}, [row[:1] for row in expected])
        ),
        expected,
    )


def test_parse_timestamp(spark):
    invalid = [
        "2024-02-30 09:00:00",
        "2024-11-03 24:00:00",
        "2024-11-03 23:59:60",
        "0000-01-01 00:00:00",
        "2024/11/03 09:00:00",
        "2024-11-03T09:00:00",
        "2024-11-03 09:00:00.0",
        "2024-11-03 09:00:00\n",
        " 2024-11-03 09:00:00",
        "２０２４-11-03 09:00:00",
        "2024-11-03",
        "",
        None,
    ]
    valid = {
        "2024-11-3 9:5:0": datetime(2024, 11, 3, 9, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    assert_expression_results(
        spark, parse_timestamp("given"), valid | dict.fromkeys(invalid)
    )


def test_epoch_seconds_ignores_session_timezone_dst(spark):
    cases = {
        "2024-03-10 02:30:00": 1710037800,
        "2024-11-03 01:30:00": 1730597400,
        "1969-12-31 23:59:59": -1,
    }
    assert_expression_results(spark, epoch_seconds("given"), cases, "timestamp_ntz")
    assert_expression_results(
        spark,
        epoch_seconds("given", "Asia/Shanghai"),
        {"1970-01-01 08:00:00": 0},
        "timestamp_ntz",
    )


def test_weeks_start_on_monday(spark):
    assert_expression_results(
        spark,
        f"string({week_start('given')})",
        {"2024-11-03": "2024-10-28", "2024-11-04": "2024-11-04"},
        "date",
    )


def test_parse_amount(spark):
    valid = {
        "12.299999999999999": 12.3,
        " +1.23455 ": 1.2346,
        "-0.00005": -0.0001,
        "1.": 1,
        ".5": 0.5,
        "1.5E+2": 150,
    }
    invalid = [
        "--",
        "1,000",
        "１２",
        "\t1",
        "1\n",
        "NaN",
        "Infinity",
        "1e",
        "1d",
        ".",
        "",
        "1e14",
        None,
    ]
    zeros = ["1e-400", "1e-10000", "0e50", "-0.0e99999999999"]
    assert_expression_results(
        spark,
        parse_amount("given"),
        valid | dict.fromkeys(zeros, 0) | dict.fromkeys([*invalid, "1e99999999999"]),
    )


def test_parse_count(spark):
    valid = {"2": 2, "2.0": 2, " 3e1": 30, "-1": -1}
    assert_expression_results(
        spark, parse_count("given"), valid | dict.fromkeys(["2.5", "3000000000", "两"])
    )


def test_amounts_round_half_even_and_omit_zero_in_second_decimal_place(spark):
    cases = {"0.125": "0.12", "0.135": "0.14", "-13.805": "-13.8", "-0.004": "0.0"}
    cases |= {"66": "66.0", "1234567890": "1234567890.0"}
    assert_expression_results(spark, amount_text(round_to_cents("given")), cases, MONEY)


def test_commission_rate_and_discount_match_exact_arithmetic(spark):
    rng = random.Random(1)
    rows = [
        (Decimal(paid), Decimal(settled), Decimal(8), 1)
        for paid, settled in [(1, "1.025"), (3, "3.012"), (0, 1)]
    ]
    for _ in range(2000):
        scale = 10 ** rng.randint(1, 9)
        rows.append(
            (
                *(Decimal(rng.randint(-scale // 9, scale)) / 200 for _ in range(3)),
                rng.randint(0, 4),
            )
        )
    expected = [
        (
            row_id,
            (
                f"{int(100 * Fraction(paid - settled) / Fraction(paid))}%"
                if paid
                else None
            ),
            (
                round(Fraction(paid) / Fraction(price * quantity), 2)
                if price * quantity
                else None
            ),
        )
        for row_id, (paid, settled, price, quantity) in enumerate(rows)
    ]
    amount_columns = dict.fromkeys(
        ["refund_fee", "sub_paid", "settle_amount", "price"], MONEY
    )
    columns = {"number": "int", **amount_columns, "quantity": "int"}
    input_df = create_df(
        spark, columns, [(row_id, 0, *row) for row_id, row in enumerate(rows)]
    )
    assert_rows_equal(
        input_df.selectExpr("number", measures.COMMISSION_RATE, measures.REAL_DISCOUNT),
        expected,
    )
