"""Tests for listing rules and price rows, using synthetic data with deliberate errors."""

import json

from tests.shop import make_price_cells
from tests.support import make_decimal_row, assert_rows_equal, create_df
from tillbook.operators import catalog

SHEET_RANGE_JSON = '"sheet": "A", "start_row": 0, "end_row": 9'


def to_key_value_pairs(**values):
    return [{"key": key, "value": value} for key, value in values.items()]


def build_clean_prices(spark, rules, rows):
    rule_rows = [(listing_id, json.dumps(rule)) for listing_id, rule in rules.items()]
    parsed_rules_df = catalog.parse_listing_rules(
        create_df(spark, "listing_rules", rule_rows)
    )
    return catalog.clean_price_rows(
        parsed_rules_df, catalog.parse_prices(create_df(spark, "price_rows", rows))
    )


def test_rule_parsing_respects_json_types(spark):
    raw_rules = {
        "escaped": '{\n "sheet": " \\u4e2d\\ud83c\\udf81", "start_row": 9, "end_row": -1, "note": [{"sheet": 1}]\n}',
        "mistyped": (
            f'{{"rename_cols": ["a"], "replace_char": "{{\\"a\\": \\"b\\"}}", {SHEET_RANGE_JSON}, '
            '"fac_name": 7, "use_v2": "true"}'
        ),
        "repeated": f'{{"sheet": 1, {SHEET_RANGE_JSON}, "use_v2": true, "replace_char": {{"b": "1", "a": "2", "b": "3"}}}}',
        "undone": f'{{{SHEET_RANGE_JSON}, "fac_name": "F", "rename_cols": {{"a": "b"}}, "rename_cols": null, "use_v2": 1}}',
    }
    expected = [
        ("escaped", " 中🎁", 9, -1, None, False, [], []),
        ("mistyped", "A", 0, 9, None, False, [], []),
        ("repeated", "A", 0, 9, None, True, [], to_key_value_pairs(b="3", a="2")),
        ("undone", "A", 0, 9, "F", False, [], []),
    ]
    assert_rows_equal(
        catalog.parse_listing_rules(
            create_df(spark, "listing_rules", raw_rules.items())
        ),
        expected,
    )


def test_invalid_rules_are_quarantined(spark):
    raw_rules = [
        '{"sheet": "A", "start_row": "0", "end_row": 9}',
        '{"sheet": "A", "start_row": 0, "end_row": 9.0}',
        '{"sheet": "A", "start_row": true, "end_row": 9}',
        '{"sheet": 5, "start_row": 0, "end_row": 9}',
        "{'sheet': 'A', 'start_row': 0, 'end_row': 9}",
        f"{{{SHEET_RANGE_JSON}}} and more",
        f"{{{SHEET_RANGE_JSON}}}, {{{SHEET_RANGE_JSON}}}",
        f"[{{{SHEET_RANGE_JSON}}}]",
        f"{{{SHEET_RANGE_JSON}",
        "null",
        "",
    ]
    rules_df = create_df(
        spark,
        "listing_rules",
        [(str(i), rule_json) for i, rule_json in enumerate(raw_rules)],
    )
    assert catalog.parse_listing_rules(rules_df).collect() == []
    reasons = {
        row.rule_json: row.reasons
        for row in catalog.faulty_listing_rules(rules_df).collect()
    }
    assert list(map(reasons.get, raw_rules[:4])) == [
        "bad_start_row",
        "bad_end_row",
        "bad_start_row",
        "bad_sheet",
    ]
    assert len(reasons) == len(raw_rules)


def test_range_join_matches_exact_rows_for_any_range_size(spark):
    row_indices = [-3, 0, 127, 128, 129, 1000, 1_048_575, 2_000_000_000]
    ranges = [
        (0, 128),
        (128, 129),
        (127, 1001),
        (-5, 1),
        (5, 2),
        (130, 2**31 - 1),
        (-(2**31), -(2**31)),
    ]
    rules = {
        f"{start}:{end}": {"sheet": "A", "start_row": start, "end_row": end}
        for start, end in ranges
    }
    prices_df = build_clean_prices(
        spark,
        rules,
        [(sheet, row_idx, ["x"]) for sheet in "Aa" for row_idx in row_indices],
    )
    expected = [
        (f"{start}:{end}", row_idx)
        for start, end in ranges
        for row_idx in row_indices
        if start <= row_idx < end
    ]
    assert_rows_equal(prices_df.select("link_id", "row_idx"), expected)


def test_sku_names_are_aliased_once_then_replaced_in_order_then_trimmed(spark):
    rule = {
        "sheet": "A",
        "start_row": 0,
        "end_row": 9,
        "rename_cols": {"old": "new*", "new*": "never"},
        "replace_char": {"＊": "*", "*": "x", "": "never", "❤️": "??", ".": " "},
    }
    expected_names = {
        "old": "newx",
        " old": "old",
        "2＊3": "2x3",
        "❤️a❤": "??a❤",
        "\u3000\tb c\u00a0.\n": "b c",
        " ": "",
    }
    sheet_rows = [
        ("A", row_idx, make_price_cells(name, 1, 1, 1, "F"))
        for row_idx, name in enumerate(expected_names)
    ]
    prices_df = build_clean_prices(spark, {"L": rule}, sheet_rows)
    assert_rows_equal(
        prices_df.select("sku_text", "sku_name", "reasons"),
        [(*name_pair, "") for name_pair in expected_names.items()],
    )


def test_default_factory_and_quarantine(spark):
    rules = {
        "named": {"sheet": "A", "start_row": 0, "end_row": 2, "fac_name": "default"},
        "partly": {"sheet": "A", "start_row": 0, "end_row": 4, "fac_name": "default"},
        "no default": {"sheet": "A", "start_row": 1, "end_row": 3},
    }
    sheet_rows = [
        make_price_cells("a", 1.5, 2, 3, "F1"),
        make_price_cells("b", 1, 2, 3, "F2"),
        make_price_cells("c", 1, 2, 3, ""),
        make_price_cells("b ", "待定", 2, 3, "F2"),
    ]
    prices_df = build_clean_prices(
        spark,
        rules,
        [("A", row_idx, cells) for row_idx, cells in enumerate(sheet_rows)],
    )
    expected_valid = [
        make_decimal_row("named", "a", 1.5, 2, 3, "F1"),
        make_decimal_row("named", "b", 1, 2, 3, "F2"),
        make_decimal_row("partly", "a", 1.5, 2, 3, "default"),
        make_decimal_row("partly", "c", 1, 2, 3, "default"),
    ]
    expected_invalid = [
        ("partly", 1, "repeated_key"),
        ("partly", 3, "null_field,repeated_key"),
        ("no default", 1, "null_field"),
        ("no default", 2, "null_field"),
    ]
    assert_rows_equal(catalog.get_valid_price_rows(prices_df), expected_valid)
    assert_rows_equal(
        catalog.get_invalid_price_rows(prices_df).select(
            "link_id", "row_idx", "reasons"
        ),
        expected_invalid,
    )
