"""Test alias suggestions against brute-force edit distances, and rule proposals against corrupted rules."""

import json

from tests import shop
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    get_reference_rows,
    create_df,
    group_rows,
    read_table,
)
from tillbook.analytics.catalog_repair import alias_suggestions, rule_proposals
from tillbook.queries import audits
from tillbook.sources.feeds import Feeds

SKU_COLUMNS = {"link_id": "string", "sku_name": "string"}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_nearest_name(name: str, candidates: list[str]) -> tuple:
    distances = sorted(
        (edit_distance(name, candidate), candidate) for candidate in candidates
    )
    min_distance, suggestion = distances[0] if distances else (None, None)
    return (
        suggestion,
        min_distance,
        sum(distance == min_distance for distance, _ in distances),
    )


def test_alias_suggestions_match_reference_on_sample_data(spark, sample):
    catalog = group_rows(get_reference_rows("cost_catalog", sample), "link_id")
    names = {
        listing: [row.sku_name for row in rows] for listing, rows in catalog.items()
    }
    expected = [
        (
            sku.link_id,
            sku.sku_name,
            sku.sub_order_count,
            *find_nearest_name(sku.sku_name, names.get(sku.link_id, [])),
        )
        for sku in get_reference_rows("check_catalog_coverage", sample)
    ]
    assert_rows_equal(audits.sku_alias_suggestions(spark, sample), expected)


def test_edit_distance_counts_code_points_without_truncation(spark):
    names = [
        "🎁红",
        "✨红",
        "🎀蓝色",
        "Mint",
        "é",
        "长" * 3000 + "甲",
        "长" * 3000 + "乙乙乙乙",
    ]
    missing = [
        "红",
        "🎁蓝色",
        "mint ",
        "",
        "e\u0301",
        "长" * 3000 + "乙乙乙",
        "nothing like them",
    ]
    suggestions_df = alias_suggestions(
        create_df(
            spark,
            SKU_COLUMNS | {"sub_order_count": "int"},
            [("L", name, 1) for name in missing],
        ),
        create_df(spark, SKU_COLUMNS, [("L", name) for name in names]),
    )
    # A common prefix does not affect edit distance, so shorten it for the brute-force search.
    shortened = [name.replace("长" * 3000, "长" * 30) for name in names]
    matches = [
        find_nearest_name(name.replace("长" * 3000, "长" * 30), shortened)
        for name in missing
    ]
    expected = [
        ("L", name, 1, names[shortened.index(best)], *rest)
        for name, (best, *rest) in zip(missing, matches)
    ]
    assert_rows_equal(suggestions_df, expected)


def test_rule_proposals_recover_corrupted_rules(spark, sample):
    orders = group_rows(get_reference_rows("costed_orders", sample), "link_id")
    rules = {
        row["link_id"]: json.loads(row["rule_json"])
        for row in read_table(sample, "listing_rules")
    }
    held_out = sorted(listing for listing, rows in orders.items() if len(rows) >= 10)[
        ::2
    ]
    corruptions = [
        None,
        {"sheet": "mistyped"},
        {"end_row": 0},
        {"start_row": "2", "use_v2": False, "replace_char": {}},
    ]
    corrupted_rules = dict(rules)
    for i, listing in enumerate(held_out):
        corrupted_rules[listing] = (
            corruptions[i % 4] and rules[listing] | corruptions[i % 4]
        )
    json_rules = {
        listing: json.dumps(rule) for listing, rule in corrupted_rules.items() if rule
    }

    feeds = Feeds(spark, sample)
    proposals_df = rule_proposals(
        feeds["sub_orders"],
        create_df(spark, "listing_rules", json_rules.items()),
        feeds["price_rows"],
    )
    proposals = {row.link_id: row for row in proposals_df.collect()}
    assert {row.problem for row in proposals.values()} == {
        "no_rule",
        "unusable_rule",
        "wrong_rule",
    }
    assert all(
        row.costed_now < row.costed_if_applied <= row.sub_order_count
        for row in proposals.values()
    )
    recovered = [
        name
        for name in held_out
        if name in proposals and proposals[name].sheet == rules[name]["sheet"]
    ]
    assert len(recovered) >= 0.99 * len(held_out)

    repaired_rules = json_rules | {
        listing: row.rule_json for listing, row in proposals.items()
    }
    repaired_table = create_arrow_table("listing_rules", repaired_rules.items())
    costed = group_rows(
        get_reference_rows("costed_orders", sample, listing_rules=repaired_table),
        "link_id",
    )
    assert sum(len(costed[listing]) for listing in held_out) >= 0.95 * sum(
        len(orders[listing]) for listing in held_out
    )


def test_rule_proposals_pick_sheet_with_best_coverage_and_report_ties(spark):
    sheets = {"A": "红黄蓝", "B": "红黄蓝绿", "C": "黑白", "D": "黑白"}
    prices = [
        (sheet, row_index, shop.make_price_cells(name, 4, 2, 10, f"F{sheet}"))
        for sheet, names in sheets.items()
        for row_index, name in enumerate(names)
    ]
    orders = [
        shop.make_order_line(
            name, name, "19 09:00", listing, sku_attrs=f"颜色分类:{name}"
        )
        for listing, sheet in (("L1", "B"), ("L2", "C"))
        for name in sheets[sheet]
    ]
    input_dfs = (
        create_df(spark, "sub_orders", orders),
        create_df(spark, "listing_rules", []),
        create_df(spark, "price_rows", prices),
    )
    proposals_df = rule_proposals(*input_dfs, goods_markup=1.0)
    actual_df = proposals_df.select(
        "link_id", "fac_name", "costed_if_applied", "tied_sheets"
    )
    assert_rows_equal(actual_df, [("L1", "FB", 4, 1), ("L2", "FC", 2, 2)])
