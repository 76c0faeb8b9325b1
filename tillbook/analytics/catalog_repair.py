"""Suggested fixes to the seller's manually maintained listing rules, to match more sales to a catalog cost."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import (
    any_null,
    derive_columns,
    first_matching_label,
    named,
)
from tillbook.functions.skus import normalise_catalog_name
from tillbook.operators.catalog import (
    clean_price_rows,
    parse_listing_rules,
    parse_prices,
    parse_rule_fields,
    get_valid_price_rows,
)
from tillbook.operators.ledger import attach_catalog, resolve_sku_names
from tillbook.operators.orders import IS_PAID, with_sku_names
from tillbook.operators.relational import join_skewed, union_all
from tillbook.tasks import run_concurrently
from tillbook.workspace import materialize

# Typical ratio of the goods price in the order export to the list price in the price sheet.
GOODS_MARKUP = 1.5

# Placeholder for the seller to fill in when neither the existing rule nor the sheet names a factory.
UNKNOWN_FACTORY = "UNKNOWN"

# Most unmatched names are within this edit distance of a catalog name and need no exhaustive search.
_NEAR_EDIT_DISTANCE = 2
# A listing's remaining unmatched names are distributed across tasks in salt buckets of about this size.
_NAMES_PER_GROUP = 100

_ALPHANUMERIC_CHARS = r"\p{L}\p{Nd}"
_EMPTY_PAIRS = "CAST(array() AS array<struct<key:string,value:string>>)"


def alias_suggestions(uncovered_skus: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each uncovered SKU's nearest catalog name within its listing by edit distance, with the tie count.

    The first pass compares only names of similar length, using a low distance threshold. Names with no near
    match are then compared with their listing's entire sheet, using the distance to its shortest name as the
    threshold, so the result is always exact.
    Both inputs are read several times: materialize them first.
    """
    sku_keys = ["link_id", "sku_name"]
    unmatched = uncovered_skus.select(*sku_keys, "sub_order_count")
    candidates = catalog.select(
        "link_id", *named(candidate="sku_name", size="length(sku_name)")
    )
    candidate_lengths = f"explode(sequence(length(sku_name) - {_NEAR_EDIT_DISTANCE}, length(sku_name) + {_NEAR_EDIT_DISTANCE}))"
    near_matches = _select_nearest(
        join_skewed(
            derive_columns(unmatched, size=candidate_lengths),
            candidates,
            ["link_id", "size"],
        ),
        f"nullif(levenshtein(sku_name, candidate, {_NEAR_EDIT_DISTANCE}), -1)",
    )
    near_matches = materialize(near_matches)
    fallback_matches = _find_nearest_exhaustive(
        unmatched.join(near_matches, sku_keys, "left_anti"), candidates
    )
    return unmatched.join(
        near_matches.unionByName(fallback_matches), sku_keys, "left"
    ).fillna(0, ["tied_count"])


def rule_proposals(
    orders: DataFrame,
    listing_rules: DataFrame,
    price_rows: DataFrame,
    goods_markup: float = GOODS_MARKUP,
) -> DataFrame:
    """Propose a ready-to-paste `rule_json` for each listing whose cost coverage can be improved.

    The sheet and naming scheme are chosen to match the most SKUs on alphanumeric name and list price, which is
    the exported goods price divided by `goods_markup`. Replacements are inferred from the remaining differences
    between those names, or reused from other listings. Every variant of every top-ranked sheet is evaluated with
    the actual catalog pipeline, and the one that matches the most sales to a cost is selected. If
    `tied_sheets` is above 1, that many sheets score equally, and the seller must choose the correct one.
    """
    rules = materialize(parse_listing_rules(listing_rules))
    prices = parse_prices(price_rows)
    sold_skus, reusable_replacements = run_concurrently(
        orders.sparkSession,
        lambda: materialize(_aggregate_sold_skus(orders, rules, prices, goods_markup)),
        lambda: materialize(_find_reusable_replacements(rules, prices)),
    )
    coverage = sold_skus.groupBy("link_id").agg(
        *named(sub_order_count="sum(lines)", costed_now="sum(nvl2(cost, lines, 0))")
    )
    incomplete_listings = coverage.filter("costed_now < sub_order_count")
    affected_skus = join_skewed(
        sold_skus, incomplete_listings.select("link_id"), ["link_id"], "left_semi"
    )
    sheet_ranges = materialize(
        _find_best_sheet_ranges(
            affected_skus, _build_price_lookup(prices, reusable_replacements)
        )
    )
    variants = materialize(
        _build_rule_variants(
            sheet_ranges,
            parse_rule_fields(listing_rules),
            prices,
            reusable_replacements,
        )
    )
    rank_order = "costed_if_applied DESC, sheet <=> present_sheet DESC, use_v2, preference, variant"
    best_variants = derive_columns(
        variants.join(_score_variants(variants, sold_skus, prices), "variant"),
        rank=f"row_number() OVER (PARTITION BY link_id ORDER BY {rank_order})",
        tied_sheets="size(collect_set(sheet) OVER (PARTITION BY link_id, costed_if_applied))",
    ).filter("rank = 1")
    problem = first_matching_label(
        {"no_rule": "was_usable IS NULL", "unusable_rule": "NOT was_usable"},
        "wrong_rule",
    )
    proposed_json = (
        "to_json(struct(sheet, fac_name, start_row, end_row, use_v2, "
        "map_from_entries(rename_cols) AS rename_cols, map_from_entries(replace_char) AS replace_char))"
    )
    return (
        best_variants.join(incomplete_listings, "link_id")
        .filter("costed_if_applied > costed_now")
        .select(
            "link_id",
            *named(problem=problem),
            "sheet",
            "start_row",
            "end_row",
            "fac_name",
            "use_v2",
            *named(
                replace_char="to_json(map_from_entries(replace_char))",
                rule_json=proposed_json,
            ),
            "sub_order_count",
            "costed_now",
            "costed_if_applied",
            "tied_sheets",
        )
    )


def _find_nearest_exhaustive(unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the nearest of all a listing's candidates, salting the join because Spark cannot anticipate its fan-out."""
    bucket_counts = unmatched.groupBy("link_id").agg(
        *named(groups=f"ceil(count(*) / {_NAMES_PER_GROUP})")
    )
    listings = bucket_counts.join(
        candidates.groupBy("link_id").agg(*named(shortest="min_by(candidate, size)")),
        "link_id",
    )
    salted_names = derive_columns(
        join_skewed(unmatched, listings, ["link_id"]),
        group="pmod(xxhash64(sku_name), groups)",
        bound="levenshtein(sku_name, shortest)",
    )
    replicated_candidates = derive_columns(
        join_skewed(candidates, bucket_counts, ["link_id"]),
        group="explode(sequence(0, groups - 1))",
    )
    pairs = salted_names.join(replicated_candidates, ["link_id", "group"]).filter(
        "abs(length(sku_name) - size) <= bound"
    )
    return _select_nearest(pairs, "nullif(levenshtein(sku_name, candidate, bound), -1)")


def _select_nearest(pairs: DataFrame, distance_expr: str) -> DataFrame:
    return (
        derive_columns(pairs, distance=distance_expr)
        .filter("distance IS NOT NULL")
        .groupBy("link_id", "sku_name", "distance")
        .agg(*named(suggested_name="min(candidate)", tied_count="count(*)"))
        .groupBy("link_id", "sku_name")
        .agg(*named(best="min(struct(distance, suggested_name, tied_count))"))
        .select(
            "link_id",
            "sku_name",
            "best.suggested_name",
            "best.distance",
            "best.tied_count",
        )
    )


def _aggregate_sold_skus(
    orders: DataFrame, rules: DataFrame, prices: DataFrame, goods_markup: float
) -> DataFrame:
    """Count paid rows by listing, both SKU names and implied list price, with their `cost` under the current rules."""
    list_price = (
        f"try_cast(try_divide(goods_fee, quantity * {goods_markup}) AS decimal(18,2))"
    )
    sku_counts = (
        orders.filter(f"{IS_PAID} AND link_id IS NOT NULL")
        .groupBy("link_id", "sku_attrs", *named(list_price=list_price))
        .agg(*named(lines="count(*)"))
    )
    sold_skus = derive_columns(
        with_sku_names(sku_counts).filter("sku_name IS NOT NULL"), colour="sku_name"
    )
    costed = attach_catalog(
        resolve_sku_names(sold_skus, rules),
        get_valid_price_rows(clean_price_rows(rules, prices)),
    )
    return costed.select(
        "link_id", "colour", "sku_name_v2", "list_price", "lines", "cost"
    )


def _find_best_sheet_ranges(sold_skus: DataFrame, price_lookup: DataFrame) -> DataFrame:
    """Return each listing's best-matching `sheet`, row range and `use_v2` (ties included), with `learned` replacements."""
    name_variants = sold_skus.selectExpr(
        "link_id",
        "list_price",
        "stack(2, false, colour, true, sku_name_v2) AS (use_v2, name)",
    )
    normalised_names = derive_columns(
        name_variants.distinct(), letters=_keep_alphanumeric("name")
    )
    separator_arrays = f"split(written, r'[{_ALPHANUMERIC_CHARS}]'), split(name, r'[{_ALPHANUMERIC_CHARS}]')"
    separator_diffs = (
        f"filter(zip_with({separator_arrays}, (theirs, ours) -> struct(theirs AS key, ours AS value)), "
        "pair -> pair.key NOT IN ('', pair.value))"
    )
    longest_first = "(one, other) -> length(other.key) - length(one.key)"
    sheet_scores = (
        join_skewed(normalised_names, price_lookup, ["letters", "list_price"])
        .select("link_id", "use_v2", "name", "weight", "found.*")
        .groupBy("link_id", "sheet", "use_v2")
        .agg(
            *named(
                evidence="round(sum(weight), 6)",
                start_row="min(start_row)",
                end_row="max(end_row)",
                seen=f"array_sort(sort_array(array_distinct(flatten(collect_set({separator_diffs})))), {longest_first})",
            )
        )
    )
    ranked = derive_columns(
        sheet_scores,
        learned="filter(seen, (pair, place) -> array_position(seen.key, pair.key) = place + 1)",
        rank="rank() OVER (PARTITION BY link_id ORDER BY evidence DESC)",
    )
    return ranked.filter("rank = 1").select(
        "link_id", "sheet", "start_row", "end_row", "use_v2", "learned"
    )


def _find_reusable_replacements(rules: DataFrame, prices: DataFrame) -> DataFrame:
    """Return, per `sheet`, the `replace_char` lists from existing rules that could change one of its SKU names."""
    first_chars = "explode(transform(replace_char, pair -> left(pair.key, 1)))"
    existing_replacements = derive_columns(
        rules.select("replace_char").distinct(), sign=first_chars
    )
    sheet_chars = prices.selectExpr(
        "sheet", "explode(split(sku_text, '')) AS sign"
    ).distinct()
    return (
        join_skewed(sheet_chars, existing_replacements, ["sign"])
        .select("sheet", "replace_char")
        .distinct()
    )


def _build_price_lookup(
    prices: DataFrame, reusable_replacements: DataFrame
) -> DataFrame:
    """Map each name and list price to a `found` struct holding its sheet and contiguous range of priced rows.

    Names are indexed both as written and after applying each reusable replacement list. A name that appears
    on several sheets has its `weight` split evenly between them.
    """
    priced_rows = derive_columns(
        prices.filter("sku_text IS NOT NULL AND coalesce(cost, price) IS NOT NULL"),
        stretch="row_idx - row_number() OVER (PARTITION BY sheet ORDER BY row_idx)",
        written=normalise_catalog_name("sku_text", _EMPTY_PAIRS, _EMPTY_PAIRS),
    )
    range_window = "OVER (PARTITION BY sheet, stretch)"
    with_ranges = derive_columns(
        priced_rows,
        start_row=f"min(row_idx) {range_window}",
        end_row=f"max(row_idx) {range_window} + 1",
    )
    replaced_name = normalise_catalog_name(
        "sku_text", _EMPTY_PAIRS, f"nvl(replace_char, {_EMPTY_PAIRS})"
    )
    name_variants = with_ranges.join(reusable_replacements, "sheet", "left").select(
        *named(
            letters=f"explode(array({_keep_alphanumeric('written')}, {_keep_alphanumeric(replaced_name)}))",
            list_price="try_cast(price AS decimal(18,2))",
            place="struct(sheet, start_row, end_row, written)",
        )
    )
    per_sheet = name_variants.groupBy("letters", "list_price", "place.sheet").agg(
        *named(found="min(place)")
    )
    return derive_columns(
        per_sheet, weight="1 / count(*) OVER (PARTITION BY letters, list_price)"
    ).drop("sheet")


def _build_rule_variants(
    sheet_ranges: DataFrame,
    rule_fields: DataFrame,
    prices: DataFrame,
    reusable_replacements: DataFrame,
) -> DataFrame:
    """Build one rule `variant` per matched sheet range and replacement list (current, reused or inferred).

    The existing rule's factory and aliases are preserved, even if the rule as a whole was unusable.
    """
    is_usable = f"NOT {any_null(['sheet', 'start_row', 'end_row'])}"
    current_rules = rule_fields.select(
        "link_id",
        "fac_name",
        "rename_cols",
        *named(present="replace_char", present_sheet="sheet", was_usable=is_usable),
    )
    default_factories = (
        prices.filter("cost IS NOT NULL")
        .groupBy("sheet")
        .agg(*named(usual_factory="mode(fac_name, true)"))
    )
    base_rules = derive_columns(
        sheet_ranges.join(current_rules, "link_id", "left").join(
            default_factories, "sheet", "left"
        ),
        fac_name=f"coalesce(fac_name, usual_factory, '{UNKNOWN_FACTORY}')",
        rename_cols=f"nvl(rename_cols, {_EMPTY_PAIRS})",
    )
    variants = union_all(
        [
            derive_columns(
                base_rules, replace_char=f"nvl(present, {_EMPTY_PAIRS})", preference="1"
            ),
            derive_columns(
                base_rules.join(reusable_replacements, "sheet"), preference="2"
            ),
            derive_columns(base_rules, replace_char="learned", preference="3"),
        ]
    )
    return derive_columns(
        variants,
        variant="to_json(struct(link_id, sheet, use_v2, preference, replace_char))",
    )


def _score_variants(
    variants: DataFrame, sold_skus: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count the sub-orders each `variant` would match to a cost, building its catalog as if it were a separate listing."""
    candidate_rules = variants.drop("link_id").withColumnRenamed("variant", "link_id")
    catalog_names = get_valid_price_rows(
        clean_price_rows(candidate_rules, prices)
    ).selectExpr("link_id AS variant", "sku_name")
    sales = join_skewed(
        sold_skus, variants.select("link_id", "variant", "use_v2"), ["link_id"]
    )
    return (
        derive_columns(sales, sku_name="if(use_v2, sku_name_v2, colour)")
        .join(catalog_names, ["variant", "sku_name"], "left_semi")
        .groupBy("variant")
        .agg(*named(costed_if_applied="sum(lines)"))
    )


def _keep_alphanumeric(name_expr: str) -> str:
    return f"regexp_replace({name_expr}, r'[^{_ALPHANUMERIC_CHARS}]', '')"
