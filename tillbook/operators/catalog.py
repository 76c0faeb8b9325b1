"""Build the cost catalog from manually maintained listing rules and price sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.columns import (
    all_matching_labels,
    any_null,
    derive_columns,
    named,
)
from tillbook.functions.money import parse_amount
from tillbook.functions.skus import normalise_catalog_name
from tillbook.schemas import CATALOG, to_ddl

# Zero-based index of each field in a price sheet row: columns A, C, D, G and K.
PRICE_POSITIONS = {"sku_text": 0, "cost": 2, "post_fee": 3, "price": 6, "fac_name": 10}
PRICE_WIDTH = max(PRICE_POSITIONS.values()) + 1
PRICE_AMOUNTS = ("cost", "post_fee", "price")
CATALOG_REQUIRED = ("sku_name", *PRICE_AMOUNTS, "fac_name")

_RULE_FIELD_TYPES = {
    **dict.fromkeys(("sheet", "start_row", "end_row", "fac_name", "use_v2"), "variant"),
    **dict.fromkeys(("rename_cols", "replace_char"), "map<string,string>"),
}
_STRICT_JSON = "map('allowSingleQuotes', 'false')"
_RULE_CHECKS = {
    "bad_sheet": "sheet IS NULL",
    "bad_start_row": "start_row IS NULL",
    "bad_end_row": "end_row IS NULL",
}

# The range join bins rows into blocks, capped at the worksheet row limit so that a mistyped range stays cheap.
_BLOCK_ROWS = 128
_MAX_BLOCK_INDEX = 8191


def parse_rule_fields(listing_rules: DataFrame) -> DataFrame:
    """Parse every rule into typed columns, treating fields of the wrong JSON type as missing.

    Each rule is parsed twice: as strings (`written`) for its values, and as variants to distinguish `3` from `"3"`.
    Values are not taken from the variants, because Spark decodes their text in the machine's default charset.
    """
    # Wrap the JSON in a single-element array to reject trailing content after the object.
    string_schema = (
        f"array<struct<{', '.join(f'{field}:string' for field in _RULE_FIELD_TYPES)}>>"
    )
    raw_expr = (
        f"from_json(concat('[', rule_json, ']'), '{string_schema}', {_STRICT_JSON})"
    )
    typed_expr = f"if(size({raw_expr}) = 1, from_json(rule_json, '{to_ddl(_RULE_FIELD_TYPES)}', {_STRICT_JSON}), NULL)"
    # The `inline` generator stops Spark from re-parsing the JSON in every filter on a field.
    parsed = listing_rules.selectExpr(
        "*", f"inline(array(struct({raw_expr} AS written, {typed_expr} AS typed)))"
    )
    return parsed.select(
        "link_id",
        "rule_json",
        *named(
            sheet=_extract_field("sheet", "STRING", "string"),
            start_row=_extract_field("start_row", "BIGINT", "int"),
            end_row=_extract_field("end_row", "BIGINT", "int"),
            fac_name=_extract_field("fac_name", "STRING", "string"),
            use_v2=f"nvl({_extract_field('use_v2', 'BOOLEAN', 'boolean')}, false)",
            rename_cols=_extract_entries("rename_cols"),
            replace_char=_extract_entries("replace_char"),
        ),
    )


def parse_listing_rules(listing_rules: DataFrame) -> DataFrame:
    """Return valid rules as typed columns, preserving the source order of aliases and replacements."""
    return (
        parse_rule_fields(listing_rules)
        .filter(f"NOT ({' OR '.join(_RULE_CHECKS.values())})")
        .drop("rule_json")
    )


def faulty_listing_rules(listing_rules: DataFrame) -> DataFrame:
    """Return rules that lack a sheet or row range, with their rejection `reasons`."""
    validated = derive_columns(
        parse_rule_fields(listing_rules), reasons=all_matching_labels(_RULE_CHECKS)
    )
    return validated.filter("reasons != ''").select("link_id", "rule_json", "reasons")


def parse_prices(price_rows: DataFrame) -> DataFrame:
    """Replace `cells` with parsed SKU text, cost, postage, price and factory columns."""
    text_exprs = {
        name: f"nullif(get(cells, {position}), '')"
        for name, position in PRICE_POSITIONS.items()
    }
    amount_exprs = {name: parse_amount(text_exprs[name]) for name in PRICE_AMOUNTS}
    return derive_columns(price_rows, **(text_exprs | amount_exprs)).drop("cells")


def join_prices_to_listings(rules: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each price row to every listing whose row range contains it, adding `link_id` and `rule`.

    Including the row block in the join key avoids a per-sheet cross join when many listings share a sheet.
    """
    ranges = rules.filter("start_row < end_row").select(
        "link_id",
        "sheet",
        *named(
            rule="struct(start_row, end_row, fac_name, rename_cols, replace_char)",
            _block=f"explode(sequence({_block_index('start_row')}, {_block_index('end_row - 1')}))",
        ),
    )
    return (
        derive_columns(prices, _block=_block_index("row_idx"))
        .join(ranges, ["sheet", "_block"])
        .filter("row_idx >= rule.start_row AND row_idx < rule.end_row")
        .drop("_block")
    )


def clean_price_rows(
    rules: DataFrame, prices: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Resolve the SKU name and factory of each listing's price rows, and add any rejection `reasons`.

    If any row of a listing lacks a factory, all its rows use the rule's factory. `per` lists the columns that
    identify a sheet version; each version is cleaned independently. A window partition holds at most one sheet.
    """
    partition_keys = ", ".join([*per, "link_id"])
    cleaned = derive_columns(
        join_prices_to_listings(rules, prices),
        sku_name=normalise_catalog_name(
            "sku_text", "rule.rename_cols", "rule.replace_char"
        ),
        fac_name=f"if(bool_or(fac_name IS NULL) OVER (PARTITION BY {partition_keys}), rule.fac_name, fac_name)",
    ).drop("rule")
    checks = {
        "null_field": any_null(CATALOG_REQUIRED),
        "repeated_key": f"count(sku_name) OVER (PARTITION BY {partition_keys}, sku_name) > 1",
    }
    return derive_columns(cleaned, reasons=all_matching_labels(checks))


def get_valid_price_rows(cleaned_prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the catalog, with one valid row per listing and SKU and any `extra_columns`."""
    return cleaned_prices.filter("reasons = ''").select(*CATALOG, *extra_columns)


def get_invalid_price_rows(cleaned_prices: DataFrame) -> DataFrame:
    """Return price rows with a missing required value or a duplicate (listing, SKU name) key."""
    return cleaned_prices.filter("reasons != ''")


def _extract_field(name: str, json_type: str, target_type: str) -> str:
    return f"if(schema_of_variant(typed.{name}) = '{json_type}', try_cast(get(written, 0).{name} AS {target_type}), NULL)"


def _extract_entries(name: str) -> str:
    """Build SQL for an object field's (key, value) pairs. A duplicate key keeps its first position and last value."""
    map_expr = f"from_json(get(written, 0).{name}, 'map<string,string>')"
    last_entry = (
        f"element_at(filter(map_entries({map_expr}), entry -> entry.key = wanted), -1)"
    )
    entries = f"transform(array_distinct(map_keys({map_expr})), wanted -> {last_entry})"
    return f"nvl(if(typed.{name} IS NOT NULL, {entries}, NULL), array())"


def _block_index(row_idx: str) -> str:
    return f"least(greatest({row_idx}, 0) div {_BLOCK_ROWS}, {_MAX_BLOCK_INDEX})"
