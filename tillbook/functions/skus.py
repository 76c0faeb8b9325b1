"""SQL expressions for deriving SKU names from order attributes (`key:value;key:value`) and price sheets."""

from tillbook.functions.columns import strip_whitespace
from tillbook.vocabulary import COLOUR_KEY


def has_valid_attributes(attributes: str) -> str:
    """Check that every segment has a colon and the colour key is present. The result is never null."""
    delimited = f"concat(';', {attributes}, ';')"
    return f"coalesce(contains({delimited}, ';{COLOUR_KEY}:') AND {delimited} NOT RLIKE ';[^:;]*+;', false)"


def extract_colour_name(attributes: str) -> str:
    """Extract the first colour value from a valid attribute string."""
    start = (
        f"instr(concat(';', {attributes}), ';{COLOUR_KEY}:') + {len(COLOUR_KEY) + 1}"
    )
    return _extract_leading_value(f"substring({attributes}, {start})")


def build_full_name(attributes: str) -> str:
    """Join the values of a valid attribute string with `-`, placing the colour last.

    A duplicate key keeps its first position and takes its last value.
    """
    keys = f"array_distinct(transform(split({attributes}, ';'), segment -> substring_index(segment, ':', 1)))"
    ordered_keys = f"array_append(array_remove({keys}, '{COLOUR_KEY}'), '{COLOUR_KEY}')"
    last_value = _extract_leading_value(
        f"substring_index(concat(';', {attributes}), concat(';', name, ':'), -1)"
    )
    return f"array_join(transform({ordered_keys}, name -> {last_value}), '-')"


def normalise_catalog_name(text: str, aliases: str, replacements: str) -> str:
    """Normalise a price sheet SKU name to match the name used in orders.

    Applies any exact-match alias, then each substring replacement in order, and finally strips whitespace.
    `aliases` and `replacements` are arrays of (key, value) structs.
    """
    aliased = f"aggregate({aliases}, {text}, (name, pair) -> if(pair.key = {text}, pair.value, name))"
    replaced = f"aggregate({replacements}, {aliased}, (name, pair) -> replace(name, pair.key, pair.value))"
    return strip_whitespace(replaced)


def _extract_leading_value(text: str) -> str:
    return (
        rf"replace(substring_index(substring_index({text}, ';', 1), ':', 1), '\t', '')"
    )
