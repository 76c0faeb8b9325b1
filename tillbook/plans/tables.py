"""Output table definitions, including the sort order of each report."""

from tillbook.operators.ledger import LEDGER_ORDER
from tillbook.schemas import CATALOG as CATALOG_COLUMNS
from tillbook.schemas import CENTS, to_ddl
from tillbook.schemas import DETAIL as DETAIL_COLUMNS
from tillbook.sinks.store import Table

_BY_PERIOD = ("period",)

LEDGER = Table("ledger", order_by=LEDGER_ORDER, descending=True)
DETAIL = Table(
    "detail",
    to_ddl(DETAIL_COLUMNS),
    partition_by=("order_date",),
    options={"compression": "zstd"},
)
COMPLETED_UNSHIPPED = Table("done_but_unshipped")

PAYABLES_BY_SKU = Table(
    "payables_by_sku",
    partition_by=_BY_PERIOD,
    order_by=("on_road", "count", "link_id", "sku_name"),
    descending=True,
)
PAYABLES_BY_FACTORY = Table(
    "payables_by_factory", partition_by=_BY_PERIOD, order_by=("fac_name", "on_road")
)
PROFIT_BY_SKU = Table(
    "profit_by_sku",
    partition_by=_BY_PERIOD,
    order_by=("link_id", "sku_name"),
    descending=True,
)
GMV_REFUNDS_BY_SKU = Table(
    "gmv_refunds_by_sku",
    partition_by=_BY_PERIOD,
    order_by=("link_id", "count", "sku_name"),
    descending=True,
)

TOTAL_AMOUNTS = dict.fromkeys(
    ("payables", "profit", "gmv", "refunds", "ad_charge"), CENTS
)
TOTALS = Table(
    "totals", to_ddl({"period": "string", "detail_rows": "bigint", **TOTAL_AMOUNTS})
)
TOTAL_LINES = Table(
    "total_lines",
    "period string, total string, line string",
    partition_by=("period", "total"),
    order_by=("line",),
    format="text",
)

# Quote all values and disable trimming so names with spaces, commas, quotes or line breaks round-trip unchanged.
CATALOG_TEMPLATE = Table(
    "catalog_template",
    to_ddl(
        {
            column: data_type
            for column, data_type in CATALOG_COLUMNS.items()
            if column != "fac_name"
        }
    ),
    order_by=("link_id", "sku_name"),
    format="csv",
    options={
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def get_quarantine_table(source: str, by_period: bool = False) -> Table:
    """Return the quarantine table for rows rejected from `source`. Archives partition it by closed period."""
    return Table(f"quarantine/{source}", partition_by=_BY_PERIOD if by_period else ())
