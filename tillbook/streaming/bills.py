"""Streaming billing views: sub-order balances and the settlement status of each payment."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import (
    any_null,
    derive_columns,
    first_matching_label,
    named,
)
from tillbook.functions.money import cast_money, total
from tillbook.functions.times import parse_timestamp
from tillbook.operators.orders import IS_PAID
from tillbook.operators.relational import scalar_aggregate, union_all
from tillbook.schemas import MONEY
from tillbook.sinks.store import Store
from tillbook.streaming.changes import ChangeLog
from tillbook.streaming.runner import start
from tillbook.vocabulary import CLOSED

SETTLEMENT_DAYS = 15
QUARANTINE_FOLDER = "quarantine/bill_lines"

BALANCES = ChangeLog(
    "sub_order_balances",
    keys={"sub_trade_id": "string"},
    values={
        "settled": MONEY,
        "fees": MONEY,
        "net_proceeds": MONEY,
        "bill_rows": "bigint",
    },
)
_MATCHES = ChangeLog(
    "settlement_matches",
    keys={"sub_trade_id": "string", "paid_date": "date"},
    values={"line_count": "bigint", "settle_amount": MONEY, "latest_bill": "date"},
)


def start_balance_streams(
    lines: DataFrame, store: Store, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain `BALANCES` from a `bill_lines` stream. A second query quarantines lines with no id or amount."""
    is_incomplete = any_null(["sub_trade_id", "amount"])
    totals = (
        lines.filter(f"NOT {is_incomplete}")
        .groupBy("sub_trade_id")
        .agg(
            *named(
                settled=cast_money("sum(if(source = 'settlements', amount, NULL))"),
                fees=total("if(source != 'settlements', amount, NULL)"),
                bill_rows="count(*)",
            )
        )
    )
    invalid_df = derive_columns(lines.filter(is_incomplete), reasons="'null_field'")
    quarantine = invalid_df.writeStream.format("parquet").option(
        "path", f"{store.folder.location}/{QUARANTINE_FOLDER}"
    )
    return [
        BALANCES.follow(
            derive_columns(totals, net_proceeds=cast_money("settled - fees")),
            store,
            trigger_interval,
        ),
        start(quarantine, store, "faulty_bill_lines", trigger_interval),
    ]


def start_settlement_stream(
    orders: DataFrame,
    settlements: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Match each payment to settlement lines dated within the next `SETTLEMENT_DAYS`, regardless of arrival order.

    Spark keeps one state row per sub-order and block of days. It holds a bitmask of the days the sub-order was
    paid, plus the count and sum of the lines in each day's settlement window. Duplicate rows therefore add no state,
    and a micro-batch updates only its own sub-orders. A row with a null id tracks the latest bill date overall.
    Amounts are summed as integer ten-thousandths, which need a quarter of the space of decimal sums.
    """
    block_days = SETTLEMENT_DAYS + 1

    def floor_to_block(day: str) -> str:
        return f"{day} - pmod(unix_date({day}), {block_days})"

    payments = orders.filter(
        f"sub_trade_id IS NOT NULL AND {IS_PAID} AND NOT order_status <=> '{CLOSED}'"
    ).select("sub_trade_id", *named(paid_on=f"date({parse_timestamp('paid_time')})"))
    candidate_blocks = f"array_distinct(array({floor_to_block('bill_date')}, {floor_to_block(f'bill_date - {SETTLEMENT_DAYS}')}))"
    lines = derive_columns(
        settlements.dropna(),
        units="bigint(settle_amount * 10000)",
        block=f"explode({candidate_blocks})",
    )
    events = union_all(
        [
            derive_columns(payments.dropna(), block=floor_to_block("paid_on")),
            lines,
            settlements.select("bill_date"),
        ]
    )
    window_amounts = [
        f"if(bill_date BETWEEN block + {day} AND block + {day + SETTLEMENT_DAYS}, units, NULL)"
        for day in range(block_days)
    ]
    block_state = events.groupBy("sub_trade_id", "block").agg(
        *named(
            paid_days="bit_or(shiftleft(1, datediff(paid_on, block)))",
            line_counts=f"array({', '.join(f'count({amount})' for amount in window_amounts)})",
            amounts=f"array({', '.join(f'sum({amount})' for amount in window_amounts)})",
            latest_bill="max(bill_date)",
        )
    )
    daily_state = derive_columns(
        block_state, day=f"explode(sequence(0, {block_days - 1}))"
    )
    matches = derive_columns(
        daily_state.filter(
            "bit_get(paid_days, day) = 1 OR (sub_trade_id IS NULL AND day = 0)"
        ),
        paid_date="block + day",
        line_count="line_counts[day]",
        settle_amount=cast_money("amounts[day] * 0.0001"),
    )
    return _MATCHES.follow(matches, store, trigger_interval)


def read_settlement_matches(store: Store) -> DataFrame:
    """Return each payment as `settled`, `waiting`, or `overdue` (unsettled once any bill is dated past its deadline).

    The status is computed at read time, so no rows are rewritten as the latest bill date advances.
    """
    statuses = {
        "settled": "line_count > 0",
        "overdue": f"latest_bill > paid_date + {SETTLEMENT_DAYS}",
    }
    latest_bill = scalar_aggregate(
        _MATCHES.read(store).filter("sub_trade_id IS NULL"), "max(latest_bill)"
    )
    matches = (
        _MATCHES.read(store)
        .filter("sub_trade_id IS NOT NULL")
        .withColumn("latest_bill", latest_bill)
    )
    return derive_columns(
        matches, status=first_matching_label(statuses, otherwise="waiting")
    ).drop("latest_bill")
