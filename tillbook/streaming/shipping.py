"""Streaming shipping views: postage allocation per waybill, and factory payables per ship date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import HAS_WAYBILL, REFUNDED_UNSHIPPED
from tillbook.functions.money import cast_money, total
from tillbook.operators.ledger import LEDGER_ORDER
from tillbook.operators.relational import join_skewed
from tillbook.schemas import MONEY
from tillbook.sinks.store import Release, Store, Table
from tillbook.streaming.changes import ChangeLog
from tillbook.streaming.hot_keys import deduplicate_within_batches
from tillbook.streaming.runner import follow
from tillbook.workspace import materialize, materialize_table

_CLAIM = f"struct({', '.join(LEDGER_ORDER)}, catalog_post_fee)"
_CLAIM_TYPE = f"struct<created_ts:bigint,link_id:string,sub_trade_id:string,catalog_post_fee:{MONEY}>"
_COSTED_FOLDER = "costed_orders"

ACCRUALS = Table(
    "shipped_accruals",
    f"ship_date date, fac_name string, order_count bigint, sub_order_count bigint, fac_payment {MONEY}",
)
_UNMATCHED = ChangeLog(
    "unmatched_shipments", keys={"trade_id": "string"}, values={"ship_date": "date"}
)
_WAYBILL_CLAIMS = ChangeLog(
    "waybill_claims",
    keys={"express_no": "string", "single": "string"},
    values={"sub_order_count": "bigint", "claim": _CLAIM_TYPE},
)


def stream_costed_orders(
    costed: DataFrame, store: Store, files_per_batch: int
) -> DataFrame:
    """Append the `costed` sub-orders not yet stored to a folder in `store`, and read that folder as a stream."""
    folder = f"{store.folder.location}/{_COSTED_FOLDER}"
    schema = costed.schema
    if store.folder.exists(_COSTED_FOLDER):
        costed = costed.join(
            store.spark.read.schema(schema).parquet(folder), "sub_trade_id", "left_anti"
        )
    costed.write.parquet(folder, mode="append")
    return (
        store.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start_waybill_postage_stream(
    costed: DataFrame,
    successful_refunds: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track which costed sub-order is charged each waybill's postage (the holder), reassigning it as newer ones arrive.

    A waybill's state is only its count and holder, regardless of its size. Only rows refunded before
    shipping get their own state, since each retains its own postage while it is newer than the holder.
    """
    unshipped = successful_refunds.filter(REFUNDED_UNSHIPPED).selectExpr(
        "sub_trade_id", "true AS unshipped"
    )
    sub_orders = costed.filter(HAS_WAYBILL).join(
        materialize_table(unshipped), "sub_trade_id", "left"
    )
    claims = (
        derive_columns(
            sub_orders,
            single="explode(if(unshipped, array(NULL, sub_trade_id), array(NULL)))",
        )
        .groupBy("express_no", "single")
        .agg(
            *named(
                sub_order_count="count(*)",
                claim=f"max(if(unshipped AND single IS NULL, NULL, {_CLAIM}))",
            )
        )
    )
    return _WAYBILL_CLAIMS.follow(claims, store, trigger_interval)


def read_waybill_postage(store: Store) -> DataFrame:
    """Return each waybill's sub-order count, holder, and `postage` summed over the holder and newer unshipped rows."""
    claims = _WAYBILL_CLAIMS.read(store)
    waybills = claims.filter("single IS NULL").selectExpr(
        "express_no", "sub_order_count", "claim AS holder"
    )
    unshipped_postage = (
        join_skewed(
            claims.filter("single IS NOT NULL").select("express_no", "claim"),
            waybills,
            ["express_no"],
        )
        .filter("holder IS NULL OR claim > holder")
        .groupBy("express_no")
        .agg(*named(ahead="sum(claim.catalog_post_fee)"))
    )
    return waybills.join(unshipped_postage, "express_no", "left").select(
        "express_no",
        "sub_order_count",
        *named(
            holder_id="holder.sub_trade_id",
            postage=cast_money("nvl(holder.catalog_post_fee, 0) + nvl(ahead, 0)"),
        ),
    )


def start_shipped_payables_stream(
    manifest: DataFrame,
    payments: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `ACCRUALS`: the amount owed to each factory, grouped by each order's earliest ship date.

    An order's state lists its ship dates from the manifest, each with the batch timestamp and the order's
    payables per factory. This state alone determines which accruals a micro-batch reverses and which it posts.
    """
    payables = (
        payments.groupBy("trade_id", "fac_name")
        .agg(*named(sub_order_count="count(*)", fac_payment=total("fac_payment")))
        .groupBy("trade_id")
        .agg(
            *named(
                shares="collect_list(struct(fac_name, sub_order_count, fac_payment))"
            )
        )
    )
    shipments = deduplicate_within_batches(
        manifest.selectExpr("trade_id", "date(shipped_at) AS ship_date")
    ).dropna()
    # In a stream, current_timestamp() is the time the micro-batch was first planned, so it is stable across replays.
    events = derive_columns(
        shipments.join(materialize_table(payables), "trade_id", "left"),
        batch="current_timestamp()",
    )
    order_state = events.groupBy("trade_id").agg(
        *named(seen="collect_set(struct(ship_date, batch, shares))")
    )
    previous_entry_sql = (
        "array_min(filter(seen, sighting -> sighting.batch < array_max(seen.batch)))"
    )
    adjustments = order_state.select(
        "trade_id", *named(booked="array_min(seen)", taken_back=previous_entry_sql)
    )
    return follow(
        adjustments,
        store,
        ACCRUALS.name,
        partial(_update_accruals, store),
        trigger_interval,
    )


def read_unmatched_shipments(store: Store) -> DataFrame:
    """Return the shipped orders excluded from `ACCRUALS` because they had no matching factory payment records."""
    return _UNMATCHED.read(store)


def _update_accruals(store: Store, release: Release, moves: DataFrame) -> None:
    """Apply a micro-batch's postings and reversals to the accruals, which are bounded at one row per date and factory."""
    moves = materialize(moves)
    unmatched = moves.filter("booked.shares IS NULL").select(
        "trade_id", "booked.ship_date"
    )
    _UNMATCHED.append(store, unmatched, release.number)
    entries = (
        moves.selectExpr("explode(map(1, booked, -1, taken_back)) AS (sign, entry)")
        .selectExpr(
            "sign", "entry.ship_date", "1L AS order_count", "inline(entry.shares)"
        )
        .unionByName(derive_columns(release.read(ACCRUALS), sign="1"))
    )
    accruals = entries.groupBy("ship_date", "fac_name").agg(
        *named(
            order_count="sum(sign * order_count)",
            sub_order_count="sum(sign * sub_order_count)",
            fac_payment=total("sign * fac_payment"),
        )
    )
    release.replace(ACCRUALS, accruals.filter("sub_order_count > 0"))
