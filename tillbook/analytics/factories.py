"""Factory payables and fulfilment reports, with supporting audits."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.measures import HAS_WAYBILL, ON_ROAD, IS_REAL_ORDER
from tillbook.functions.money import cast_money, total
from tillbook.functions.times import epoch_seconds
from tillbook.operators.relational import (
    exact_quantiles,
    fill_missing_days,
    join_skewed,
    scalar_aggregate,
    with_running_aggregates,
    union_all,
)
from tillbook.operators.shipping import get_first_shipments, with_parcel_times
from tillbook.workspace import materialize, materialize_table

_IS_PAYABLE = "fac_payment != 0"


def factory_statement(payments: DataFrame) -> DataFrame:
    """Return each factory's daily goods and postage payables and running balance, with missing days filled in."""
    daily_totals = (
        payments.filter(_IS_PAYABLE)
        .groupBy("fac_name", "order_date")
        .agg(
            *named(
                units="sum(quantity)",
                postage=total("post_fee"),
                payable=total("fac_payment"),
            )
        )
    )
    return fill_missing_days(daily_totals, "fac_name", "order_date").select(
        "fac_name",
        "order_date",
        "units",
        *named(goods=cast_money("payable - postage")),
        "postage",
        "payable",
        *named(
            balance=cast_money(
                "sum(payable) OVER (PARTITION BY fac_name ORDER BY order_date)"
            )
        ),
    )


def postage_audit(payments: DataFrame) -> DataFrame:
    """Find waybills with a payable whose postage is paid more than once or not at all."""
    has_postage = f"{_IS_PAYABLE} AND post_fee != 0"
    agg_exprs = {
        "sub_order_count": "count(*)",
        "payable_count": f"count_if({_IS_PAYABLE})",
        "charged_count": f"count_if({has_postage})",
        "postage_paid": total("post_fee", has_postage),
        "has_fake": "bool_or(fake_trade)",
    }
    return (
        payments.filter(HAS_WAYBILL)
        .groupBy("express_no")
        .agg(*named(**agg_exprs))
        .filter("payable_count > 0 AND charged_count != 1")
        .select(
            "express_no",
            *named(finding="if(charged_count = 0, 'unpaid', 'repeated')"),
            *agg_exprs,
        )
    )


def unmanifested_payables(payments: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return payables for parcels with no manifest entry matching both order and waybill."""
    parcel_keys = ["trade_id", "express_no"]
    manifest_parcels = manifest.select(*parcel_keys).distinct()
    unmatched_payables = (
        join_skewed(
            payments.filter(_IS_PAYABLE), manifest_parcels, parcel_keys, "left_anti"
        )
        .groupBy(*parcel_keys, "fac_name")
        .agg(*named(sub_order_count="count(*)", fac_payment=total("fac_payment")))
    )
    manifest_orders = derive_columns(
        manifest.select("trade_id").distinct(), finding="'other_waybill'"
    )
    return join_skewed(
        unmatched_payables, manifest_orders, ["trade_id"], "left"
    ).select(
        *parcel_keys,
        "fac_name",
        *named(finding="nvl(finding, 'order_missing')"),
        "sub_order_count",
        "fac_payment",
    )


def payable_audit_sample(payments: DataFrame, num_points: int = 50) -> DataFrame:
    """Draw a monetary-unit sample of sub-orders at evenly spaced points along each factory's cumulative payables.

    The sampling points are the midpoints of `num_points` equal intervals, so the sample is deterministic.
    """
    payables = payments.filter("fac_payment > 0").select(
        "sub_trade_id", "fac_name", "fac_payment"
    )
    running_totals = with_running_aggregates(
        payables, ["fac_name"], ["sub_trade_id"], sums={"reached": "fac_payment"}
    )

    def count_points_up_to(amount: str) -> str:
        return f"(({2 * num_points} * ({amount}) + reached_end) div (2 * reached_end))"

    hits = f"int({count_points_up_to('reached')} - {count_points_up_to('reached - fac_payment')})"
    return running_totals.select(
        *payables.columns, *named(running_total=cast_money("reached"), hits=hits)
    ).filter("hits > 0")


def factory_lead_times(
    costed: DataFrame, manifest: DataFrame, sla_hours: int = 48
) -> DataFrame:
    """Return each factory's exact median and 95th percentile hours from a real sub-order to its own parcel's shipment.

    A sub-order is late if it took more than `sla_hours` to ship, or is overdue: still awaiting shipment that
    long after creation, as of the latest order or shipment. The denominator of `late_share` is shipped plus overdue.
    Sub-orders whose waybill has no ship time in the manifest count only towards `unconfirmed_count`.
    """
    state = first_matching_label(
        {
            "shipped": "shipped_at IS NOT NULL",
            "open": ON_ROAD,
            "unconfirmed": HAS_WAYBILL,
        }
    )
    sub_orders = materialize_table(
        with_parcel_times(costed.filter(IS_REAL_ORDER), manifest).select(
            "fac_name",
            "created_ts",
            *named(state=state, shipped_ts=epoch_seconds("shipped_at")),
        )
    )
    with_as_of_time = sub_orders.withColumn(
        "now", scalar_aggregate(sub_orders, "max(greatest(created_ts, shipped_ts))")
    )
    lead_times = derive_columns(
        with_as_of_time, hours="int(ceil((nvl(shipped_ts, now) - created_ts) / 3600))"
    )
    is_shipped = "state = 'shipped'"
    exceeds_sla = f"hours > {sla_hours}"
    is_overdue = f"state = 'open' AND {exceeds_sla}"
    counts = lead_times.groupBy("fac_name").agg(
        *named(
            shipped_count=f"count_if({is_shipped})",
            overdue_count=f"count_if({is_overdue})",
            unconfirmed_count="count_if(state = 'unconfirmed')",
            late_share=f"avg(int({exceeds_sla})) FILTER (WHERE {is_shipped} OR {is_overdue})",
        )
    )
    quantiles = exact_quantiles(
        lead_times.filter(is_shipped),
        "fac_name",
        "hours",
        {"median_hours": 50, "p95_hours": 95},
    )
    return counts.join(quantiles, "fac_name", "left")


def fulfilment_backlog(costed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each factory's historical daily backlog of real sub-orders placed but not yet shipped.

    Sub-orders with the same backlog interval are pre-aggregated before the interval is exploded into days.
    """
    backlog_end_date = (
        f"nvl(date(shipped_at) - 1, if({ON_ROAD}, DATE'9999-12-31', order_date - 1))"
    )
    backlog_intervals = materialize(
        join_skewed(
            costed.filter(IS_REAL_ORDER),
            get_first_shipments(manifest),
            ["trade_id"],
            "left",
        )
        .groupBy("fac_name", "order_date", *named(waits_until=backlog_end_date))
        .agg(*named(lines="count(*)", goods="sum(cost * quantity)"))
    )
    with_date_range = backlog_intervals.withColumn(
        "days",
        scalar_aggregate(
            backlog_intervals,
            "struct(min(order_date) AS first, max(order_date) AS last)",
        ),
    )
    daily_backlog = derive_columns(
        with_date_range.filter("waits_until >= order_date"),
        report_date="explode(sequence(order_date, least(waits_until, days.last)))",
    )
    factories = with_date_range.select("fac_name", "days").distinct()
    date_spine = derive_columns(
        factories, report_date="explode(sequence(days.first, days.last))"
    )
    return (
        union_all([daily_backlog, date_spine])
        .groupBy("fac_name", "report_date")
        .agg(
            *named(
                waiting_count="nvl(sum(lines), 0)",
                waiting_cost=total("goods"),
                oldest_date="min(order_date)",
            )
        )
    )
