"""Cash flow reporting on a cash basis rather than an accrual basis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.money import cast_money, total
from tillbook.operators.bills import filter_ad_debits
from tillbook.operators.relational import with_running_aggregates, union_all
from tillbook.operators.shipping import with_parcel_times


def cash_position(
    bill_lines: DataFrame,
    ad_charges: DataFrame,
    payments: DataFrame,
    manifest: DataFrame,
) -> DataFrame:
    """Return inflows (payouts), outflows (fees, advertising, factory payables) and the running balance per active day.

    Raw lines from `bill_lines` count on their bill date even if they fail validation, because the cash moved
    regardless. A factory payable is due on its parcel's ship date. Undated bills and payables with no ship date
    in the manifest go in a final row with a null `day`, so each column reconciles with its source.
    """
    payables = with_parcel_times(payments.filter("fac_payment != 0"), manifest)
    cash_flows = union_all(
        [
            bill_lines.select(
                "amount",
                *named(
                    day="bill_date",
                    kind="if(source = 'settlements', 'payouts', 'fees')",
                ),
            ),
            filter_ad_debits(ad_charges).select(
                "amount", *named(day="bill_date", kind="'advertising'")
            ),
            payables.select(
                *named(amount="fac_payment", day="date(shipped_at)", kind="'factories'")
            ),
        ]
    )
    agg_exprs = {
        kind: total("amount", f"kind = '{kind}'")
        for kind in ("payouts", "fees", "advertising", "factories")
    }
    daily_totals = derive_columns(
        cash_flows.filter("amount IS NOT NULL").groupBy("day").agg(*named(**agg_exprs)),
        net_flow=cast_money("payouts - fees - advertising - factories"),
    )
    balances = with_running_aggregates(
        daily_totals, [], [F.asc_nulls_last("day")], sums={"balance": "net_flow"}
    )
    return balances.select(*daily_totals.columns, *named(balance=cast_money("balance")))
