"""Accounting rules for a single sub-order, as SQL expressions over ledger and catalog columns."""

from tillbook.functions.money import round_to_cents, cast_money, amounts_match
from tillbook.schemas import MONEY
from tillbook.vocabulary import CLOSED, NOT_SHIPPED, SUCCEEDED

IS_REAL_ORDER = "NOT fake_trade"
IS_COMPLETED_REAL_ORDER = f"({IS_REAL_ORDER} AND trade_done)"
HAS_WAYBILL = "(express_no != '')"
FINISHED = f"(order_status IN ('{CLOSED}', '{SUCCEEDED}'))"
FULLY_REFUNDED = amounts_match("sub_paid", "refund_fee")

# `shipping_status` comes from the sub-order's successful refund and is null if there is none.
REFUNDED_UNSHIPPED = f"(shipping_status <=> '{NOT_SHIPPED}')"
REFUNDED_SHIPPED = f"coalesce(shipping_status != '{NOT_SHIPPED}', false)"

ON_ROAD = f"(NOT {HAS_WAYBILL} AND {IS_REAL_ORDER} AND NOT {FINISHED})"
TRADE_DONE = f"(settle_amount IS NOT NULL OR ({FINISHED} AND {FULLY_REFUNDED}))"
REAL_REFUND_FEE = cast_money(f"if({HAS_WAYBILL} AND {REFUNDED_SHIPPED}, refund_fee, 0)")
HIGH_REFUND = f"(sub_paid != 0 AND 2 * abs({REAL_REFUND_FEE}) >= abs(sub_paid))"

COMMISSION_FEE = cast_money("sub_paid - refund_fee - settle_amount")
COMMISSION_RATE = (
    f"concat(string((100 * {COMMISSION_FEE}) div nullif(sub_paid, 0)), '%')"
)
REAL_DISCOUNT = round_to_cents("try_divide(sub_paid, price * quantity)")

OWES_FACTORY = f"({HAS_WAYBILL} AND {IS_REAL_ORDER} AND NOT ({REFUNDED_UNSHIPPED} AND {FULLY_REFUNDED}))"
_COST_OVERFLOW_ERROR = "raise_error(printf('the cost %s of SKU %s in listing %s is too large', cost, sku_name, link_id))"
FACTORY_PAYMENT = cast_money(
    f"if({OWES_FACTORY}, nvl(try_cast(cost * quantity + post_fee AS {MONEY}), {_COST_OVERFLOW_ERROR}), 0)"
)

FEES = "(nvl(credit_buy_fee, 0) + nvl(plan_fee, 0) + nvl(freight_insurance_fee, 0) + nvl(promotion_fee, 0))"

# The seller funds a fake order's payment, so only the platform commission affects its proceeds.
PROCEEDS = (
    "nvl(if(fake_trade, settle_amount - sub_paid + refund_fee, settle_amount), 0)"
)
PROFIT = round_to_cents(f"if({TRADE_DONE}, {PROCEEDS} - {FEES} - fac_payment, NULL)")
