SELECT link_id, sku_name, price, units, paid / nullif(units, 0) AS unit_paid, kept / nullif(paid, 0) AS kept_share,
    CASE WHEN kept > 0 THEN unit_paid * owed / kept END AS break_even_price
FROM (
    SELECT link_id, sku_name, price, sum(quantity)::BIGINT AS units, sum(sub_paid)::DOUBLE AS paid,
        sum(fac_payment)::DOUBLE AS owed,
        sum(list_sum([0, settle_amount, -credit_buy_fee, -plan_fee, -freight_insurance_fee, -promotion_fee]))::DOUBLE
            AS kept
    FROM profit_detail
    WHERE trade_done AND NOT fake_trade
    GROUP BY ALL
)
