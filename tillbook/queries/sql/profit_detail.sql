WITH joined AS (
    SELECT l.* REPLACE (c.sku_name AS sku_name), cost, post_fee, price, c.fac_name, commission_fee, commission_rate,
        fake_trade, real_discount, on_road, real_refund_fee, fac_payment, trade_done,
        CASE WHEN settle_amount IS NULL THEN 0 WHEN fake_trade THEN settle_amount - l.sub_paid + l.refund_fee
            ELSE settle_amount END
            - coalesce(credit_buy_fee, 0) - coalesce(plan_fee, 0) - coalesce(freight_insurance_fee, 0)
            - coalesce(promotion_fee, 0) - fac_payment AS exact
    FROM order_ledger l
    JOIN costed_orders c USING (sub_trade_id)
    JOIN commission_and_discount USING (sub_trade_id)
    JOIN lifecycle_flags USING (sub_trade_id)
    JOIN factory_payments USING (sub_trade_id)
)
SELECT * EXCLUDE (exact),
    if(trade_done, round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2), NULL)::DECIMAL(18, 2) AS profit
FROM joined
