SELECT p.*, settle_amount, category_name, freight_insurance_fee, plan_names, plan_fee, promotion_rate, promotion_fee,
    credit_buy_fee, shipping_status, refund_status
FROM paid_orders p
LEFT JOIN settlement_totals USING (sub_trade_id)
LEFT JOIN marketing_rollup USING (sub_trade_id)
LEFT JOIN sub_order_fees USING (sub_trade_id)
LEFT JOIN successful_refunds USING (sub_trade_id)
