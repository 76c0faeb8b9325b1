SELECT sub_trade_id,
    CASE WHEN sub_paid IS NULL THEN 'no_order' WHEN refund_fee > sub_paid THEN 'over_refund'
        WHEN refund_fee > 0 AND shipping_status IS NULL THEN 'no_record'
        WHEN refund_fee = 0 AND shipping_status IS NOT NULL THEN 'no_amount' END AS finding,
    sub_paid, refund_fee, shipping_status
FROM paid_orders FULL JOIN successful_refunds USING (sub_trade_id)
WHERE finding IS NOT NULL
