SELECT sub_trade_id,
    express_no = '' AND NOT fake_trade AND order_status NOT IN ('交易关闭', '交易成功') AS on_road,
    settle_amount IS NOT NULL OR (order_status IN ('交易关闭', '交易成功') AND refund_fee = sub_paid) AS trade_done,
    (CASE WHEN express_no != '' AND shipping_status != '未发货' THEN refund_fee ELSE 0 END)::DECIMAL(18, 4)
        AS real_refund_fee,
    sub_paid != 0 AND 2 * abs(real_refund_fee) >= abs(sub_paid) AS high_refund
FROM costed_orders
LEFT JOIN settlement_totals USING (sub_trade_id)
LEFT JOIN successful_refunds USING (sub_trade_id)
