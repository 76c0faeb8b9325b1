SELECT sub_trade_id, trade_id, order_date, order_status, sub_paid, settle_amount
FROM costed_orders JOIN settlement_totals USING (sub_trade_id)
WHERE NOT fake_trade AND express_no = '' AND order_status NOT IN ('交易关闭', '交易成功')
