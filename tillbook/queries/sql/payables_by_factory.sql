SELECT period, fac_name, express_no = '' AND order_status NOT IN ('交易关闭', '交易成功') AS on_road, count(*) AS count,
    sum(fac_payment)::DECIMAL(18, 4) AS fac_payment, sum(sub_paid)::DECIMAL(18, 4) AS sub_paid,
    sum(refund_fee)::DECIMAL(18, 4) AS refund_fee
FROM costed_orders JOIN factory_payments USING (sub_trade_id, express_no, fac_name) JOIN season_days USING (order_date)
WHERE NOT fake_trade
GROUP BY ALL
