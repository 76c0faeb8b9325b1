WITH summed AS (
    SELECT period, link_id, sku_name, express_no = '' AND order_status NOT IN ('交易关闭', '交易成功') AS on_road,
        count(*) AS count, sum(fac_payment) AS exact, sum(sub_paid)::DECIMAL(18, 4) AS sub_paid,
        sum(refund_fee)::DECIMAL(18, 4) AS refund_fee
    FROM costed_orders JOIN factory_payments USING (sub_trade_id, express_no) JOIN season_days USING (order_date)
    WHERE NOT fake_trade
    GROUP BY ALL
)
SELECT period, link_id, sku_name, on_road, count,
    round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2)::DECIMAL(18, 2) AS fac_payment, sub_paid,
    refund_fee
FROM summed
