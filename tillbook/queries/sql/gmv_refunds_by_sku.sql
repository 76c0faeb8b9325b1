SELECT period, link_id, sku_name, count(*) AS count, sum(sub_paid)::DECIMAL(18, 4) AS sub_paid,
    sum(refund_fee)::DECIMAL(18, 4) AS refund_fee
FROM costed_orders JOIN season_days USING (order_date)
WHERE NOT fake_trade
GROUP BY ALL
