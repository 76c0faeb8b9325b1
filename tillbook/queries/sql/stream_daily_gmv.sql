SELECT order_date, link_id, count(*) AS sub_order_count, sum(sub_paid)::DECIMAL(18, 4) AS gmv
FROM (
    SELECT DISTINCT sub_trade_id, link_id, created_at, order_date, sub_paid
    FROM timed_rows ANTI JOIN fake_orders USING (trade_id)
    WHERE COLUMNS(['payment_id', 'sub_trade_id', 'trade_id', 'link_id', 'sub_paid', 'created_at']) IS NOT NULL
)
GROUP BY ALL
