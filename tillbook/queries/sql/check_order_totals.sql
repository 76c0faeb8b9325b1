SELECT trade_id, count(*) AS line_count, avg(order_paid) AS mean_order_paid,
    coalesce(sum(sub_paid), 0)::DECIMAL(18, 4) AS lines_paid
FROM sub_orders
WHERE trade_id IS NOT NULL
GROUP BY trade_id
HAVING count(order_paid) = 0
    OR abs(sum(order_paid) - count(order_paid)::INT * coalesce(sum(sub_paid), 0)) >= count(order_paid) * 0.0001
