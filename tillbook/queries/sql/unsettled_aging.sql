WITH aged AS (SELECT *, max(order_date) OVER () - order_date AS age FROM paid_orders)
SELECT order_status,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 15 THEN '8-15' WHEN age <= 30 THEN '16-30' ELSE '31+' END AS age_band,
    count(*) AS sub_order_count, count(DISTINCT trade_id) AS order_count,
    sum(sub_paid - refund_fee)::DECIMAL(18, 4) AS open_amount, min(order_date) AS oldest_date
FROM aged ANTI JOIN settlement_totals USING (sub_trade_id)
WHERE sub_paid > refund_fee
GROUP BY ALL
