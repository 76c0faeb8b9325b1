SELECT source, sub_trade_id,
    CASE WHEN paid_rows IS NULL THEN 'unknown' WHEN paid_rows = 0 THEN 'unpaid' ELSE 'quarantined' END AS reason,
    count(*) AS bill_rows, coalesce(sum(amount), 0)::DECIMAL(18, 4) AS amount
FROM bill_lines
ANTI JOIN paid_orders USING (sub_trade_id)
LEFT JOIN (SELECT sub_trade_id, count(payment_id) AS paid_rows FROM sub_orders GROUP BY ALL) USING (sub_trade_id)
WHERE sub_trade_id IS NOT NULL
GROUP BY ALL
