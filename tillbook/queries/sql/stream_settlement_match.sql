WITH payments AS (
    SELECT DISTINCT sub_trade_id, paid_at::DATE AS paid_date
    FROM timed_rows
    WHERE sub_trade_id IS NOT NULL AND payment_id IS NOT NULL AND paid_at IS NOT NULL
        AND order_status IS DISTINCT FROM '交易关闭'
)
SELECT p.sub_trade_id, paid_date, count(s.settle_amount) AS line_count,
    sum(s.settle_amount)::DECIMAL(18, 4) AS settle_amount,
    CASE WHEN count(s.settle_amount) > 0 THEN 'settled'
        WHEN (SELECT max(bill_date) FROM settlements) > paid_date + 15 THEN 'overdue' ELSE 'waiting' END AS status
FROM payments p LEFT JOIN settlements s
    ON s.sub_trade_id = p.sub_trade_id AND bill_date BETWEEN paid_date AND paid_date + 15
GROUP BY p.sub_trade_id, paid_date
