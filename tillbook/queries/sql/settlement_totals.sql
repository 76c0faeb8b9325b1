SELECT sub_trade_id, sum(settle_amount)::DECIMAL(18, 4) AS settle_amount, count(*) AS line_count,
    min(bill_date) AS first_bill_date, max(bill_date) AS last_bill_date
FROM settlements
WHERE sub_trade_id IS NOT NULL AND settle_amount IS NOT NULL
GROUP BY sub_trade_id
