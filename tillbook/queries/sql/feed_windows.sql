WITH windows(feed, last_day) AS (
    VALUES ('sub_orders', DATE '2024-12-15'), ('refunds', DATE '2024-12-17'), ('settlements', DATE '2024-12-16'),
        ('marketing_bills', DATE '2024-12-16'), ('fee_bills', DATE '2024-12-16'), ('ad_charges', DATE '2024-12-15')
), dated AS (
    SELECT 'sub_orders' AS feed, paid_at::DATE AS day, sub_paid AS amount FROM timed_rows
    UNION ALL SELECT 'refunds', apply_time::DATE, NULL FROM refunds
    UNION ALL SELECT 'settlements', bill_date, settle_amount FROM settlements
    UNION ALL SELECT 'marketing_bills', bill_date, plan_fee FROM marketing_bills
    UNION ALL SELECT 'fee_bills', bill_date, fee FROM fee_bills
    UNION ALL SELECT 'ad_charges', bill_date, amount FROM ad_charges
)
SELECT w.feed, count(*) FILTER (day BETWEEN DATE '2024-10-19' AND last_day) AS kept_rows,
    count(*) FILTER (day < DATE '2024-10-19') AS early_rows, count(*) FILTER (day > last_day) AS late_rows,
    count(d.feed) FILTER (day IS NULL) AS undated_rows,
    if(w.feed = 'refunds', NULL,
        coalesce(sum(amount) FILTER (day BETWEEN DATE '2024-10-19' AND last_day), 0))::DECIMAL(18, 4)
        AS kept_amount
FROM windows w LEFT JOIN dated d ON d.feed = w.feed
GROUP BY w.feed
