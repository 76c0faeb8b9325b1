WITH aged AS (
    SELECT date_trunc('week', order_date)::DATE AS order_week, refund_fee, unnest(range(9))::INT AS week_no,
        floor((refund_day - order_date) / 7) AS age
    FROM paid_orders
    LEFT JOIN (
        SELECT sub_trade_id, min(apply_time)::DATE AS refund_day FROM refunds WHERE refund_status = '退款成功' GROUP BY ALL
    ) USING (sub_trade_id)
)
SELECT order_week, week_no, count(*) AS cohort_size, count(*) FILTER (age <= week_no) AS refunded_count,
    coalesce(sum(refund_fee) FILTER (age <= week_no), 0)::DECIMAL(18, 4) AS refunded_amount,
    refunded_count / cohort_size AS refunded_share
FROM aged
GROUP BY order_week, week_no
