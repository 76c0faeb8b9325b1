SELECT sub_trade_id, trade_id, payment_id, sub_paid, coalesce(refund_fee, 0)::DECIMAL(18, 4) AS refund_fee,
    order_status, quantity, sku_name, sku_name_v2, link_id, created_time, created_ts, order_date,
    coalesce(express_no, '') AS express_no
FROM judged_rows
WHERE reasons = '' AND payment_id IS NOT NULL
