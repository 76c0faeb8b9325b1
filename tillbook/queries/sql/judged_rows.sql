-- Every exported row with the reasons against it; the empty text if there are none.
SELECT *, concat_ws(',',
    CASE WHEN sku_name IS NULL THEN 'bad_sku' END,
    CASE WHEN created_at IS NULL THEN 'bad_time' END,
    CASE WHEN count(sub_trade_id) OVER (PARTITION BY sub_trade_id) > 1 THEN 'repeated_id' END,
    CASE WHEN (abs(goods_fee + buyer_post_fee - total_fee) < 0.0001) IS NOT TRUE THEN 'line_total' END,
    CASE WHEN trade_id IN (SELECT trade_id FROM check_order_totals) THEN 'order_total' END,
    CASE WHEN payment_id IS NOT NULL AND (sub_trade_id IS NULL OR trade_id IS NULL OR sub_paid IS NULL
        OR order_status IS NULL OR quantity IS NULL OR link_id IS NULL) THEN 'null_field' END
) AS reasons
FROM timed_rows
