SELECT *
FROM (
    SELECT DISTINCT sub_trade_id, shipping_status, refund_status
    FROM refunds
    WHERE refund_status = '退款成功' AND sub_trade_id IS NOT NULL AND shipping_status IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY sub_trade_id) = 1
