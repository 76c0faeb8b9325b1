WITH queued AS (
    SELECT *, shipping_status IS NOT DISTINCT FROM '未发货' AS unshipped,
        count(*) FILTER (shipping_status IS DISTINCT FROM '未发货') OVER (
            PARTITION BY express_no ORDER BY created_ts DESC, link_id DESC, sub_trade_id DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS shipped_before
    FROM costed_orders LEFT JOIN successful_refunds USING (sub_trade_id)
)
SELECT sub_trade_id, express_no, fac_name,
    if(express_no != '' AND shipped_before = 0, catalog_post_fee, 0)::DECIMAL(18, 4) AS post_fee,
    if(express_no = '' OR fake_trade OR (unshipped AND refund_fee = sub_paid), 0,
        cost * quantity + post_fee)::DECIMAL(18, 4)
        AS fac_payment
FROM queued
