SELECT express_no, count(*) AS sub_order_count,
    first(sub_trade_id ORDER BY created_ts DESC, link_id DESC, sub_trade_id DESC)
        FILTER (shipping_status IS DISTINCT FROM '未发货') AS holder_id,
    sum(post_fee)::DECIMAL(18, 4) AS postage
FROM owed_rows LEFT JOIN successful_refunds USING (sub_trade_id)
WHERE express_no != ''
GROUP BY express_no
