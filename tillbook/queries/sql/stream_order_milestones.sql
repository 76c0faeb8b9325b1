SELECT sub_trade_id, count(DISTINCT exported_at) AS export_count, max(exported_at) AS last_seen,
    min(exported_at) FILTER (payment_id IS NOT NULL) AS paid_seen,
    min(exported_at) FILTER (express_no != '') AS shipped_seen,
    min(exported_at) FILTER (refund_fee > 0) AS refund_seen,
    min(exported_at) FILTER (order_status IN ('交易关闭', '交易成功')) AS finished_seen
FROM order_reexports
WHERE sub_trade_id IS NOT NULL
GROUP BY sub_trade_id
