SELECT source, key_id, sku_name, count(*) AS row_count
FROM (
    SELECT 'orders' AS source, sub_trade_id AS key_id, '' AS sku_name FROM sub_orders
    UNION ALL
    SELECT bill_type, sub_trade_id, '' FROM fee_bills
    WHERE bill_type IN ('credit_buy', 'freight_insurance', 'site_promotion')
    UNION ALL
    SELECT 'refunds', sub_trade_id, '' FROM refunds
    WHERE refund_status = '退款成功' AND shipping_status IS NOT NULL GROUP BY sub_trade_id, shipping_status
    UNION ALL
    SELECT 'catalog', link_id, sku_name FROM cleaned_price_rows
)
WHERE key_id IS NOT NULL AND sku_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
