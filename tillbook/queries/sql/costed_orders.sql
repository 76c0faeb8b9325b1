SELECT sub_trade_id, trade_id, link_id, sku_name, order_date, created_ts, order_status, quantity, sub_paid, refund_fee,
    express_no, cost, post_fee AS catalog_post_fee, price, fac_name,
    EXISTS (SELECT 1 FROM fake_orders f WHERE f.trade_id = o.trade_id) AS fake_trade
FROM catalog_named_orders o JOIN cost_catalog USING (link_id, sku_name)
