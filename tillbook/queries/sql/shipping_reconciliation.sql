SELECT sub_trade_id, trade_id, order_status, quantity, sku_name, link_id, created_time, express_no, shipping_status,
    refund_status, fake_trade, fac_payment, fac_name
FROM profit_detail SEMI JOIN shipping_manifest USING (trade_id)
