SELECT sub_trade_id, trade_id, order_date, link_id, sku_name, express_no, fac_name, fake_trade, sub_paid, post_fee,
    fac_payment, profit
FROM profit_detail
WHERE order_date BETWEEN DATE '2024-10-19' AND DATE '2024-12-15'
