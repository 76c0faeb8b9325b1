SELECT trade_id, express_no, fac_name,
    CASE WHEN trade_id IN (SELECT trade_id FROM shipping_manifest) THEN 'other_waybill'
        ELSE 'order_missing' END AS finding,
    count(*) AS sub_order_count, sum(fac_payment)::DECIMAL(18, 4) AS fac_payment
FROM owed_rows o ANTI JOIN shipping_manifest USING (trade_id, express_no)
WHERE o.fac_payment != 0
GROUP BY trade_id, express_no, fac_name
