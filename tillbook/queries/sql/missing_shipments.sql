SELECT trade_id, count(*) AS manifest_rows,
    trade_id IN (SELECT trade_id FROM sub_orders WHERE trade_id IS NOT NULL) AS in_export
FROM shipping_manifest ANTI JOIN costed_orders USING (trade_id)
WHERE trade_id IS NOT NULL
GROUP BY trade_id
