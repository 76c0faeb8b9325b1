-- Costed sub-orders with their payable and the time at which their order first shipped.
SELECT *
FROM owed_rows
JOIN (SELECT trade_id, min(shipped_at) AS shipped_at FROM shipping_manifest GROUP BY trade_id) USING (trade_id)
WHERE shipped_at IS NOT NULL
