-- One row per sub-order and export, where the export shows the sub-order in only one way.
SELECT *
FROM (SELECT *, NULL::TIMESTAMP AS exported_at FROM sub_orders UNION SELECT * FROM order_reexports)
WHERE sub_trade_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY sub_trade_id, exported_at) = 1
