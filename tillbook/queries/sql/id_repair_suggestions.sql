WITH entries AS (
    SELECT 'shipping_manifest' AS source, trade_id, express_no, count(*) AS list_rows
    FROM shipping_manifest GROUP BY ALL
    UNION ALL SELECT 'fake_orders', trade_id, NULL, count(*) FROM fake_orders GROUP BY trade_id
), traced AS (
    SELECT *,
        (SELECT min(o.trade_id) FROM sub_orders o
            WHERE o.trade_id = regexp_replace(e.trade_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
                AS by_id,
        (SELECT if(count(DISTINCT o.trade_id) = 1, min(o.trade_id), NULL) FROM sub_orders o
            WHERE o.express_no = e.express_no AND o.express_no != '') AS by_waybill
    FROM entries e ANTI JOIN sub_orders USING (trade_id)
    WHERE trade_id IS NOT NULL
)
SELECT source, trade_id, express_no, list_rows, coalesce(by_id, by_waybill) AS suggested_id,
    if(by_id IS NULL, 'waybill', 'stripped') AS evidence
FROM traced
WHERE suggested_id IS NOT NULL
