-- Costed sub-orders with their payable and the time, if any, at which their own parcel shipped.
SELECT *, (
    SELECT min(shipped_at) FROM shipping_manifest m
    WHERE m.trade_id = o.trade_id AND m.express_no = o.express_no AND m.express_no != ''
) AS shipped_at
FROM owed_rows o
