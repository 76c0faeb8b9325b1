WITH changes AS (
    SELECT sub_trade_id, exported_at,
        {order_status: order_status, refund_fee: coalesce(refund_fee, 0)::DECIMAL(18, 4),
            express_no: coalesce(express_no, '')}
            AS state
    FROM agreed_export_rows
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sub_trade_id ORDER BY exported_at NULLS FIRST)
)
SELECT sub_trade_id, (row_number() OVER oldest_first)::INT AS version_no, state.*, exported_at AS valid_from,
    lead(exported_at) OVER oldest_first AS valid_to, lead(exported_at) OVER oldest_first IS NULL AS is_current
FROM changes
WINDOW oldest_first AS (PARTITION BY sub_trade_id ORDER BY exported_at NULLS FIRST)
