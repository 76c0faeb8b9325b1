SELECT *
FROM agreed_export_rows
QUALIFY row_number() OVER (PARTITION BY sub_trade_id ORDER BY exported_at DESC NULLS LAST) = 1
