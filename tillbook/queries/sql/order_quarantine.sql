SELECT sub_trade_id, trade_id, reasons FROM judged_rows WHERE reasons != ''
