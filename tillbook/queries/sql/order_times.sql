SELECT sub_trade_id, created_at, paid_at, order_date, created_ts FROM timed_rows
