WITH counted AS (
    SELECT 'orders' AS source, count(*) AS row_count,
        count(COLUMNS(['sub_trade_id', 'trade_id', 'sub_paid', 'order_status', 'quantity', 'link_id']))
    FROM sub_orders WHERE payment_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'settlements' AS source, count(*) AS row_count, count(COLUMNS(['sub_trade_id', 'settle_amount']))
    FROM settlements
    UNION ALL BY NAME
    SELECT 'marketing' AS source, count(*) AS row_count, count(COLUMNS(* EXCLUDE (bill_date))) FROM marketing_bills
    UNION ALL BY NAME
    SELECT 'credit_buy' AS source, count(*) AS row_count, count(COLUMNS(['sub_trade_id', 'fee']))
    FROM fee_bills WHERE bill_type = 'credit_buy'
    UNION ALL BY NAME
    SELECT 'freight_insurance' AS source, count(*) AS row_count,
        count(COLUMNS(['sub_trade_id', 'fee', 'category_name']))
    FROM fee_bills WHERE bill_type = 'freight_insurance'
    UNION ALL BY NAME
    SELECT 'site_promotion' AS source, count(*) AS row_count, count(COLUMNS(['sub_trade_id', 'fee', 'promotion_rate']))
    FROM fee_bills WHERE bill_type = 'site_promotion'
    UNION ALL BY NAME
    SELECT 'catalog' AS source, count(*) AS row_count, count(COLUMNS(* EXCLUDE (link_id))) FROM cleaned_price_rows
)
SELECT source, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (source, row_count)) INTO NAME column_name VALUE filled)
