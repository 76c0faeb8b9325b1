-- What the books set aside from whichever feeds they are given.
WITH judged AS (
    SELECT 'sub_orders' AS source, reasons, sub_paid AS amount FROM judged_rows
    UNION ALL
    SELECT 'uncosted_orders', 'no_catalog_row', sub_paid FROM paid_orders ANTI JOIN costed_orders USING (sub_trade_id)
    UNION ALL
    SELECT 'settlements', 'null_field', settle_amount FROM settlements
    WHERE sub_trade_id IS NULL OR settle_amount IS NULL
    UNION ALL
    SELECT 'marketing_bills', 'null_field', plan_fee FROM marketing_bills
    WHERE sub_trade_id IS NULL OR plan_id IS NULL OR plan_name IS NULL OR plan_fee IS NULL
    UNION ALL
    SELECT 'fee_bills',
        if(bill_type NOT IN ('freight_insurance', 'site_promotion', 'credit_buy'), 'unknown_type', concat_ws(',',
            CASE WHEN sub_trade_id IS NULL OR fee IS NULL OR (bill_type = 'freight_insurance' AND category_name IS NULL)
                OR (bill_type = 'site_promotion' AND promotion_rate IS NULL) THEN 'null_field' END,
            CASE WHEN count(sub_trade_id) OVER (PARTITION BY bill_type, sub_trade_id) > 1 THEN 'repeated_id' END
        )),
        fee
    FROM fee_bills
    UNION ALL
    SELECT 'refunds', 'conflicting_status', NULL FROM refunds ANTI JOIN successful_refunds USING (sub_trade_id)
    WHERE refund_status = '退款成功' AND sub_trade_id IS NOT NULL AND shipping_status IS NOT NULL
)
SELECT source, reasons, count(*) AS row_count, sum(amount)::DECIMAL(18, 4) AS amount
FROM judged
WHERE reasons != ''
GROUP BY ALL
