WITH accepted AS (
    SELECT 'settlements' AS feed, sub_trade_id, settle_amount AS amount FROM settlement_totals
    UNION ALL SELECT 'marketing', sub_trade_id, plan_fee FROM marketing_rollup
    UNION ALL SELECT 'freight_insurance', sub_trade_id, freight_insurance_fee FROM sub_order_fees
    UNION ALL SELECT 'site_promotion', sub_trade_id, promotion_fee FROM sub_order_fees
    UNION ALL SELECT 'credit_buy', sub_trade_id, credit_buy_fee FROM sub_order_fees
), placed AS (
    SELECT feed, sum(amount) AS kept, sum(amount) FILTER (p.trade_id IS NULL) AS no_order,
        sum(amount) FILTER (p.trade_id IS NOT NULL AND c.trade_id IS NULL) AS no_cost,
        sum(amount) FILTER (c.trade_id IS NOT NULL) AS in_detail
    FROM accepted LEFT JOIN paid_orders p USING (sub_trade_id) LEFT JOIN costed_orders c USING (sub_trade_id)
    GROUP BY feed
), feeds(source, feed) AS (
    VALUES ('settlements', 'settlements'), ('marketing_bills', 'marketing'), ('fee_bills', 'freight_insurance'),
        ('fee_bills', 'site_promotion'), ('fee_bills', 'credit_buy')
)
SELECT feed, coalesce(raw, 0)::DECIMAL(18, 4) AS billed, (billed - coalesce(kept, 0))::DECIMAL(18, 4) AS quarantined,
    coalesce(COLUMNS(['no_order', 'no_cost', 'in_detail']), 0)::DECIMAL(18, 4)
FROM feeds
LEFT JOIN (SELECT source, feed, sum(amount) AS raw FROM bill_lines GROUP BY ALL) USING (source, feed)
LEFT JOIN placed USING (feed)
