-- Every raw line of the three bill tables.
SELECT 'settlements' AS source, 'settlements' AS feed, sub_trade_id, settle_amount AS amount, bill_date FROM settlements
UNION ALL SELECT 'marketing_bills', 'marketing', sub_trade_id, plan_fee, bill_date FROM marketing_bills
UNION ALL SELECT 'fee_bills', bill_type, sub_trade_id, fee, bill_date FROM fee_bills
