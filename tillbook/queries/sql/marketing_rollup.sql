SELECT sub_trade_id, string_agg(DISTINCT plan_name, '|' ORDER BY plan_name) AS plan_names,
    sum(plan_fee)::DECIMAL(18, 4) AS plan_fee
FROM marketing_bills
WHERE sub_trade_id IS NOT NULL AND plan_id IS NOT NULL AND plan_name IS NOT NULL AND plan_fee IS NOT NULL
GROUP BY sub_trade_id
