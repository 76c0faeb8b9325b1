SELECT sub_trade_id, sum(amount) FILTER (source = 'settlements')::DECIMAL(18, 4) AS settled,
    coalesce(sum(amount) FILTER (source != 'settlements'), 0)::DECIMAL(18, 4) AS fees,
    (settled - fees)::DECIMAL(18, 4) AS net_proceeds, count(*) AS bill_rows
FROM bill_lines
WHERE sub_trade_id IS NOT NULL AND amount IS NOT NULL
GROUP BY sub_trade_id
