SELECT link_id, count(DISTINCT trade_id) FILTER (fake_trade) AS order_count,
    sum(sub_paid) FILTER (fake_trade)::DECIMAL(18, 4) AS fake_paid,
    coalesce(sum(commission_fee) FILTER (fake_trade), 0)::DECIMAL(18, 4) AS commission,
    coalesce(sum(list_sum([credit_buy_fee, plan_fee, freight_insurance_fee, promotion_fee])) FILTER (fake_trade),
        0)::DECIMAL(18, 4)
        AS fees,
    coalesce(sum(profit) FILTER (fake_trade), 0)::DECIMAL(18, 2) AS profit,
    fake_paid::DOUBLE / nullif(sum(sub_paid), 0)::DOUBLE AS fake_share
FROM profit_detail
GROUP BY link_id
HAVING bool_or(fake_trade)
