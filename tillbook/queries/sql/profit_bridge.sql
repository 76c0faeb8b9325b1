WITH done AS (
    SELECT order_date, sum(sub_paid) FILTER (NOT fake_trade) AS gmv, sum(refund_fee) FILTER (NOT fake_trade) AS refunds,
        sum(commission_fee) FILTER (NOT fake_trade) AS commission,
        sum(list_sum([credit_buy_fee, plan_fee, freight_insurance_fee, promotion_fee])) FILTER (NOT fake_trade) AS fees,
        sum(fac_payment) FILTER (NOT fake_trade) AS payables, sum(profit) FILTER (fake_trade) AS faked,
        sum(profit) AS earned
    FROM profit_detail
    WHERE trade_done
    GROUP BY order_date
)
SELECT coalesce(order_date, bill_date) AS report_date,
    coalesce(COLUMNS(['gmv', 'refunds', 'commission', 'fees', 'payables']), 0)::DECIMAL(18, 4),
    coalesce(faked, 0)::DECIMAL(18, 2) AS fake_profit, coalesce(earned, 0)::DECIMAL(18, 2) AS profit,
    coalesce(debited, 0)::DECIMAL(18, 4) AS ad_charge,
    (coalesce(earned, 0)::DECIMAL(18, 4) - coalesce(debited, 0))::DECIMAL(18, 4) AS net_profit
FROM done FULL JOIN daily_debits ON order_date = bill_date
