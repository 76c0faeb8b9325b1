WITH billed AS (
    SELECT b.*, sub_paid, refund_fee, profit, row_number() OVER (PARTITION BY plan_id, sub_trade_id) = 1 AS counts
    FROM marketing_bills b JOIN profit_detail USING (sub_trade_id)
    WHERE NOT fake_trade AND plan_id IS NOT NULL AND plan_name IS NOT NULL AND b.plan_fee IS NOT NULL
)
SELECT plan_id, first(plan_name ORDER BY bill_date DESC NULLS LAST, plan_name) AS plan_name,
    sum(plan_fee)::DECIMAL(18, 4) AS plan_fee, count(*) FILTER (counts) AS sub_order_count,
    sum(sub_paid) FILTER (counts)::DECIMAL(18, 4) AS gmv, sum(refund_fee) FILTER (counts)::DECIMAL(18, 4) AS refunds,
    coalesce(sum(profit) FILTER (counts), 0)::DECIMAL(18, 2) AS profit,
    sum(billed.plan_fee)::DOUBLE / nullif(gmv, 0)::DOUBLE AS fee_share
FROM billed
GROUP BY plan_id
