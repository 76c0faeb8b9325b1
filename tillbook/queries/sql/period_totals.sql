WITH owed AS (SELECT period, sum(fac_payment) AS payables FROM payables_by_sku GROUP BY period),
earned AS (SELECT period, sum(profit) AS profit FROM profit_by_sku GROUP BY period),
sold AS (SELECT period, sum(sub_paid) AS g, sum(refund_fee) AS r FROM gmv_refunds_by_sku GROUP BY period)
SELECT period, coalesce(payables, 0)::DECIMAL(18, 2) AS payables, coalesce(profit, 0)::DECIMAL(18, 2) AS profit,
    coalesce(round(g - if(abs(g) % 0.02 = 0.005, g % 0.02, 0), 2), 0)::DECIMAL(18, 2) AS gmv,
    coalesce(round(r - if(abs(r) % 0.02 = 0.005, r % 0.02, 0), 2), 0)::DECIMAL(18, 2) AS refunds
FROM (SELECT DISTINCT period FROM season_days)
LEFT JOIN owed USING (period) LEFT JOIN earned USING (period) LEFT JOIN sold USING (period)
