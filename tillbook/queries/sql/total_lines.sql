WITH texts AS (
    SELECT period, regexp_replace(COLUMNS(* EXCLUDE (period))::VARCHAR, '0$', '') FROM period_totals
), advertised AS (
    SELECT coalesce(sum(amount), 0) AS exact
    FROM ad_charges
    WHERE payment_type = '扣款' AND bill_date BETWEEN DATE '2024-10-19' AND DATE '2024-12-15'
)
SELECT period, '总货款' AS report, '总货款: ' || payables AS line FROM texts
UNION ALL SELECT period, '总利润', '总利润: ' || profit FROM texts
UNION ALL SELECT period, '总GMV退款', '总GMV: ' || gmv || ', 总退款: ' || refunds FROM texts
UNION ALL SELECT '2024-10-19To2024-12-15', '广告充值', '广告充值，利润计算未包含这部分支出：'
    || regexp_replace(round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2)::VARCHAR, '0$', '')
FROM advertised
