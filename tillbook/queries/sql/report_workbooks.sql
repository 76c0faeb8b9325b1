WITH reported AS (
    SELECT period, '详情' AS report, 1 AS line, profit::DECIMAL(18, 4) AS amount
    FROM profit_detail JOIN season_days USING (order_date)
    UNION ALL SELECT period, '货款', 1, fac_payment FROM payables_by_sku
    UNION ALL SELECT period, '厂家货款', 1, fac_payment FROM payables_by_factory
    UNION ALL SELECT period, '利润', 1, profit FROM profit_by_sku
    UNION ALL SELECT period, 'GMV退款', 1, sub_paid FROM gmv_refunds_by_sku
    UNION ALL SELECT period, unnest(['详情', '货款', '厂家货款', '利润', 'GMV退款']), NULL, 0 FROM season_days
)
SELECT period, report, count(line) AS row_count, sum(amount)::DECIMAL(18, 4) AS amount FROM reported GROUP BY ALL
