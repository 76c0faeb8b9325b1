SELECT '详情-发货视角' AS report, count(*) AS row_count, coalesce(sum(fac_payment), 0)::DECIMAL(18, 4) AS amount
FROM shipping_reconciliation
UNION ALL
SELECT '详情-发货视角-厂家货款', count(*), coalesce(sum(fac_payment), 0)::DECIMAL(18, 4) FROM shipped_payables
