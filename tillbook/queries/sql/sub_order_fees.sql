WITH single AS (
    SELECT * FROM fee_bills QUALIFY count(*) OVER (PARTITION BY bill_type, sub_trade_id) = 1
)
SELECT sub_trade_id,
    max(category_name) FILTER (bill_type = 'freight_insurance') AS category_name,
    max(fee) FILTER (bill_type = 'freight_insurance') AS freight_insurance_fee,
    max(promotion_rate) FILTER (bill_type = 'site_promotion') AS promotion_rate,
    max(fee) FILTER (bill_type = 'site_promotion') AS promotion_fee,
    max(fee) FILTER (bill_type = 'credit_buy') AS credit_buy_fee
FROM single
WHERE sub_trade_id IS NOT NULL AND fee IS NOT NULL AND (bill_type = 'credit_buy'
    OR (bill_type = 'freight_insurance' AND category_name IS NOT NULL)
    OR (bill_type = 'site_promotion' AND promotion_rate IS NOT NULL))
GROUP BY sub_trade_id
