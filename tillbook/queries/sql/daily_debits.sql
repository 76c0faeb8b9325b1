SELECT bill_date, sum(amount) AS debited
FROM ad_charges
WHERE payment_type = '扣款' AND amount IS NOT NULL AND bill_date IS NOT NULL
GROUP BY bill_date
