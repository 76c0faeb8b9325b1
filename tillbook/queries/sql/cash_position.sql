WITH movements AS (
    SELECT bill_date AS day, amount AS payouts FROM bill_lines WHERE source = 'settlements'
    UNION ALL BY NAME SELECT bill_date AS day, amount AS fees FROM bill_lines WHERE source != 'settlements'
    UNION ALL BY NAME SELECT bill_date AS day, amount AS advertising FROM ad_charges WHERE payment_type = '扣款'
    UNION ALL BY NAME SELECT shipped_at::DATE AS day, nullif(fac_payment, 0) AS factories FROM parcel_rows
), days AS (
    SELECT day, coalesce(sum(COLUMNS(* EXCLUDE (day))), 0)::DECIMAL(18, 4)
    FROM movements
    WHERE coalesce(payouts, fees, advertising, factories) IS NOT NULL
    GROUP BY day
)
SELECT *, (payouts - fees - advertising - factories)::DECIMAL(18, 4) AS net_flow,
    (sum(payouts - fees - advertising - factories) OVER (ORDER BY day NULLS LAST))::DECIMAL(18, 4) AS balance
FROM days
