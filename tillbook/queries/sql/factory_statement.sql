WITH owed AS (SELECT * FROM owed_rows WHERE fac_payment != 0),
days AS (
    SELECT fac_name,
        unnest(generate_series(first_day, (SELECT max(order_date) FROM owed), INTERVAL 1 DAY))::DATE AS order_date
    FROM (SELECT fac_name, min(order_date) AS first_day FROM owed GROUP BY fac_name)
)
SELECT fac_name, order_date, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(fac_payment - post_fee), 0)::DECIMAL(18, 4) AS goods,
    coalesce(sum(post_fee), 0)::DECIMAL(18, 4) AS postage,
    coalesce(sum(fac_payment), 0)::DECIMAL(18, 4) AS payable,
    (sum(sum(fac_payment)) OVER (PARTITION BY fac_name ORDER BY order_date))::DECIMAL(18, 4) AS balance
FROM days LEFT JOIN owed USING (fac_name, order_date)
GROUP BY fac_name, order_date
