SELECT * EXCLUDE (exact),
    round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2)::DECIMAL(18, 2) AS total_payment
FROM (
    SELECT fac_name, count(*) AS sub_order_count, sum(o.fac_payment)::DECIMAL(18, 4) AS fac_payment,
        sum(sum(o.fac_payment)) OVER () AS exact
    FROM owed_rows o SEMI JOIN shipping_manifest USING (trade_id)
    GROUP BY fac_name
)
