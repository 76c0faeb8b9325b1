SELECT shipped_at::DATE AS ship_date, fac_name, count(DISTINCT trade_id) AS order_count, count(*) AS sub_order_count,
    sum(fac_payment)::DECIMAL(18, 4) AS fac_payment
FROM shipped_rows
GROUP BY ALL
