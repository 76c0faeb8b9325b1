WITH sold AS (SELECT link_id, order_date, sum(sub_paid) AS paid FROM costed_orders WHERE NOT fake_trade GROUP BY ALL),
days AS (
    SELECT link_id, unnest(generate_series(first_day, (SELECT max(order_date) FROM sold), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT link_id, min(order_date) AS first_day FROM sold GROUP BY link_id)
)
SELECT link_id, day AS order_date, coalesce(sum(paid) FILTER (s.order_date = day), 0)::DECIMAL(18, 4) AS gmv,
    coalesce(sum(paid) FILTER (day - s.order_date BETWEEN 0 AND 6), 0)::DECIMAL(18, 4) AS gmv_7d,
    coalesce(sum(paid) FILTER (day - s.order_date BETWEEN 7 AND 13), 0)::DECIMAL(18, 4) AS previous_7d,
    (gmv_7d - previous_7d)::DOUBLE / nullif(previous_7d, 0)::DOUBLE AS growth
FROM days JOIN sold s USING (link_id)
GROUP BY link_id, day
