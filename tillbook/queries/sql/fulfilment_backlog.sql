WITH ordered AS (
    SELECT * FROM costed_orders
    LEFT JOIN (SELECT trade_id, min(shipped_at)::DATE AS ship_day FROM shipping_manifest GROUP BY ALL) USING (trade_id)
    WHERE NOT fake_trade
), days AS (
    SELECT fac_name,
        unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM ordered))::DATE AS day
    FROM (SELECT DISTINCT fac_name FROM ordered)
), judged AS (
    SELECT *, order_date <= day
        AND coalesce(day < ship_day, express_no = '' AND order_status NOT IN ('交易关闭', '交易成功')) AS waits
    FROM days JOIN ordered USING (fac_name)
)
SELECT fac_name, day AS report_date, count(*) FILTER (waits) AS waiting_count,
    coalesce(sum(cost * quantity) FILTER (waits), 0)::DECIMAL(18, 4) AS waiting_cost,
    min(order_date) FILTER (waits) AS oldest_date
FROM judged
GROUP BY fac_name, day
