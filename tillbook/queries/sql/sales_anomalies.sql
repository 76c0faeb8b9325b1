WITH counted AS (
    SELECT link_id, order_date, count(DISTINCT trade_id) AS order_count
    FROM paid_orders ANTI JOIN fake_orders USING (trade_id)
    GROUP BY ALL
), expected AS (
    SELECT *, sum(order_count) OVER (PARTITION BY link_id) * sum(order_count) OVER (PARTITION BY order_date)
        / sum(order_count) OVER () AS expected_count
    FROM counted
)
SELECT *, (order_count - expected_count) / sqrt(expected_count) AS score
FROM expected
WHERE order_count >= 2 AND score >= 4
