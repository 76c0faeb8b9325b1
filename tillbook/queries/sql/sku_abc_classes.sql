WITH sold AS (
    SELECT link_id, sku_name, sum(sub_paid - refund_fee)::DECIMAL(18, 4) AS net_sales
    FROM costed_orders WHERE NOT fake_trade GROUP BY ALL HAVING net_sales > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(net_sales) OVER best_first AS reached,
        sum(net_sales) OVER () AS whole
    FROM sold
    WINDOW best_first AS (ORDER BY net_sales DESC, link_id, sku_name)
)
SELECT * EXCLUDE (reached, whole), reached::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (reached - net_sales) < 80 * whole THEN 'A' WHEN 100 * (reached - net_sales) < 95 * whole THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
