SELECT order_week, sub_order_count, settled_count, lags[(settled_count + 1) // 2]::INT AS median_days,
    lags[(95 * settled_count + 99) // 100]::INT AS p95_days, last_bill_days
FROM (
    SELECT date_trunc('week', order_date)::DATE AS order_week, count(*) AS sub_order_count,
        count(first_bill_date) AS settled_count,
        list_sort(list(first_bill_date - order_date), 'ASC', 'NULLS LAST') AS lags,
        max(last_bill_date - order_date)::INT AS last_bill_days
    FROM paid_orders LEFT JOIN settlement_totals USING (sub_trade_id)
    GROUP BY ALL
)
