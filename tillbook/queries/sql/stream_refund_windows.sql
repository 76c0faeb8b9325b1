SELECT link_id, time_bucket(INTERVAL 6 HOUR, apply_time) - to_hours(hours_back) AS window_start,
    count(DISTINCT sub_trade_id) AS requested,
    count(DISTINCT sub_trade_id) FILTER (shipping_status != '未发货') AS after_shipping,
    after_shipping >= 3 AND 4 * after_shipping >= 3 * requested AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM refunds) JOIN paid_orders USING (sub_trade_id)
WHERE apply_time IS NOT NULL
GROUP BY link_id, window_start
