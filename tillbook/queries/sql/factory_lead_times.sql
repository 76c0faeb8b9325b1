WITH timed AS (
    SELECT *, epoch(date_trunc('second', shipped_at)) AS shipped_ts FROM parcel_rows WHERE NOT fake_trade
), waits AS (
    SELECT *, ceil((shipped_ts - created_ts) / 3600)::INT AS hours,
        express_no = '' AND order_status NOT IN ('交易成功', '交易关闭')
            AND max(greatest(created_ts, shipped_ts)) OVER () > created_ts + 48 * 3600 AS overdue
    FROM timed
)
SELECT fac_name, count(hours) AS shipped_count, count(*) FILTER (overdue) AS overdue_count,
    count(*) FILTER (express_no != '' AND hours IS NULL) AS unconfirmed_count,
    count(*) FILTER (hours > 48 OR overdue) / nullif(shipped_count + overdue_count, 0) AS late_share,
    list_sort(list(hours))[(count(hours) + 1) // 2] AS median_hours,
    list_sort(list(hours))[(95 * count(hours) + 99) // 100] AS p95_hours
FROM waits
GROUP BY fac_name
