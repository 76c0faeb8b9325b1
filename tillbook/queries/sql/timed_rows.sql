-- Every exported row with its SKU names and its moments.
SELECT *,
    CASE WHEN regexp_full_match(created_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        AND created_time NOT LIKE '0000%' THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS created_at,
    CASE WHEN regexp_full_match(paid_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        AND paid_time NOT LIKE '0000%' THEN try_strptime(paid_time, '%Y-%m-%d %H:%M:%S') END AS paid_at,
    created_at::DATE AS order_date,
    epoch(created_at)::BIGINT AS created_ts
FROM named_rows
