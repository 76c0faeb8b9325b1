SELECT express_no, if(charged_count = 0, 'unpaid', 'repeated') AS finding, * EXCLUDE (express_no)
FROM (
    SELECT express_no, count(*) AS sub_order_count, count(*) FILTER (fac_payment != 0) AS payable_count,
        count(*) FILTER (fac_payment != 0 AND post_fee != 0) AS charged_count,
        coalesce(sum(post_fee) FILTER (fac_payment != 0), 0)::DECIMAL(18, 4) AS postage_paid,
        bool_or(fake_trade) AS has_fake
    FROM owed_rows
    GROUP BY express_no
)
WHERE payable_count > 0 AND charged_count != 1
