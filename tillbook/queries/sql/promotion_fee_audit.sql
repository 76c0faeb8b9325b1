WITH rated AS (
    SELECT sub_trade_id, promotion_rate, promotion_fee,
        CASE WHEN regexp_full_match(promotion_rate, '\d+(\.\d+)?%')
            THEN try_cast(rtrim(promotion_rate, '%') AS DECIMAL(20, 16)) * sub_paid END AS in_cents,
        (round(in_cents - if(abs(in_cents) % 2 = 0.5, in_cents % 2, 0))::DECIMAL(18, 0) * 0.01)::DECIMAL(18, 2)
            AS expected_fee,
        (promotion_fee - expected_fee)::DECIMAL(18, 4) AS difference
    FROM paid_orders JOIN sub_order_fees USING (sub_trade_id)
    WHERE promotion_fee IS NOT NULL
)
SELECT * EXCLUDE (in_cents),
    CASE WHEN difference IS NULL THEN 'unreadable_rate' WHEN difference > 0 THEN 'overcharged'
        ELSE 'undercharged' END AS finding
FROM rated
WHERE difference IS NULL OR abs(difference) > 0.01
