-- Quotients are worked out in whole ten-thousandths, because decimal division here would go through floats.
WITH scaled AS (
    SELECT sub_trade_id, (sub_paid - refund_fee - settle_amount)::DECIMAL(18, 4) AS commission_fee,
        (sub_paid::DECIMAL(30, 4) * 10000)::HUGEINT AS paid,
        nullif((price::DECIMAL(30, 4) * 10000)::HUGEINT * quantity, 0) AS listed,
        abs(100 * paid) // abs(listed) AS whole, 2 * (abs(100 * paid) % abs(listed)) AS twice_rest
    FROM costed_orders LEFT JOIN settlement_totals USING (sub_trade_id)
)
SELECT sub_trade_id, commission_fee,
    ((commission_fee::DECIMAL(30, 4) * 1000000)::HUGEINT // nullif(paid, 0)) || '%' AS commission_rate,
    ((sign(paid * listed) * (whole + (twice_rest + whole % 2 > abs(listed))::INT))::DECIMAL(20, 0)
        * 0.01)::DECIMAL(18, 2) AS real_discount
FROM scaled
