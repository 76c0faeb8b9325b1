WITH limits AS (
    SELECT fac_name, express_no, greatest(sum(fac_payment), 0) AS owed
    FROM owed_rows SEMI JOIN shipping_manifest USING (trade_id)
    GROUP BY ALL
), totals AS (
    SELECT *, row_number() OVER parcel AS place, least(greatest(sum(amount) OVER parcel, 0), coalesce(owed, 0)) AS cleared
    FROM accepted_invoice_lines LEFT JOIN limits USING (fac_name, express_no)
    WINDOW parcel AS (PARTITION BY fac_name, express_no ORDER BY invoice_date NULLS LAST, invoice_id, line_no)
), steps AS (
    SELECT *, cleared - lag(cleared, 1, 0) OVER (PARTITION BY fac_name, express_no ORDER BY place) AS step FROM totals
)
SELECT invoice_id, fac_name, count(*) AS line_count, sum(amount)::DECIMAL(18, 4) AS billed,
    sum(step)::DECIMAL(18, 4) AS approved, sum(amount - step)::DECIMAL(18, 4) AS held
FROM steps
GROUP BY invoice_id, fac_name
