WITH items AS (
    SELECT fac_name, express_no, 'goods' AS charge_type, sku_name, quantity, fac_payment - post_fee AS amount
    FROM owed_rows WHERE fac_payment != 0
    UNION ALL
    SELECT fac_name, express_no, 'postage', '', 0, post_fee FROM owed_rows WHERE fac_payment != 0 AND post_fee != 0
), booked AS (
    SELECT fac_name, express_no, charge_type, sku_name, sum(quantity) AS units, sum(amount) AS amount
    FROM items GROUP BY ALL
), invoiced AS (
    SELECT fac_name, express_no, charge_type, if(charge_type = 'goods', sku_name, '') AS sku_name,
        sum(if(charge_type = 'goods', quantity, 0)) AS units, sum(amount) AS amount
    FROM accepted_invoice_lines GROUP BY 1, 2, 3, 4
)
SELECT fac_name, express_no, charge_type, sku_name,
    coalesce(b.units, 0)::BIGINT AS book_quantity, coalesce(i.units, 0)::BIGINT AS invoiced_quantity,
    coalesce(b.amount, 0)::DECIMAL(18, 4) AS book_amount, coalesce(i.amount, 0)::DECIMAL(18, 4) AS invoiced_amount,
    (invoiced_amount - book_amount)::DECIMAL(18, 4) AS difference,
    CASE WHEN book_quantity = invoiced_quantity AND abs(difference) < 0.01 THEN 'matched'
        WHEN i.amount IS NULL THEN 'not_invoiced' WHEN b.amount IS NULL THEN 'not_in_books'
        WHEN book_quantity != invoiced_quantity THEN 'quantity' ELSE 'amount' END AS finding
FROM booked b FULL JOIN invoiced i USING (fac_name, express_no, charge_type, sku_name)
