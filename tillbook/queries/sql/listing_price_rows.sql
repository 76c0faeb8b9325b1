WITH priced AS (
    SELECT *, [
        CASE WHEN regexp_full_match(c, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(c AS DECIMAL(18, 4)) END
        FOR c IN cells
    ] AS amounts
    FROM price_rows
)
SELECT link_id, row_idx, r.sheet, nullif(cells[1], '') AS sku_text, amounts[3] AS cost, amounts[4] AS post_fee,
    amounts[7] AS price, nullif(cells[11], '') AS fac_name
FROM parsed_listing_rules r
JOIN priced p ON p.sheet = r.sheet AND row_idx >= start_row AND row_idx < end_row
