SELECT *
FROM cleaned_price_rows
QUALIFY count(*) OVER (PARTITION BY link_id, sku_name) = 1 AND sku_name IS NOT NULL AND cost IS NOT NULL
    AND post_fee IS NOT NULL AND price IS NOT NULL AND fac_name IS NOT NULL
