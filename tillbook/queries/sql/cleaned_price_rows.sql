-- Each listing's price rows with their final name and factory, before faulty ones are set aside.
WITH aliased AS (
    SELECT p.* REPLACE (
            if(bool_or(p.fac_name IS NULL) OVER (PARTITION BY link_id), r.fac_name, p.fac_name) AS fac_name
        ),
        replace_char, coalesce([a.value FOR a IN rename_cols IF a.key = sku_text][1], sku_text) AS alias
    FROM listing_price_rows p JOIN parsed_listing_rules r USING (link_id)
)
SELECT link_id,
    regexp_replace(
        list_reduce(
            list_prepend({key: '', value: alias}, replace_char),
            lambda done, pair: {key: '', value: replace(done.value, pair.key, pair.value)}
        ).value,
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    ) AS sku_name,
    cost, post_fee, price, fac_name
FROM aliased
