-- Paid sub-orders under the SKU name that their listing's price sheet uses.
SELECT p.* REPLACE (if(coalesce(use_v2, false), sku_name_v2, sku_name) AS sku_name)
FROM paid_orders p LEFT JOIN parsed_listing_rules USING (link_id)
