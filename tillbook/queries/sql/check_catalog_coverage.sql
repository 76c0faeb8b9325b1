SELECT link_id, sku_name, count(*) AS sub_order_count, sum(sub_paid)::DECIMAL(18, 4) AS sub_paid,
    link_id IN (SELECT link_id FROM cost_catalog) AS listing_known
FROM catalog_named_orders ANTI JOIN cost_catalog USING (link_id, sku_name)
GROUP BY link_id, sku_name
