SELECT DISTINCT link_id, sku_name, 4::DECIMAL(18, 4) AS cost, 2::DECIMAL(18, 4) AS post_fee, 7::DECIMAL(18, 4) AS price
FROM catalog_named_orders
