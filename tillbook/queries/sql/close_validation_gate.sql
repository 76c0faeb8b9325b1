SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed,
    bool_and(violations = 0) OVER () AS may_publish
FROM (
    SELECT 'not_null' AS check_name, sum(null_count) AS violations FROM check_not_null
    UNION ALL SELECT 'unique_keys', count(*) FROM check_unique_keys
    UNION ALL SELECT 'order_totals', count(*) FROM check_order_totals
    UNION ALL SELECT 'catalog_coverage', count(*) FROM check_catalog_coverage
    UNION ALL SELECT 'lifecycle', count(*) FROM check_lifecycle
    UNION ALL SELECT 'bad_sku', count(*) FROM order_quarantine WHERE contains(reasons, 'bad_sku')
    UNION ALL SELECT 'bad_time', count(*) FROM order_quarantine WHERE contains(reasons, 'bad_time')
    UNION ALL SELECT 'line_total', count(*) FROM order_quarantine WHERE contains(reasons, 'line_total')
)
