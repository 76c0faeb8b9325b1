-- Every exported row with its two SKU names.
WITH parted AS (
    SELECT *,
        [split_part(s, ':', 1) FOR s IN string_split(sku_attrs, ';')] AS attr_keys,
        [replace(split_part(s, ':', 2), chr(9), '') FOR s IN string_split(sku_attrs, ';')] AS attr_values,
        len([s FOR s IN string_split(sku_attrs, ';') IF NOT contains(s, ':')]) = 0
            AND list_contains(attr_keys, '颜色分类') AS readable,
        list_append(
            [k FOR k, i IN attr_keys IF k != '颜色分类' AND list_position(attr_keys, k) = i], '颜色分类'
        ) AS name_keys
    FROM sub_orders
)
SELECT * EXCLUDE (attr_keys, attr_values, readable, name_keys),
    CASE WHEN readable THEN attr_values[list_position(attr_keys, '颜色分类')] END AS sku_name,
    CASE WHEN readable THEN array_to_string(
        [list_reverse(attr_values)[list_position(list_reverse(attr_keys), k)] FOR k IN name_keys], '-'
    ) END AS sku_name_v2
FROM parted
