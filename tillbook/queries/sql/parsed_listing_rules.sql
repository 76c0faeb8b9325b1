WITH objects AS (
    SELECT link_id, try_cast(rule_json AS JSON) AS j FROM listing_rules
)
SELECT link_id, j ->> 'sheet' AS sheet, try_cast(j ->> 'start_row' AS INT) AS start_row,
    try_cast(j ->> 'end_row' AS INT) AS end_row,
    CASE WHEN json_type(j, 'fac_name') = 'VARCHAR' THEN j ->> 'fac_name' END AS fac_name,
    coalesce((j -> 'use_v2')::VARCHAR = 'true', false) AS use_v2,
    CASE WHEN json_type(j, 'rename_cols') = 'OBJECT'
        THEN map_entries((j -> 'rename_cols')::MAP(VARCHAR, VARCHAR)) ELSE [] END AS rename_cols,
    CASE WHEN json_type(j, 'replace_char') = 'OBJECT'
        THEN map_entries((j -> 'replace_char')::MAP(VARCHAR, VARCHAR)) ELSE [] END AS replace_char
FROM objects
WHERE json_type(j, 'sheet') = 'VARCHAR'
    AND json_type(j, 'start_row') IN ('BIGINT', 'UBIGINT') AND json_type(j, 'end_row') IN ('BIGINT', 'UBIGINT')
