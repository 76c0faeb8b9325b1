WITH counted AS (
    SELECT l.link_id, sheet, end_row::BIGINT - start_row AS expected_rows,
        (SELECT count(*) FROM listing_price_rows p WHERE p.link_id = l.link_id) AS found_rows,
        (SELECT count(*) FROM cost_catalog c WHERE c.link_id = l.link_id) AS usable_rows
    FROM listing_rules l LEFT JOIN parsed_listing_rules r ON r.link_id = l.link_id
)
SELECT link_id,
    CASE WHEN sheet IS NULL THEN 'bad_rule' WHEN sheet NOT IN (SELECT sheet FROM price_rows) THEN 'no_sheet'
        WHEN expected_rows <= 0 THEN 'empty_range' WHEN found_rows < expected_rows THEN 'missing_rows'
        WHEN usable_rows < found_rows THEN 'faulty_rows' END AS finding,
    expected_rows, found_rows, usable_rows
FROM counted
WHERE sheet IS NULL OR expected_rows <= 0 OR usable_rows < expected_rows
