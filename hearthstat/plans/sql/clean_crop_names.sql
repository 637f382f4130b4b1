-- The standard crop name of every planting and harvest record.
-- uses: entries_by_code, title_cased_names, crop_alias_closure
SELECT r.table_name, r.row_id, t.title_name, coalesce(a.crop, t.title_name) AS crop
FROM (
    SELECT 'planting' AS table_name, row_id, crop, crop_code FROM planting
    UNION ALL SELECT 'harvest', row_id, crop, crop_code FROM harvest
) r
LEFT JOIN entries_by_code c ON c.kind = 'crop' AND c.code = r.crop_code
LEFT JOIN title_cased_names t ON t.raw_name = coalesce(nullif(r.crop, ''), c.term)
LEFT JOIN crop_alias_closure a ON a.term = t.title_name
