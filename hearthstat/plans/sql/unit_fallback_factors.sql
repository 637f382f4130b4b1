-- One weight per listed unit.
-- uses: unit_factor_table, entries_by_code
WITH medians AS (
    SELECT unit AS code, median(kg_median) AS middle
    FROM (SELECT DISTINCT unit, crop, kg_median FROM unit_factor_table)
    GROUP BY unit
), units AS (
    SELECT *, CASE
        WHEN code IN (96, 123, 127) THEN 6
        WHEN code IN (97, 124, 128) THEN 3
        WHEN code IN (98, 125, 129) THEN 1
    END AS patch
    FROM entries_by_code LEFT JOIN medians USING (code)
    WHERE kind = 'unit'
)
SELECT code AS unit, term AS unit_name, coalesce(patch, amount, middle) AS kg,
    CASE
        WHEN patch IS NOT NULL THEN 'patch'
        WHEN amount IS NOT NULL THEN 'direct'
        WHEN middle IS NOT NULL THEN 'median'
        ELSE 'none'
    END AS origin
FROM units
