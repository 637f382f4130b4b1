-- Each household once per design that it belongs to, with where it lived over the waves.
-- uses: companion_rows
SELECT hh, count(*) AS waves,
    unnest(CASE count(*) WHEN 5 THEN ['unbalanced', 'balanced'] ELSE ['unbalanced'] END) AS design,
    CASE
        WHEN avg(urban) = 0 THEN 'rural'
        WHEN avg(urban) = 1 THEN 'urban'
        WHEN avg(urban) > 0 AND avg(urban) < 1 THEN 'migrated'
        ELSE 'unknown'
    END AS location
FROM companion_rows
GROUP BY hh
