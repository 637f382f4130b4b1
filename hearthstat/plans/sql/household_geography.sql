-- Each household's district, county and region.
-- uses: first_covers, entries_by_code, entries_by_term
SELECT c.wave, c.hh, d.term AS district,
    CASE WHEN c.wave <= 2011 THEN nullif(c.county, '') ELSE s.maps_to END AS county,
    c.region AS price_region,
    CASE WHEN c.wave <= 2010 AND c.region = 0 THEN 1 ELSE c.region END AS region,
    c.urban, c.cover_rows
FROM first_covers c
JOIN entries_by_code d ON d.kind = 'district' AND d.code = c.district_code
LEFT JOIN entries_by_term s ON s.kind = 'county' AND s.term = upper(c.subcounty)
