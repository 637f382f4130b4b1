-- Median food prices at four geographic levels.
-- uses: food_in_kg, household_geography
SELECT wave, code, geo_level, place, median(price) AS price, count(*) AS reports
FROM (
    SELECT wave, code, price,
        unnest(['nation', 'region', 'district', 'county']) AS geo_level,
        unnest(['all', price_region::VARCHAR, district, county]) AS place
    FROM food_in_kg LEFT JOIN household_geography USING (wave, hh)
)
WHERE code IS NOT NULL AND price IS NOT NULL AND place IS NOT NULL
GROUP BY ALL
