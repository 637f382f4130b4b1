-- Median sale prices of crops at four geographic levels.
-- uses: harvest_in_kg, household_geography
WITH sales AS (
    SELECT *, quantile_cont(price, 0.975) OVER (PARTITION BY wave, season, crop) AS bound
    FROM (SELECT *, value_sells / nullif(sell_kg, 0) AS price FROM harvest_in_kg)
    WHERE crop IS NOT NULL AND price IS NOT NULL
), placed AS (
    SELECT wave, season, crop, price,
        unnest(['nation', 'region', 'district', 'county']) AS geo_level,
        unnest(['all', price_region::VARCHAR, district, county]) AS place
    FROM sales LEFT JOIN household_geography USING (wave, hh)
    WHERE NOT (season = 1 AND wave IN (2009, 2011) AND price > bound + 1e-9 * abs(bound))
)
SELECT wave, season, crop, geo_level, place,
    CASE WHEN median(price) BETWEEN 50 * (1 - 1e-9) AND 10000 * (1 + 1e-9) THEN median(price) END
        AS price,
    count(*) AS reports
FROM placed
WHERE place IS NOT NULL
GROUP BY ALL
