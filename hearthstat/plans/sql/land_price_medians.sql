-- Median prices per acre of each cell of alike parcels and of each place.
-- uses: land_parcel_screening
SELECT wave, geo_level, cell, median(p_acre) AS price, count(*) AS reports
FROM (
    SELECT wave, p_acre, unnest(['nation', 'district', 'county', 'traits']) AS geo_level,
        unnest(['all', district, county, CASE wave
            WHEN 2009 THEN format('{}|{}|{}|{}|{}|{}|{}',
                district, county, quality, usage_a, tenure, topography, certificate)
            ELSE format('{}|{}|{}|{}|{}|{}|{}',
                county, quality, distance, usage_a, tenure, water_source, topography)
        END]) AS cell
    FROM land_parcel_screening
    WHERE wave <= 2010 AND NOT outlier AND p_acre IS NOT NULL
)
WHERE cell IS NOT NULL
GROUP BY ALL
