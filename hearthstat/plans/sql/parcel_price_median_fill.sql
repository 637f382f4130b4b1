-- Each parcel's price per acre from the finest group of similar parcels of 2010.
-- uses: land_parcel_screening
WITH memberships AS (
    SELECT row_id, wave, p_acre, unnest(range(1, 9))::INT AS fill_level,
        unnest([county, county, county, county, county, county, district, '']) AS place,
        unnest([
            [quality, distance, usage_a, tenure, water_source, topography],
            [quality, distance, tenure, water_source, topography],
            [quality, distance, tenure, topography], [quality, usage_a], [quality], [], [], []
        ]) AS codes
    FROM land_parcel_screening WHERE wave >= 2010 AND NOT outlier
), medians AS (
    SELECT fill_level, place, codes, median(p_acre) AS price, count(*) AS donors
    FROM memberships
    WHERE wave = 2010 AND p_acre IS NOT NULL AND list_count(codes) = len(codes)
    GROUP BY ALL
)
SELECT row_id, wave, arg_min(price, fill_level) AS price_hat,
    min(fill_level) FILTER (price IS NOT NULL) AS fill_level, arg_min(donors, fill_level) AS donors
FROM memberships LEFT JOIN medians USING (fill_level, place, codes)
GROUP BY row_id, wave
