-- The eight prices of every harvest record.
-- uses: named_harvest, household_geography, crop_price_table
SELECT row_id,
    arg_max(p_sell, fineness) FILTER (fineness <= 1) AS p_sell_nation,
    arg_max(p_sell, fineness) FILTER (fineness <= 2) AS p_sell_region,
    arg_max(p_sell, fineness) FILTER (fineness <= 3) AS p_sell_district,
    arg_max(p_sell, fineness) AS p_sell_county,
    arg_max(p_c, fineness) FILTER (fineness <= 1) AS p_c_nation,
    arg_max(p_c, fineness) FILTER (fineness <= 2) AS p_c_region,
    arg_max(p_c, fineness) FILTER (fineness <= 3) AS p_c_district,
    arg_max(p_c, fineness) AS p_c_county,
    arg_max(geo_level, fineness) FILTER (p_c IS NOT NULL) AS finest_level
FROM (
    SELECT row_id, wave, season, crop, unnest([1, 2, 3, 4]) AS fineness,
        unnest(['nation', 'region', 'district', 'county']) AS geo_level,
        unnest(['all', price_region::VARCHAR, district, county]) AS place
    FROM named_harvest LEFT JOIN household_geography USING (wave, hh)
)
LEFT JOIN crop_price_table USING (wave, season, crop, geo_level, place)
GROUP BY row_id
