-- Owned parcels with price per acre, clean categories, place and an outlier flag.
-- uses: household_geography
WITH sized AS (
    SELECT *, coalesce(size_gps, size_reported) AS land_size,
        nullif(sell_value, 0) / nullif(land_size, 0) AS p_acre,
        nullif(sell_value, 0) / nullif(rent_1year, 0) AS value_to_rent
    FROM parcels WHERE owned
), bounds AS (
    SELECT wave, quantile_cont(land_size, 0.99) AS largest,
        quantile_cont(p_acre, 0.05) AS cheapest, quantile_cont(p_acre, 0.95) AS dearest,
        quantile_cont(value_to_rent, 0.05) AS lowest, quantile_cont(value_to_rent, 0.95) AS highest
    FROM sized WHERE wave <= 2010 GROUP BY ALL
)
SELECT row_id, wave, hh, district, county, land_size, sell_value, p_acre, value_to_rent,
    coalesce(
        land_size > largest + 1e-9 * abs(largest)
        OR p_acre NOT BETWEEN cheapest - 1e-9 * abs(cheapest) AND dearest + 1e-9 * abs(dearest)
        OR value_to_rent NOT BETWEEN lowest - 1e-9 * abs(lowest) AND highest + 1e-9 * abs(highest),
        false
    ) AS outlier,
    distance, nullif(tenure, 6) AS tenure, nullif(usage_a, 96) AS usage_a,
    nullif(usage_b, 96) AS usage_b, quality, water_source,
    CASE topography WHEN 6 THEN NULL WHEN 4 THEN 3 ELSE topography END AS topography, certificate
FROM sized LEFT JOIN bounds USING (wave) LEFT JOIN household_geography USING (wave, hh)
