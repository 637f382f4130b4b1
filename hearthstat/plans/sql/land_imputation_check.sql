-- Imputed against stated land prices and values.
-- uses: carried_parcel_prices
WITH priced AS (
    SELECT wave || CASE WHEN wave = price_wave THEN '_in' ELSE '_out' END AS trial,
        p_acre, sell_value, land_size,
        price_hat * CASE WHEN wave = price_wave THEN 1 ELSE 0.709890102 / 0.77845969 END AS price
    FROM carried_parcel_prices WHERE wave <= 2010
), pairs AS (
    SELECT trial, 'price' AS measure, p_acre AS a, price AS b FROM priced
    UNION ALL SELECT trial, 'value', sell_value, land_size * price FROM priced
), expected AS (
    SELECT trial, unnest(['price', 'value']) AS measure
    FROM (SELECT unnest(['2009_in', '2010_in', '2009_out']) AS trial)
)
SELECT trial, measure, count(a) AS n,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation,
    avg(a) AS mean_reported, avg(b) AS mean_imputed,
    median(a) AS median_reported, median(b) AS median_imputed
FROM expected LEFT JOIN (SELECT * FROM pairs WHERE a + b IS NOT NULL) USING (trial, measure)
GROUP BY ALL
