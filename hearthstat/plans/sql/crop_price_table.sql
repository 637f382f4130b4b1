-- Producer and consumer prices side by side, after donors and patches.
-- uses: producer_prices, consumer_prices, entries_by_term
WITH sold AS (
    SELECT wave, season, crop, geo_level, place, price FROM producer_prices WHERE wave < 2015
    UNION ALL
    SELECT 2015, season, crop, geo_level, place, price FROM producer_prices WHERE wave = 2013
), items AS (
    SELECT maps_to AS crop, first(code ORDER BY row_id) AS code
    FROM codebook WHERE kind = 'food' AND maps_to IS NOT NULL GROUP BY ALL
), bought AS (
    SELECT wave, unnest([1, 2]) AS season, crop, geo_level, place, price
    FROM consumer_prices JOIN items USING (code)
), own AS (
    SELECT wave, season, crop, geo_level, place,
        coalesce(s.price, b.price) AS p_sell, coalesce(b.price, s.price) AS p_c
    FROM sold s FULL JOIN bought b USING (wave, season, crop, geo_level, place)
), offers AS (
    SELECT *, 1 AS precedence FROM own
    UNION ALL
    SELECT wave, season, d.term, geo_level, place, p_sell, p_c, 2
    FROM own JOIN entries_by_term d ON d.kind = 'donor' AND d.maps_to = crop
    WHERE geo_level = 'nation'
    UNION ALL
    SELECT code, 2, term, 'nation', 'all', amount, amount, 3
    FROM codebook
    WHERE kind = 'price_patch' AND code IS NOT NULL AND term IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, term ORDER BY row_id) = 1
)
SELECT * EXCLUDE (precedence) FROM offers
WHERE p_sell IS NOT NULL
QUALIFY precedence = max(precedence) OVER (PARTITION BY wave, season, crop, geo_level, place)
