-- Each place's food prices relative to the nation's, weighted by the national food budget.
-- uses: consumer_prices
WITH items AS (
    SELECT wave, code,
        sum(coalesce(purch_value, 0) + coalesce(away_value, 0)
            + coalesce(own_value, 0) + coalesce(gift_value, 0)) AS spent
    FROM consumption WHERE basket = 'food' AND code IS NOT NULL
    GROUP BY wave, code HAVING spent > 0
), budget AS (
    SELECT wave, code, spent / sum(spent) OVER (PARTITION BY wave) AS weight FROM items
)
SELECT wave, here.geo_level, here.place, count(*) AS items, sum(weight) AS coverage,
    pow(product(pow(here.price / nation.price, weight)), 1 / sum(weight)) AS price_index
FROM consumer_prices here
    JOIN consumer_prices nation USING (wave, code)
    JOIN budget USING (wave, code)
WHERE here.geo_level <> 'nation' AND nation.geo_level = 'nation'
    AND here.price > 0 AND nation.price > 0
GROUP BY ALL
