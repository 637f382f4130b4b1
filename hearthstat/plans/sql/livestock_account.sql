-- Each household's livestock revenue, cost, profit and wealth.
-- uses: livestock_prices
WITH animals AS (
    SELECT wave, hh, sum(head * p_sold) AS stock,
        sum(CASE WHEN wave <= 2010 THEN sold_value ELSE sold * p_sold END * CASE
            WHEN size_class = 'small' AND wave <= 2011 THEN 2
            WHEN size_class = 'poultry' AND wave <= 2010 THEN 4
            ELSE 1
        END) AS sales
    FROM herds LEFT JOIN livestock_prices USING (wave, size_class, species)
    GROUP BY ALL
), records AS (
    SELECT wave, hh,
        sum(CASE wave
            WHEN 2009 THEN 12 * month_sales
            WHEN 2010 THEN 12 * list_sum([month_sales, month_c])
            ELSE list_sum([meat_sold, milk_sold, 4 * egg_sold])
        END) FILTER (form = 'animal_product') AS products,
        sum(list_sum(costs)) FILTER (form = 'animal_cost') AS outlay
    FROM hh_records
    WHERE form IN ('animal_product', 'animal_cost', 'extension')
    GROUP BY ALL
), eaten AS (
    SELECT wave, hh, 52 * sum(own_value) AS own_use
    FROM consumption
    WHERE wave >= 2011 AND basket = 'food' AND code BETWEEN 117 AND 125
    GROUP BY ALL
), advice AS (
    SELECT wave, hh, sum(fee) AS fees
    FROM (
        SELECT wave, hh, code, avg(fee) AS fee
        FROM hh_records WHERE form = 'extension' AND code IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT wave, hh, nullif(list_sum([sales, products, own_use]), 0) AS revenue_lvstk,
    nullif(outlay, 0) AS cost_lvstk, list_sum([revenue_lvstk, -cost_lvstk]) AS profit_lvstk,
    nullif(stock, 0) AS wealth_lvstk, coalesce(fees, 0) AS extension_fees
FROM animals
FULL JOIN records USING (wave, hh)
FULL JOIN eaten USING (wave, hh)
LEFT JOIN advice USING (wave, hh)
