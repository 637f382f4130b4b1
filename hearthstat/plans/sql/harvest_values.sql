-- The value of every harvest and its uses under each price basis.
-- uses: harvest_in_kg, harvest_prices
WITH bases AS (
    SELECT row_id,
        unnest([
            'p_sell_nation', 'p_sell_region', 'p_sell_district', 'p_sell_county',
            'p_c_nation', 'p_c_region', 'p_c_district', 'p_c_county'
        ]) AS basis,
        unnest(selling || [p_c_nation, p_c_region, p_c_district, p_c_county]) AS price,
        unnest(selling || selling) AS sale_price
    FROM (
        SELECT *, [p_sell_nation, p_sell_region, p_sell_district, p_sell_county] AS selling
        FROM harvest_prices
    )
), valued AS (
    SELECT row_id, basis, total_kg * price AS total_value, sell_kg * price AS sell_value,
        gift_kg * price AS gift_value, cons_kg * price AS cons_value,
        food_prod_kg * price AS food_prod_value, animal_kg * price AS animal_value,
        sowing_kg * price AS sowing_value, store_kg * price AS store_value,
        [gift_value, cons_value, food_prod_value, animal_value, store_value] AS unsold,
        nullif(list_sum(unsold || [value_sells]), 0) AS total2_value,
        nullif(list_sum(unsold || [sell_kg * sale_price]), 0) AS total3_value,
        CASE WHEN wave <= 2011 THEN total2_value ELSE total3_value END AS revenue
    FROM harvest_in_kg JOIN bases USING (row_id)
)
SELECT * EXCLUDE (unsold) FROM valued
