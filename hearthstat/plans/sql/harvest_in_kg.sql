-- Harvests and their uses in kilograms.
-- uses: named_harvest, unit_factor_table
WITH factored AS (
    SELECT h.*, CASE
        WHEN kg IS NOT NULL AND unit NOT IN (80, 87, 99) THEN kg
        WHEN unit = 1 THEN 1
        ELSE tokg
    END AS to_kg
    FROM named_harvest h LEFT JOIN unit_factor_table USING (wave, unit, crop)
), capped AS (
    SELECT *, total * to_kg AS whole, [
        CASE WHEN part * to_kg > total * to_kg THEN total * to_kg ELSE part * to_kg END
        FOR part IN [sell, gift, cons, food_prod, animal, sowing, store]
    ] AS parts
    FROM factored
), summed AS (
    SELECT *, coalesce(nullif(list_sum(parts), 0), whole) AS total2_kg FROM capped
)
SELECT row_id, wave, season, hh, plot, crop, to_kg,
    coalesce(whole, CASE WHEN wave = 2010 OR wave > 2010 AND season = 2 THEN total2_kg END, total)
        AS total_kg,
    coalesce(parts[1], sell) AS sell_kg, coalesce(parts[2], gift) AS gift_kg,
    coalesce(parts[3], cons) AS cons_kg, coalesce(parts[4], food_prod) AS food_prod_kg,
    coalesce(parts[5], animal) AS animal_kg, coalesce(parts[6], sowing) AS sowing_kg,
    coalesce(parts[7], store) AS store_kg, total2_kg, value_sells, trans_cost
FROM summed
